"""Tests for reports on synthetic inputs with hand-computed results, covering ties, nulls and case sensitivity."""

import math
from collections import Counter

import pytest

from keyscout import SourceTable
from keyscout.operators.counting import count_orphans
from keyscout.plans import inventory, lookups, mappings, typed_tables, upkeep, values
from tests.support import (
    utc_day,
    entry,
    feed,
    profile_row,
    record,
    collect_rows,
    write_inputs,
    write_rows,
)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a report's rows, ignoring order and the first `skip` columns and rounding floats."""

    def normalize_rows(rows):
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    def assert_report_rows(report, expected, skip=2, **tables):
        actual = collect_rows(report(spark, write_inputs(tmp_path, **tables)))
        assert normalize_rows(row[skip:] for row in actual) == normalize_rows(expected)

    return assert_report_rows


def columns(*names, database="shop"):
    return [(database, "sales", *name.split("."), 1, "int", True) for name in names]


def keys(*names, kind="PK", database="shop"):
    return [
        (database, "sales", *name.split("."), f"{kind}_key", kind, 1) for name in names
    ]


def make_statistics_rows(*rows):
    return [
        ("shop", "sales", table, index, partition, count)
        for partition, (table, index, count) in enumerate(rows)
    ]


def make_landing_records(table, column, cell_values, first_id=0):
    return [
        record(record_id, table, {column: value})
        for record_id, value in enumerate(cell_values, first_id)
    ]


def make_staged_rows(table, row_counts, column="Id", distinct="1"):
    """Build one staged profile row per day, latest first, skipping days whose row count is `...`."""
    return [
        profile_row(table, column, "0", n, distinct, day)
        for day, n in enumerate(row_counts)
        if n is not ...
    ][::-1]


def score(size=1.0, references=1, name=0, ratio=1.0):
    return 0.4 * size + 0.3 * math.log10(1 + references) + 0.2 * name + 0.1 * ratio


def test_registry_rejects(expect):
    incomplete = feed(None, database="nowhere")
    wrong_case = feed("Tag", database="SHOP")
    unknown_table, keyless = feed(""), feed("Note")
    truncated = ("sqlserver", "extraction", '{"database_name": "shop"', None)
    expect(
        inventory.registry_rejects,
        [(truncated[2], None, "bad_json")] * 2
        + [
            (None, False, "bad_json"),
            (incomplete[2], True, "incomplete"),
            (wrong_case[2], True, "database_not_allowed"),
        ]
        + [
            (unknown_table[2], True, "unknown_table"),
            (keyless[2], True, "no_key_columns"),
        ],
        skip=0,
        registry=[
            truncated,
            truncated,
            ("sqlserver", "extraction", None, False),
            ("SqlServer", "extraction", None, True),
        ]
        + [incomplete, wrong_case, unknown_table, keyless, feed("\xa0TAG ")],
        allowed_databases=[("shop",)],
        catalog_columns=columns("Tag.UUID", "Note.Idea"),
    )


FEEDS = [
    feed("Tag"),
    feed(" Tag\t", None),
    feed("TAG", False),
    feed("Ticket", None),
    feed(None),
]
FEEDS += [feed("Tag", database="Shop"), ("sftp", "extraction", feed("Tag")[2], True)]


def test_stage_counts(expect):
    expect(
        inventory.stage_counts,
        [
            ("registry", 7),
            ("extracted", 6),
            ("complete", 5),
            ("unique_targets", 4),
            ("allowed_targets", 3),
        ]
        + [("key_columns", 3), ("counted_tables", 1)],
        skip=0,
        registry=FEEDS,
        allowed_databases=[("shop",)],
        catalog_columns=columns(
            "Tag.Id", "Tag.WasPaid", "Tag.Name", "Ticket.Id", "Other.Id"
        ),
        partition_stats=make_statistics_rows(
            ("Tag", 1, 0), ("Ticket", 1, None), ("Other", 1, 5)
        ),
    )


def test_target_databases(expect):
    expect(
        inventory.target_databases,
        [("shop", 3, 1, 4)],
        0,
        registry=FEEDS,
        allowed_databases=[("shop",), ("idle",)],
    )


def test_table_row_counts(expect):
    expect(
        inventory.table_row_counts,
        [
            ("Tag", 1, 2, 2, -1),
            ("TAG", 7, 0, 0, 7),
            ("Indexed", None, 0, 0, None),
            ("New", None, 1, 0, None),
        ],
        partition_stats=make_statistics_rows(
            ("Tag", 1, 1),
            ("Tag", 1, None),
            ("Tag", 2, 50),
            ("TAG", 0, 3),
            ("TAG", 0, 4),
            ("Indexed", 2, 9),
        ),
        source_records=[record(1, "Tag", None)] * 3
        + [record(65, "Tag", []), record(2, "New", None)],
    )


def test_primary_key_catalog(expect):
    expect(
        inventory.primary_key_catalog,
        [
            ("Shop", "sales", "Unregistered", "Code"),
            ("Shop", "sales", "Unregistered", "Year"),
        ],
        skip=0,
        registry=[feed("Tag"), feed("Ticket"), feed("Tag", database="barred")],
        allowed_databases=[("shop",)],
        key_constraints=keys("Unregistered.Code", "Unregistered.Year", database="Shop")
        + keys("Tag.Id", kind="UQ")
        + keys("Tag.Id", kind="pk")
        + keys("Tag.Id", database="barred"),
    )


def test_preview_source_table(spark, tmp_path):
    rows = [
        (shipment_id, None if shipment_id == 2 else 7, 1, "x")
        for shipment_id in range(12, -2, -1)
    ]
    write_rows(
        tmp_path / "shipments.parquet",
        rows,
        "shipment_id INT, haulier_id INT, trailer_type_id INT, x STRING",
    )
    expected = [
        (shipment_id, None if shipment_id == 2 else 7, 1)
        for shipment_id in range(-1, 9)
    ]
    assert (
        collect_rows(typed_tables.preview_source_table(spark, str(tmp_path)))
        == expected
    )


def test_ambiguous_key_names(expect):
    id_profiles = [
        ("a", 1, 5),
        ("B", 1, 5),
        ("B", 1, 2),
        ("A", 1, None),
        ("Big", 0, 99),
    ]
    expect(
        lookups.ambiguous_key_names,
        [("Id", 3, 4, 20, "B"), ("NoId", 2, 2, 4, "X")],
        stored_profile=[
            profile_row(table, "Id", is_pk, distinct=distinct)
            for table, is_pk, distinct in id_profiles
        ]
        + [profile_row(table, "NoId", 1, distinct=None) for table in "YX"]
        + [profile_row("A", "ID", 1)] * 2,
    )


def test_top_lookups(expect):
    tied_rows = [
        (table, f"{table}Id", rank, 1, score(), "CANDIDATE")
        for rank, table in enumerate("BCDEFGHIa", 2)
    ]
    expect(
        lookups.top_lookups,
        [("zType", "zId", 1, 2, score(references=2, name=1), "STRONG"), *tied_rows],
        stored_profile=[profile_row(table, f"{table}Id", 1) for table in "baBCDEFGHI"]
        + [
            profile_row("zType", "zId", 1),
            profile_row("T", "zId"),
            profile_row("AType", "AId", 1, total=10**6),
        ],
    )


def test_threshold_sweep(expect):
    # The scores are 0.79, 0.59 and 0.43. The large table's key is curated, but never flagged.
    counts_by_range = {
        range(5, 45, 5): (3, 2),
        range(45, 60, 5): (2, 1),
        range(60, 80, 5): (1, 1),
        range(80, 105, 5): (0, 0),
    }
    expect(
        lookups.threshold_sweep,
        [
            (t, n, tp, tp / n if n else None, tp / 3)
            for thresholds, (n, tp) in counts_by_range.items()
            for t in thresholds
        ],
        skip=0,
        stored_profile=[
            profile_row(table, f"{table[0]}Id", 1, total)
            for table, total in [("AType", 10), ("B", 10), ("C", 10_000), ("D", 10**6)]
        ],
        relationships=[
            entry("T", "X", table, f"{table[0]}Id", None)
            for table in ("AType", "AType", "b", "C", "D")
        ],
    )


def test_mapping_coverage(expect):
    expect(
        lookups.mapping_coverage,
        [
            ("schema", "shop", "sales", 1, 2, 1, 1 / 3),
            ("schema", "shop", "stock", 0, 1, 0, 0.0),
            ("database", "shop", None, 1, 3, 1, 0.25),
            ("all", None, None, 1, 3, 1, 0.25),
        ],
        skip=0,
        stored_profile=[
            profile_row(table, f"{table[0]}Id", 1) for table in ("AType", "B", "C")
        ]
        + [
            profile_row("B", "BId", 1, schema="stock"),
            profile_row("D", "DId", 1, total=None),
        ],
        relationships=[
            entry("T", "X", "AType", "AId", payload) for payload in (None, " ", " ")
        ]
        + [
            entry("T", "X", "B", "BId", ""),
            entry("T", "X", "c", "CId"),
            entry("T", "X", "D", "DId"),
        ],
    )


def test_lookup_tables(expect):
    expect(
        lookups.lookup_tables,
        [
            ("Pair", "BId", 10, score(), "CANDIDATE", True),
            ("Tag", "KindCodeId", 10, score(name=1), "STRONG", False),
        ],
        stored_profile=[
            profile_row(*name.split("."), 1)
            for name in ("Pair.aId", "Pair.BId", "Tag.KindCodeId")
        ]
        + [profile_row("Tag", "Id", 1), profile_row("Uncounted", "UId", 1, total=None)],
        relationships=[
            entry("T", "X", "Pair", "aId"),
            entry("T", "X", "Tag", "Id", ""),
            entry("T", "X", "tag", "Id"),
        ],
    )


def test_profile_versions(expect):
    expect(
        upkeep.profile_versions,
        [
            ("T", "Id", 0, 5, 1, utc_day(0), utc_day(3), 2),
            ("T", "Id", 0, None, 1, utc_day(3), utc_day(5), 2),
            ("T", "Id", 0, 5, 1, utc_day(5), None, 1),
            ("t", "Id", 0, 5, 1, utc_day(0), None, 1),
        ],
        staged_profiles=make_staged_rows("T", ["5", ..., "5.0", "nan", None, "5"])
        + make_staged_rows("t", ["5", "6"])
        + make_staged_rows("t", ["5", "7"]),
    )


def test_profile_jumps(expect):
    jumps = [(4, 38, 1, 19), (5, 19, 4, 38), (6, 0, 5, 19), (8, 1, 7, 0)]
    expect(
        upkeep.profile_jumps,
        [
            ("total_rows", utc_day(day), count, utc_day(prev_day), prev_count)
            for day, count, prev_day, prev_count in jumps
        ],
        skip=4,
        staged_profiles=make_staged_rows(
            "T", ["10", "19", None, "-4", "38", "19", "0", "0", "1"]
        )
        + make_staged_rows("t", [..., "999"]),
    )


def test_profile_checks(expect):
    expect(
        upkeep.profile_checks,
        [
            ("A", "Id", "repeated_key", 3),
            ("A", "Id", "distinct_above_total", 2),
            ("C", "Id", "no_values", 1),
        ]
        + [("C", "Id", "bad_role", 1)]
        + [
            ("B", "Id", finding, 1)
            for finding in ("bad_role", "no_row_count", "failed_count")
        ],
        stored_profile=[
            profile_row("A", "Id", 0, 5, distinct) for distinct in (5, 6, 6)
        ]
        + [
            profile_row("a", "Id", 1, 0, 0),
            profile_row("B", "Id", None, None, None),
            profile_row("C", "Id", 2, 1, 0),
        ],
    )


def test_profile_catalog_drift(expect):
    stored = [
        ("GoneId", 1),
        ("GoneId", 1),
        ("CASEID", 0),
        ("NowId", 0),
        ("NowId", 1),
        ("WasId", 1),
        ("VagueId", None),
    ]
    expect(
        upkeep.profile_catalog_drift,
        [
            ("GoneId", "dropped", None),
            ("CASEID", "dropped", None),
            ("CaseId", "unprofiled", 0),
        ]
        + [("NowId", "role_changed", 1), ("WasId", "role_changed", 0)],
        skip=3,
        stored_profile=[profile_row("T", *row) for row in stored],
        catalog_columns=columns("T.CaseId", "T.NowId", "T.WasId", "T.VagueId", "T.Name")
        + columns("T.Id", database="elsewhere"),
        key_constraints=keys("T.NowId", "T.VagueId") + keys("T.WasId", kind="UQ"),
    )


def test_lookup_class_changes(expect):
    candidate = ("CANDIDATE", False, score())
    absent = (None, None, None)
    updates = [
        ("Grown", "1", "20000", "10"),
        ("Demoted", "0", "10", "10"),
        ("New", "1", "10", "10"),
    ]
    expect(
        upkeep.lookup_class_changes,
        [
            ("GrownId", *candidate, "OTHER", False, score(size=0.6)),
            ("DemotedId", *candidate, *absent),
            ("NewId", *absent, *candidate),
            ("UsedId", *candidate, "CANDIDATE", True, score(references=2)),
        ],
        skip=3,
        stored_profile=[
            profile_row(table, f"{table}Id", 1)
            for table in ("Grown", "Demoted", "Used", "KeptType")
        ],
        staged_profiles=[
            profile_row(table, f"{table}Id", *metrics, at=1)
            for table, *metrics in updates
        ]
        + [
            profile_row("T", column, "0", "10", "10", at=1)
            for column in ("UsedId", "KeptTypeId")
        ],
    )


def test_table_growth_forecast(expect):
    # The forecast horizon ends on day 181.
    expect(
        upkeep.table_growth_forecast,
        [("Rising", 3, 400, 18_200.0, "MEDIUM"), ("Falling", 3, 10, 0.0, "SMALL")],
        staged_profiles=make_staged_rows("Rising", ["100", "5", None, "400"])
        + make_staged_rows("Rising", [None, "200"], column="OtherId")
        + make_staged_rows("Falling", ["30", "20", "10"])
        + make_staged_rows("falling", ["1", "2", "junk"]),
    )


def test_column_value_stats(expect):
    duplicate_cell_record = record(
        20, "T", [("Pair", "1"), ("Pair", "1"), (None, "x"), ("code", None)]
    )
    expect(
        values.column_value_stats,
        [("Code", 9, 1, 7, "", "😀😀😀", 3, 3), ("Pair", 2, 0, 1, "1", "1", 1, 2)]
        + [("code", 1, 1, 0, None, None, None, 0)],
        skip=3,
        source_records=[
            *make_landing_records(
                "T", "Code", ["7", "7", "-7", "+7", "7 ", "", "7\n", "😀😀😀", None]
            ),
            duplicate_cell_record,
        ]
        * 2,
    )


def test_top_key_values(expect):
    records = make_landing_records("T", "UUID", [*"xxxbaB", "10", "9", None, None])
    expect(
        values.top_key_values,
        [("UUID", 1, "x", 3, 3 / 8)]
        + [
            ("UUID", rank, value, 1, 1 / 8)
            for rank, value in enumerate(["10", "9", "B", "a"], 2)
        ],
        skip=3,
        source_records=records
        + records[3:4] * 5
        + make_landing_records("T", "BlankId", [None], 20)
        + make_landing_records("T", "Name", "a", 30),
    )


def test_infer_primary_keys(expect):
    first_row = [
        ("CaseId", "a"),
        ("SameId", "1"),
        ("GapId", "1"),
        ("FirstId", None),
        ("FirstId", "1"),
        ("Name", "x"),
    ]
    second_row = {"CaseId": "A", "SameId": "1", "FirstId": "2", "Name": "y"}
    expect(
        values.infer_primary_keys,
        [("T", "CaseId", 2), ("keyed", "Id", 2)],
        source_records=[
            record(n, "T", cells)
            for n, cells in enumerate([first_row, second_row, None, []])
        ]
        * 2
        + make_landing_records("Keyed", "Id", "12", 10)
        + make_landing_records("keyed", "Id", "12", 20)
        + make_landing_records("Single", "Id", "1", 30),
        key_constraints=keys("Keyed.Other") + keys("T.CaseId", kind="UQ"),
    )


def test_landed_schema_drift(expect):
    rows = [
        {"Id": "1", "Note": None},
        {"Id": "2", "name": "x"},
        [("Id", "3"), ("name", "y"), ("name", "z")],
        [],
    ]
    expect(
        values.landed_schema_drift,
        [
            ("Note", "partly_landed", 3, 1, utc_day(0), utc_day(0)),
            ("name", "not_in_catalog", 3, 2, utc_day(1), utc_day(2)),
            ("Name", "never_landed", 3, 0, None, None),
        ],
        skip=3,
        source_records=[record(n, "T", cells, at=n) for n, cells in enumerate(rows)] * 2
        + [record(9, "Bare", None)],
        catalog_columns=columns("T.Id", "T.Note", "T.Name", "Bare.Id"),
    )


def test_lookup_code_usage(expect):
    foreign_keys = [
        ("A", "TagId", "Tag"),
        ("A", "TagId", "Tag"),
        ("B", "Label", "Tag"),
        ("Tag", "Id", "Tag"),
    ]
    expect(
        mappings.lookup_code_usage,
        [
            ("Tag", "Id", "a", 3, 2, "used"),
            ("Tag", "Id", "b", 0, 0, "unused"),
            ("Tag", "Id", "A", 1, 1, "orphan"),
        ]
        + [("Gone", "Id", "a", 1, 1, "orphan")],
        source_records=(
            make_landing_records("Tag", "Id", "ab")
            + make_landing_records("A", "TagId", [*"aaA", None], 10)
        )
        * 2
        + make_landing_records("B", "Label", "a", 20),
        relationships=[
            entry(*fk, "Id")
            for fk in [*foreign_keys, ("C", None, "Tag"), ("B", "Label", "Gone")]
        ],
    )


def test_count_orphans_on_typed_tables(spark, frame):
    def make_table(name, ids):
        return SourceTable(name, lambda: frame(zip(ids), "id BIGINT"), ["id"])

    nation = make_table("nation", [1, 2, 3])
    customer = make_table("customer", [1, 1, 9, 9, 8, None])
    empty = make_table("empty", [])
    assert sorted(
        collect_rows(
            count_orphans(spark, [(customer, "id", nation), (empty, "id", nation)])
        )
    ) == [
        ("customer", "id", "nation", 5, 3, 2, 2),
        ("empty", "id", "nation", 0, 0, 0, 3),
    ]


def test_current_relationships(expect):
    def make_version(column, payload, created, updated=None):
        return entry(
            "T",
            column,
            "Tag",
            column,
            payload,
            created_at=created and utc_day(created),
            updated_at=updated,
        )

    expect(
        mappings.current_relationships,
        [
            ("Cleared", None, utc_day(5), 3),
            ("Tied", "a", utc_day(1), 3),
            ("tied", "", None, 2),
        ],
        skip=7,
        relationships=[
            make_version("Cleared", "x", 9, utc_day(2)),
            make_version("Cleared", None, 5),
            make_version("Cleared", "y", None),
        ]
        + [make_version("Tied", payload, 1) for payload in ("B", "a", None)]
        + [
            make_version("tied", "", None),
            make_version("tied", None, None),
            make_version(None, "x", 1),
        ],
    )


def test_validate_relationships(expect):
    expected_statuses = {
        ("TagId", "Tag", "Id"): "ok",
        ("TAGID", "Tag", "Id"): "wrong_case",
        ("TagId", "tag", "Id"): "wrong_case",
        ("tagid", "Tag", "code"): "not_primary_key",
        ("TagId", "Tag", "Id "): "unknown_pk_column",
        ("Gone", "Gone", "Id"): "unknown_fk_column",
        ("Gone", None, "Id"): "incomplete",
    }
    expect(
        mappings.validate_relationships,
        [
            (column, "shop", "sales", table, key, 2, status)
            for (column, table, key), status in expected_statuses.items()
        ],
        skip=3,
        relationships=[entry("T", *relationship) for relationship in expected_statuses]
        * 2,
        catalog_columns=columns("T.TagId", "Tag.Id", "Tag.Code"),
        key_constraints=keys("Tag.Id") + keys("Tag.Code", kind="UQ"),
    )


def test_payload_column_check(expect):
    payloads = [
        ("Tag", "Name, Name ,,name"),
        ("Tag", "Name,\tName"),
        ("Tag", None),
        ("Gone", "Name"),
        (None, "Name"),
    ]
    expect(
        mappings.payload_column_check,
        [("Tag", "Name", 2, "ok"), ("Tag", "name", 1, "wrong_case")]
        + [("Tag", "\tName", 1, "unknown"), ("Gone", "Name", 1, "unknown")],
        relationships=[
            entry("T", "X", table, None, payload) for table, payload in payloads
        ],
        catalog_columns=columns("Tag.Name"),
    )


def test_conflicting_mappings(expect):
    payloads = {
        "Agreed": ["a,b", " b,a,a", None, " ,"],
        "Partly": ["b,a", "b,C", "a,b"],
    }
    payloads |= {"Cased": ["a", "A"], "cased": ["b"]}
    expect(
        mappings.conflicting_mappings,
        [("Partly", "Id", 2, "C,a,b", "b"), ("Cased", "Id", 2, "A,a", "")],
        relationships=[
            entry("T", "X", table, "Id", payload)
            for table in payloads
            for payload in payloads[table]
        ]
        + [entry("T", "X", "Unkeyed", None, payload) for payload in "ab"],
    )


def test_unregistered_lookups(expect):
    entries = [
        ("Tag", "x"),
        ("Tag ", "x"),
        ("Lost", " "),
        ("LOST", ""),
        ("lost", None),
        (None, "x"),
    ]
    expect(
        mappings.unregistered_lookups,
        [("tag ", 1, 1), ("lost", 3, 1)],
        registry=[
            feed("\tTAG", enabled=False),
            ("sftp", "extraction", feed("Lost")[2], True),
        ],
        relationships=[
            entry("T", "X", table, "Id", payload) for table, payload in entries
        ],
    )


def test_outgrown_lookups(expect):
    recorded_counts = [
        ("Edge", 9_999),
        ("Edge", None),
        ("Known", 5),
        ("Known", 10_000),
        ("Shrunk", 10**6),
    ]
    recorded_counts += [("Vague", None), ("edge", 1)]
    expect(
        mappings.outgrown_lookups,
        [("Edge", 2, 9_999, 10_000, "SMALL", "MEDIUM")],
        relationships=[
            entry("T", "X", table, "Id", row_count=row_count)
            for table, row_count in recorded_counts
        ],
        partition_stats=make_statistics_rows(
            ("Edge", 1, 10_000),
            ("Known", 1, 999_999),
            ("Shrunk", 1, 5),
            ("Vague", 1, 10**7),
        ),
    )
