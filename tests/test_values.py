"""Tests for reports on landed values, using small inputs checked by hand or by brute force."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keyscout.operators import decoding, landed, overlap, scoring
from keyscout.operators.records import cells, deduplicate_records, value_sets
from keyscout.schemas import (
    COLUMNS_SCHEMA,
    PROFILE_SCHEMA,
    RECORDS_SCHEMA,
    RELATIONSHIPS_SCHEMA,
)
from tests.support import entry, profile_row, record, collect_rows


@pytest.fixture
def records(frame):
    """Return a factory that builds landed records from each table's rows, duplicating every record."""

    def build_records(**tables):
        table_rows = [
            (table, row_cells) for table, rows in tables.items() for row_cells in rows
        ]
        return frame(
            [record(record_id, *row) for record_id, row in enumerate(table_rows)] * 2,
            RECORDS_SCHEMA,
        )

    return build_records


@pytest.fixture
def keys(frame):
    return lambda *names: frame(
        [("shop", "sales", *name.split(".")) for name in names], COLUMNS_SCHEMA
    )


def column(name, values):
    return [{name: value} for value in values]


def test_compare_name_matches_reports_overlap_and_join_cardinality(records, keys):
    df = records(
        Tag=column("TagId", ["1", "1", "64", "x"]),
        Ticket=column("TagId", [*"111x", "X", "01", None]),
    )
    matches_df = overlap.compare_name_matches(
        df, keys("Tag.TagId", "Unlanded.TagId")
    ).filter("table_name = 'Ticket'")
    metrics = [
        "fk_values",
        "pk_values",
        "shared_values",
        "orphan_cells",
        "containment",
        "join_rows",
        "join_shape",
    ]
    assert sorted(collect_rows(matches_df.select("table_name_pk", *metrics))) == [
        ("Tag", 4, 3, 2, 2, 0.5, 7, "N:N"),
        ("Unlanded", 4, 0, 0, 6, 0.0, 0, "none"),
    ]


def test_verified_score_excludes_name_matches_without_value_overlap(frame, records):
    df = records(
        Tag=column("Id", "12"), Related=column("Id", "1"), Namesake=column("Id", "789")
    )
    profile_df = frame(
        [
            profile_row(name, "Id", int(name == "Tag"))
            for name in ("Tag", "Related", "Namesake", "Remote")
        ],
        PROFILE_SCHEMA,
    )
    (key,) = scoring.verified_keys(profile_df, value_sets(cells(df))).collect()
    assert (key.pk_num_fk_columns, key.verified_fk_columns) == (
        4,
        3,
    ) and key.verified_score < key.pk_lookup_score


def test_verified_references_match_brute_force(frame, records):
    rng = random.Random(3)
    table_values = {
        f"T{n}": set(rng.sample(["1", "2", "3", "70", "71", "x"], rng.randrange(5)))
        for n in range(40)
    }
    rows = [
        profile_row(table, "Id", i % 2, distinct=len(table_values[table]))
        for i, table in enumerate(table_values)
    ]
    value_sets_df = value_sets(
        cells(
            records(
                **{
                    table: column("Id", [*values, None])
                    for table, values in table_values.items()
                }
            )
        )
    )
    actual = overlap.aggregate_verified_references(
        frame(rows, PROFILE_SCHEMA), value_sets_df, 0.5
    ).collect()
    assert len(actual) == 20
    for row in actual:
        pk_values = table_values[row.table_name]
        verified_counts = [
            len(v)
            for v in table_values.values()
            if not pk_values or 2 * len(v & pk_values) >= len(v)
        ]
        assert (row.columns, row.mean_values) == (
            len(verified_counts),
            pytest.approx(sum(verified_counts) / len(verified_counts)),
        )


def test_deduplicate_records_keeps_one_row_per_record(frame):
    copies_by_id = {
        -70: 2,
        -1: 1,
        0: 3,
        1: 1,
        63: 2,
        64: 4,
        65: 1,
        200: 2,
        201: 1,
        2**63 - 1: 2,
    }
    rows = [
        record(record_id, "T", {"Id": "1"})
        for record_id, copies in copies_by_id.items()
        for _ in range(copies)
    ]
    assert sorted(
        row[0]
        for row in collect_rows(
            deduplicate_records(frame(rows, RECORDS_SCHEMA), "cells")
        )
    ) == list(copies_by_id)


def test_inclusion_dependencies_near_threshold_match_brute_force(records, keys):
    rng = random.Random(2)
    domain = [*map(str, range(0, 3000, 13)), *(f"c{n}" for n in range(60))]
    pk_values = {
        f"Key{n}": set(rng.sample(domain, rng.choice([30, 250, 270]))) for n in range(8)
    }
    fk_values = {}
    for n in range(60):
        size, parent_values = rng.choice([2, 9, 10, 11, 20, 29]), sorted(
            rng.choice(list(pk_values.values()))
        )
        noise_values = rng.sample(
            domain + ["never", "9999"] * 50, rng.randrange(min(size, 4))
        )
        fk_values[f"User{n}"] = {
            *noise_values,
            *rng.sample(parent_values, size - len(noise_values)),
        }
    df = records(
        **{t: column("Code", v) for t, v in pk_values.items()},
        **{t: column("RefId", v) for t, v in fk_values.items()},
    )

    actual_df = overlap.inclusion_dependencies(
        df, keys(*(f"{table}.Code" for table in pk_values))
    )
    expected = [
        (a, b, len(x), len(y), len(x & y))
        for a, x in fk_values.items()
        for b, y in pk_values.items()
    ]
    expected = sorted(row for row in expected if 10 * row[4] >= 9 * row[2])
    assert any(10 * shared == 9 * size for _, _, size, _, shared in expected)
    assert (
        sorted(
            collect_rows(
                actual_df.select("table_name", "table_name_pk", *actual_df.columns[-3:])
            )
        )
        == expected
    )


def test_column_value_stats_compare_packed_integers_as_strings(records):
    df = records(
        T=column("Plain", ["2", "9", "10", "63", "9"])
        + column("Mixed", ["7", "07", "-7", "+7", "", None])
    )
    assert sorted(row[3:] for row in collect_rows(landed.column_value_stats(df))) == [
        ("Mixed", 6, 1, 5, "", "7", 2, 3),
        ("Plain", 5, 0, 4, "10", "9", 2, 5),
    ]


def test_composite_keys_are_compared_per_column_using_first_cell(records, keys):
    rows = [
        {"A": "1", "B": "23"},
        {"A": "12", "B": "3"},
        {"B": "3", "A": "12"},
        [("A", None), ("A", "1"), ("B", "1")],
        None,
    ]
    assert collect_rows(
        landed.primary_key_violations(records(T=rows), keys("T.A", "T.B"))
    ) == [("shop", "sales", "T", 2, 5, 2, 2, 1, False)]


def test_find_duplicate_tables_compares_record_sets_not_cell_sets(records):
    df = records(
        Original=[{"Code": "1", "Name": "a"}, {"Code": "2", "Name": "b"}],
        Copy=[
            {"Name": "b", "Code": "2"},
            {"Code": "1", "Name": "a", "Note": None},
            {"Code": "2", "Name": "b"},
            {},
        ],
        Swapped=[{"Code": "1", "Name": "b"}, {"Code": "2", "Name": "a"}],
        Blank=[{"Code": None}],
        AlsoBlank=[{"Code": None}],
    )
    duplicates_df = landed.find_duplicate_tables(df).select(
        "table_name", "copies", "first_table"
    )
    assert sorted(collect_rows(duplicates_df)) == [
        ("Copy", 2, "Copy"),
        ("Original", 2, "Copy"),
    ]


def test_decode_values_uses_latest_lookup_record(frame):
    tags = [
        record(n, "Tag", {"Id": "a", "Name": name}, day)
        for n, name, day in [(1, "tied", 2), (2, "new", 2), (3, "old", 1)]
    ]
    tickets = [
        record(n, "Ticket", {"TagId": code})
        for n, code in [(7, "a"), (8, "A"), (9, None)]
    ]
    relationships_df = frame(
        [entry("Ticket", "TagId", "Tag", "Id", "Name, Name,Nope")], RELATIONSHIPS_SCHEMA
    )
    decoded_df = decoding.decode_values(
        frame((tags + tickets) * 2, RECORDS_SCHEMA), relationships_df
    )
    assert sorted(
        collect_rows(
            decoded_df.select(
                "record_id", "payload_column", "lookup_record_id", "lookup_value"
            )
        )
    ) == [
        (7, "Name", 2, "new"),
        (7, "Nope", 2, None),
        (8, "Name", None, None),
        (8, "Nope", None, None),
    ]


def test_top_key_values_excludes_nulls_and_distinguishes_similar_column_names(frame):
    # The malformed records and the garbled table name are synthetic test data.
    duplicate_record = record(
        1, "T", [("Id", "a"), ("Id", ""), ("Id", None), (None, "a"), None]
    )
    rows = [
        duplicate_record,
        duplicate_record,
        record(1, "T", [("Id", "a"), ("Id", "a")]),
        record(2, "T", {"id": "a", "NullId": None}),
        record(3, "", {"TId": "a"}),
        record(4, None, {"Id": "a"}),
        record(5, "T", {"Id": "a"}, schema=None),
        record(6, "T", []),
        record(7, "T", None),
        record(8, 'Größe","\\\n', {"Id": "Id"}),
    ]
    assert sorted(
        row[2:]
        for row in collect_rows(landed.top_key_values(frame(rows, RECORDS_SCHEMA)))
    ) == [
        ("", "TId", 1, "a", 1, 1.0),
        ('Größe","\\\n', "Id", 1, "Id", 1, 1.0),
        ("T", "Id", 1, "a", 3, 0.75),
        ("T", "Id", 2, "", 1, 0.25),
        ("T", "id", 1, "a", 1, 1.0),
    ]
    assert landed.top_key_values(frame([], RECORDS_SCHEMA)).isEmpty()


def test_top_key_values_raises_on_column_hash_collision(records, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    with pytest.raises(SparkRuntimeException, match="two columns share a hash"):
        landed.top_key_values(records(T=[{"Id": "a", "TagId": "a"}]), count=1).select(
            "cell_count"
        ).collect()
