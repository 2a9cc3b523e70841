"""Tests for column profiling, dependency discovery and enrichment on typed tables."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from decimal import Decimal
from itertools import combinations, permutations

import pytest

from keyscout import SourceTable, discover_lookups
from keyscout.operators import counting, dependencies
from keyscout.operators.decoding import Mapping, enrich
from keyscout.session import session_settings
from keyscout.sources.scratch import get_checkpoint_dir
from keyscout.sources.stored import catalog_tables, folder_tables, list_primary_keys
from tests.support import utc_day, collect_rows, write_rows


def counts_by_column(counts_df):
    return {
        row.column_name: (row.total_rows, row.distinct_values)
        for row in counts_df.collect()
    }


def test_distinct_counts_use_native_column_types(spark, frame):
    nan = float("nan")
    columns = {
        "long_id BIGINT": ([-(2**63), 2**63 - 1, -1, 63, None], 4),
        "small_id TINYINT": ([0, 64, -64, 0, 0], 3),
        "text_id STRING": (["a", "A", "a ", "", None], 4),
        "flag_id BOOLEAN": ([True, True, False, None, None], 2),
        "price_id DECIMAL(18,2)": (
            [
                Decimal(text)
                for text in ("1", "1.00", "1.01", "-0.01", "9" * 16 + ".99")
            ],
            4,
        ),
        "tiny_id DECIMAL(18,18)": (
            [Decimal(n).scaleb(-18) for n in (1, 2, 2, 10**18 - 1, 10**18 - 2)],
            4,
        ),
        "huge_id DECIMAL(38,0)": ([Decimal(10**30 + n % 3) for n in range(5)], 3),
        "real_id DOUBLE": ([0.0, -0.0, nan, nan, 0.1], 3),
        "day_id DATE": ([date(1900, 1, 1), date(2025, 1, 1), None, None, None], 2),
        "time_id TIMESTAMP": (
            [utc_day(94.55), utc_day(94.55 + 1 / 24), utc_day(0), utc_day(0), None],
            3,
        ),
        "bytes_id BINARY": ([b"\xff", b"\xfe", b"", b"\xff", None], 3),
        "list_id ARRAY<STRING>": ([["a, b"], ["a", "b"], [None], ["null"], None], 4),
        "`odd.name id` INT": ([None] * 5, 0),
    }
    df = frame(zip(*(values for values, _ in columns.values())), ", ".join(columns))
    profile_df = counting.profile_tables(
        spark, [SourceTable("t", lambda: df)], utc_day(0)
    )
    assert counts_by_column(profile_df) == {
        name: (5, case[1]) for name, case in zip(df.columns, columns.values())
    }


def test_tables_are_profiled_in_batches(spark, monkeypatch):
    monkeypatch.setattr(counting, "TABLES_PER_PLAN", 2)
    tables = [
        SourceTable(f"t{size}", lambda size=size: spark.range(size), ["id"])
        for size in range(5)
    ]
    tables.append(SourceTable("keyless", lambda: spark.range(3).toDF("name")))
    profile_df = counting.profile_tables(spark, tables, utc_day(0))
    assert sorted(row[2:7] for row in collect_rows(profile_df)) == [
        (f"t{size}", "id", 1, size, size) for size in range(5)
    ]


def test_read_failures_are_isolated_to_affected_counts(spark, tmp_path, caplog):
    write_rows(tmp_path / "sound.parquet", [(1,), (1,)], "sound_id BIGINT")
    write_rows(
        tmp_path / "mixed.parquet" / "a.parquet",
        [(1, 1)],
        "fine_id BIGINT, mixed_id BIGINT",
    )
    write_rows(
        tmp_path / "mixed.parquet" / "b.parquet",
        [(2, "x")],
        "fine_id BIGINT, mixed_id STRING",
    )
    write_rows(tmp_path / "torn.parquet" / "a.parquet", [(1,)], "torn_id BIGINT")
    # This file is intentionally corrupt.
    (tmp_path / "torn.parquet" / "b.parquet").write_bytes(b"not a Parquet file")
    valid, mixed, corrupt, missing = folder_tables(
        spark, str(tmp_path), dict.fromkeys(["sound", "mixed", "torn", "gone"], ())
    )
    targets = [
        (valid, "sound_id"),
        (valid, "lost_id"),
        (mixed, "fine_id"),
        (mixed, "mixed_id"),
        (corrupt, "torn_id"),
    ]

    counts_df = counting.column_distinct_counts(
        spark, [*targets, *targets, (missing, "gone_id")]
    )
    assert counts_df.count() == 6 and counts_by_column(counts_df) == {
        "sound_id": (2, 1),
        "lost_id": (2, None),
        "fine_id": (2, 2),
        "mixed_id": (2, None),
        "torn_id": (None, None),
        "gone_id": (None, None),
    }
    assert all(
        bool(row.error_text) == (row.distinct_values is None)
        for row in counts_df.collect()
    )
    assert sum(record.name == counting.__name__ for record in caplog.records) == 4


def test_distinct_counts_raise_on_unwritable_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            get_checkpoint_dir(spark)
            (checkpoint_dir,) = tmp_path.iterdir()
            checkpoint_dir.rmdir()
            checkpoint_dir.touch()
            with pytest.raises(Exception, match="not a directory|checkpoint"):
                counting.column_distinct_counts(
                    spark, [(SourceTable("t", lambda: spark.range(3)), "id")]
                )


def test_distinct_counts_raise_on_job_cancellation(spark):
    slow_table = SourceTable(
        "t",
        lambda: spark.range(10**6).selectExpr(
            "reflect('java.lang.Thread', 'sleep', 5L) AS id"
        ),
    )

    def run_count_job():
        spark.sparkContext.setJobGroup(
            "doomed", "a count that is cancelled", interruptOnCancel=True
        )
        return counting.column_distinct_counts(spark, [(slow_table, "id")])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_count_job)
        while wait([future], 0.5).not_done:
            spark.sparkContext.cancelJobGroup("doomed")
    with pytest.raises(Exception, match="cancelled"):
        future.result()


def test_missing_primary_key_column_is_logged(spark, caplog):
    keys_df = list_primary_keys(
        spark, [SourceTable("t", lambda: spark.range(1), ["id", "line"])]
    )
    assert [row.column_name for row in keys_df.collect()] == ["id"]
    assert caplog.messages == ["Table t lacks its declared key column line."]


def test_discovers_lookups_in_catalog_schema(spark):
    spark.sql("CREATE DATABASE depot")
    spark.range(3).toDF("TagTypeId").write.saveAsTable("depot.tag_types")
    spark.range(9).selectExpr("id % 3 AS TagTypeId").write.saveAsTable("depot.tags")
    lookups_df = discover_lookups(
        spark, catalog_tables(spark, "depot", {"tag_types": ["TagTypeId"]})
    )
    assert sorted(
        collect_rows(
            lookups_df.select(
                "schema_name", "table_name", "table_name_pk", "lookup_class"
            )
        )
    ) == [
        ("depot", "tag_types", "tag_types", "STRONG"),
        ("depot", "tags", "tag_types", "STRONG"),
    ]


@pytest.fixture(scope="module")
def wide():
    """Return columns with exact keys and dependencies, plus near misses violated by one row among rare values."""
    rng, row_ids = random.Random(1), range(1500)
    return {
        "serial": list(row_ids),
        "order": [n // 3 for n in row_ids],
        "line": [n % 3 for n in row_ids],
        "near_line": [0 if n == 1499 else n % 3 for n in row_ids],
        "customer": [n // 30 or None for n in row_ids],
        "near_customer": [7 if n == 1498 else n // 30 for n in row_ids],
        "sparse": [n // 6 if n >= 1470 else None for n in row_ids],
        "noise": [rng.randrange(1200) for _ in row_ids],
        "constant": [1 for _ in row_ids],
        "region": [
            rng.choice(["a", "A"]) if n == 5 else "aA "[n // 600] for n in row_ids
        ],
    }


@pytest.fixture(scope="module")
def wide_table(frame, wide):
    return frame(
        zip(*wide.values()),
        ", ".join(
            f"`{name}` {'STRING' if name == 'region' else 'INT'}" for name in wide
        ),
    )


def test_unique_keys_match_brute_force(wide, wide_table):
    def is_unique(*names):
        return len(set(zip(*map(wide.get, names)))) == 1500

    non_null_columns = sorted(
        name for name, values in wide.items() if None not in values
    )
    expected = [(name, 1, 1500) for name in non_null_columns if is_unique(name)]
    non_unique_columns = [name for name in non_null_columns if not is_unique(name)]
    expected += [
        (f"{a},{b}", 2, 1500)
        for a, b in combinations(non_unique_columns, 2)
        if is_unique(a, b)
    ]
    assert ("line,order", 2, 1500) in expected
    assert sorted(
        collect_rows(dependencies.find_unique_keys(wide_table, list(wide)))
    ) == sorted(expected)


def test_functional_dependencies_match_brute_force(wide, wide_table):
    expected = []
    for determinant, dependent in permutations(wide, 2):
        pairs = [
            (x, y) for x, y in zip(wide[determinant], wide[dependent]) if x is not None
        ]
        determinant_values, dependent_values = (
            {pair[side] for pair in pairs} for side in (0, 1)
        )
        if (
            len(set(pairs)) == len(determinant_values) < len(pairs)
            and len(dependent_values) > 1
        ):
            expected.append(
                (determinant, dependent, len(determinant_values), len(dependent_values))
            )
    assert ("order", "customer", 500, 50) in expected
    assert sorted(
        collect_rows(dependencies.find_functional_dependencies(wide_table, list(wide)))
    ) == sorted(expected)


def test_enrich_preserves_row_count_with_duplicate_lookup_keys(frame):
    source_df = frame([(1,), (1,), (2,), (9,), (None,)], "code INT")
    lookup_df = frame(
        [(1, "a"), (1, "b"), (2, None), (None, "c")], "key BIGINT, name STRING"
    )
    enriched_rows = collect_rows(
        enrich(source_df, [Mapping("code", lookup_df, "key", ["name"])]).orderBy("code")
    )
    assert enriched_rows == [
        (None, None, 0),
        (1, "b", 0),
        (1, "b", 0),
        (2, None, 0),
        (9, None, 1),
    ]
    with pytest.raises(ValueError):
        enrich(source_df, [Mapping("code", lookup_df, "key", ["name"])] * 2)
