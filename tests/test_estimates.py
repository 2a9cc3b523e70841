"""Tests that compare approximate reports with exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from keyscout.definitions import load_sql_definition
from keyscout.functions.names import key_like_names
from keyscout.operators.estimates import (
    count_approximately,
    estimate_from_sample,
    find_frequent_values,
)
from keyscout.operators.similarity import similar_columns
from keyscout.plans import estimates
from tests.support import row_multiset, record, collect_rows, run_sql, write_inputs

TABLE_IDENTIFIER_EXPRS = [
    "'shop' AS database_name",
    "'sales' AS schema_name",
    "'T' AS table_name",
]


@pytest.fixture(scope="module")
def estate(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def values_by_month(estate):
    """Return the distinct non-null values of each landed key-like column, grouped by month start date."""
    columns = defaultdict(lambda: defaultdict(set))
    for _, *table_key, extracted_at, _, name, value in collect_rows(
        run_sql(estate, load_sql_definition("landed_cells"))
    ):
        if key_like_names([name]):
            months = columns[(*table_key, name)]
            if value is not None:
                months[extracted_at.date().replace(day=1)].add(value)
    return columns


@pytest.fixture(scope="module")
def values(values_by_month):
    return {
        column: set().union(*months.values())
        for column, months in values_by_month.items()
    }


@pytest.fixture(scope="module")
def shipments(data_root):
    table = pq.read_table(data_root / "sf0.1" / "shipments.parquet")
    return {
        name: Counter(table[name].drop_null().to_pylist())
        for name in key_like_names(table.column_names)
    }


def assert_close_counts(estimated: dict, exact: dict):
    assert estimated == {
        key: pytest.approx(count, rel=0.05, abs=1 if count else 0)
        for key, count in exact.items()
    }


def test_distinct_count_estimates(spark, estate, values):
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_key_profile(spark, estate))
    }
    assert_close_counts(
        estimated, {column: len(distinct) for column, distinct in values.items()}
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    cells_df = spark.range(300_000).selectExpr(
        *TABLE_IDENTIFIER_EXPRS,
        "'Id' AS column_name",
        "CAST(id AS STRING) AS cell_value",
    )
    (row,) = collect_rows(count_approximately(cells_df.coalesce(1)))
    assert row[4] == pytest.approx(300_000, rel=0.03)
    assert collect_rows(
        count_approximately(cells_df.union(cells_df).repartition(7))
    ) == [row]


def test_monthly_and_cumulative_estimates(spark, estate, values_by_month):
    result = collect_rows(estimates.monthly_distinct_summaries(spark, estate))
    monthly, cumulative = {}, {}
    for column, months in values_by_month.items():
        for month, distinct in months.items():
            monthly[(*column, month)] = len(distinct)
            cumulative[(*column, month)] = len(
                set().union(*(seen for start, seen in months.items() if start <= month))
            )
    assert_close_counts({row[:5]: row[5] for row in result}, monthly)
    assert_close_counts({row[:5]: row[6] for row in result}, cumulative)


def test_monthly_sketches_update_incrementally(spark, tmp_path):
    initial_dir = write_inputs(
        tmp_path / "old",
        source_records=[record(1, "T", {"Id": ""}), record(2, "T", {"Id": "a"})],
    )
    incremental_dir = write_inputs(
        tmp_path / "new",
        source_records=[
            record(3, "T", {"Id": "a"}),
            record(4, "T", {"Id": "b"}, at=31),
        ],
    )
    estimates.monthly_distinct_summaries(spark, initial_dir, str(tmp_path))
    updated_df = estimates.monthly_distinct_summaries(
        spark, incremental_dir, str(tmp_path)
    )
    assert [row[5:] for row in sorted(collect_rows(updated_df))] == [(2, 2), (1, 3)]


def test_column_similarity_approximates_exact_jaccard(spark, estate, values):
    estimated = {
        (row[:4], (row[0], *row[4:7])): row[7]
        for row in collect_rows(estimates.approx_value_overlap(spark, estate))
    }
    columns = sorted(
        column for column, distinct in values.items() if len(distinct) >= 20
    )
    exact = {
        (a, b): len(values[a] & values[b]) / len(values[a] | values[b])
        for a, b in combinations(columns, 2)
        if a[0] == b[0]
    }
    assert (
        estimated
        and {pair for pair, similarity in exact.items() if similarity >= 0.8}
        <= estimated.keys()
    )
    assert all(
        exact[pair] >= 0.6 and abs(exact[pair] - estimate) < 0.05
        for pair, estimate in estimated.items()
    )


def test_similarity_when_cardinality_exceeds_sketch_size(spark):
    offsets_expr = (
        "stack(4, 'A', 0, 'B', 0, 'C', 2000, 'D', 9000) AS (column_name, start)"
    )
    cells_df = (
        spark.range(20_000)
        .selectExpr("id", offsets_expr)
        .selectExpr(
            *TABLE_IDENTIFIER_EXPRS, "column_name", "string(id + start) AS cell_value"
        )
    )
    similarities = {
        row[3] + row[6]: row[7] for row in collect_rows(similar_columns(cells_df))
    }
    assert similarities == {
        "AB": 1,
        "AC": pytest.approx(18 / 22, abs=0.04),
        "BC": pytest.approx(18 / 22, abs=0.04),
    }


def test_wide_table_estimates(spark, data_root, shipments):
    result = collect_rows(
        estimates.approx_wide_table_profile(spark, str(data_root / "sf0.1"))
    )
    assert {name: total - nulls for name, total, nulls, _ in result} == {
        name: counts.total() for name, counts in shipments.items()
    }
    assert all(estimate <= total - nulls for _, total, nulls, estimate in result)
    assert_close_counts(
        {row[0]: row[3] for row in result},
        {name: len(counts) for name, counts in shipments.items()},
    )


def test_heavy_hitter_estimates(spark, data_root, shipments):
    result = {
        row[:2]: row[2:]
        for row in collect_rows(
            estimates.approx_heavy_values(spark, str(data_root / "sf0.1"))
        )
    }
    exact = {}
    for name, counts in shipments.items():
        non_nulls = counts.total()
        exact |= {
            (name, str(value).lower()): (non_nulls, count)
            for value, count in counts.items()
            if count >= 0.04 * non_nulls
        }
    assert (
        {key for key, (non_nulls, count) in exact.items() if count >= 0.05 * non_nulls}
        <= result.keys()
        <= exact.keys()
    )
    assert all(
        exact[key][0] == non_nulls and abs(exact[key][1] - n) <= non_nulls / 100
        for key, (non_nulls, n) in result.items()
    )


def test_detects_heavy_hitters_of_any_type_among_rare_values(spark):
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "CAST(IF(id % 20 = 0, 1.5, id + 2) AS DECIMAL(12, 2)) AS price",
        "CASE WHEN id % 2 = 1 THEN NULL WHEN id % 40 = 0 THEN '' WHEN id < 7000 THEN 'x' ELSE string(id) END AS tag",
        "id % 26 > 0 AS paid",
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in collect_rows(find_frequent_values(df, df.columns))
    }
    assert heavy_hitters == {
        ("price", "1.50"): (200_000, pytest.approx(10_000, abs=400)),
        ("tag", ""): (100_000, pytest.approx(5_000, abs=200)),
        ("paid", "true"): (200_000, 192_307),
    }


def test_sampled_estimates_are_within_bounds_and_error_tolerance(
    spark, data_root, shipments
):
    errors = []
    for row in estimates.sampled_distinct_estimate(
        spark, str(data_root / "sf0.1")
    ).collect():
        exact = len(shipments[row.column_name])
        assert row.sample_rows < 0.12 * row.total_rows
        assert (
            row.lower_bound <= min(exact, row.estimated_distinct)
            and row.estimated_distinct <= row.upper_bound
        )
        errors.append(abs(row.estimated_distinct - exact) / max(exact, 1))
    assert max(errors) < 0.5 and sum(errors) / len(errors) < 0.06


def test_full_sample_returns_exact_counts(spark):
    df = spark.range(500).selectExpr("id", "nullif(id % 70, 0) AS code")
    assert row_multiset(estimate_from_sample(df, ["id", "code"], 500)).keys() == {
        ("id", 500, 500, 500, 500, 500),
        ("code", 500, 500, 69, 69, 69),
    }
