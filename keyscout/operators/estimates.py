"""Approximate profiling with small mergeable sketches, for data too large to count exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    spark_partition_id,
    trunc,
)

from keyscout.functions.names import quoted
from keyscout.functions.times import utc_date
from keyscout.functions.values import number_sql, text_sql
from keyscout.operators.counting import stack_values
from keyscout.schemas import COLUMN_KEY
from keyscout.session import session_settings
from keyscout.sources.inputs import literal_rows
from keyscout.sources.scratch import materialize

# HyperLogLog sketches have 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14
MAX_TRACKED_VALUES = 2_000
MAX_REPORTED_VALUES = 400
MERGE_BUCKETS = 1_024

# By default, a task with over 128 groups falls back to sort-based aggregation instead of keeping sketches in memory.
# Sketches grow only as values are added, so this many need at most 256 MB and usually far less.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"}


def materialize_sketches(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregation that builds one sketch per column, with `SKETCH_SETTINGS` applied."""
    with session_settings(aggregated_df.sparkSession, SKETCH_SETTINGS):
        return materialize(aggregated_df)


def _hash_sql(text_expr: str) -> str:
    """Return SQL that hashes a string before sketching, because Spark's sketches skip empty strings."""
    return f"IF({text_expr} IS NULL, NULL, xxhash64({text_expr}))"


def _sketch_sql(number_expr: str = _hash_sql("cell_value")) -> str:
    return f"hll_sketch_agg({number_expr}, {SKETCH_BITS}) AS sketch"


def _estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def count_approximately(cell_rows: DataFrame) -> DataFrame:
    """Estimate `distinct_values` per column. Each task shuffles one sketch per column, regardless of cardinality."""
    sketches_df = cell_rows.groupBy(*COLUMN_KEY).agg(F.expr(_sketch_sql()))
    return materialize_sketches(
        sketches_df.select(
            *COLUMN_KEY, _estimate_distinct_count("sketch").alias("distinct_values")
        )
    )


def monthly_sketches(cell_rows: DataFrame) -> DataFrame:
    """Build one sketch per column and UTC month of `extracted_at`, skipping months with no non-null values."""
    month = trunc(utc_date("extracted_at"), "month").alias("month_start")
    non_null_df = cell_rows.filter("cell_value IS NOT NULL")
    return materialize_sketches(
        non_null_df.groupBy(*COLUMN_KEY, month).agg(F.expr(_sketch_sql()))
    )


def merge_sketches(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge new monthly sketches into the stored ones without double-counting values."""
    return (
        stored_df.unionByName(new_df)
        .groupBy(*COLUMN_KEY, "month_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def running_estimates(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts using only the monthly sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(*COLUMN_KEY).orderBy("month_start")
    )
    return sketches_df.withColumn("so_far", cumulative_sketch).select(
        *COLUMN_KEY,
        "month_start",
        _estimate_distinct_count("sketch").alias("month_distinct"),
        _estimate_distinct_count("so_far").alias("running_distinct"),
    )


def _aggregate_by_bucket(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Aggregate a typed table's columns in one pass, returning one row per `slot` and bucket of input partitions.

    Merging by bucket and then by column prevents any single task from receiving a sketch from every partition.
    """
    by_bucket = df.withColumn("_bucket", spark_partition_id() % MERGE_BUCKETS).groupBy(
        "_bucket"
    )
    totals_df = by_bucket.agg(
        F.expr(f"array({', '.join(f'struct({sql})' for sql in agg_exprs)}) AS figures")
    )
    return totals_df.select(posexplode("figures").alias("slot", "figures")).select(
        "slot", "figures.*"
    )


def approximate_table_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an estimated distinct count for each column of a typed table."""
    value_exprs = [
        number_sql(df.schema[name]) or _hash_sql(text_sql(df.schema[name]))
        for name in columns
    ]
    buckets_df = _aggregate_by_bucket(
        df,
        [
            f"count(*) AS seen, count({expr}) AS filled, {_sketch_sql(expr)}"
            for expr in value_exprs
        ],
    )
    totals_df = buckets_df.groupBy("slot").agg(
        F.expr("sum(seen) AS total_rows"),
        F.expr("sum(seen - filled) AS null_rows"),
        least(_estimate_distinct_count(hll_union_agg("sketch")), F.sum("filled")).alias(
            "approx_distinct"
        ),
    )
    slots_df = literal_rows(
        df.sparkSession, enumerate(columns), "slot INT, column_name STRING"
    )
    return slots_df.join(totals_df, "slot", "left").drop("slot").fillna(0)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.045
) -> DataFrame:
    """Find values whose approximate fraction of a column's non-null rows is at least `min_support`.

    Uses fixed-size frequent-items sketches, with a count error below 0.5% of the column's non-null rows.
    """
    top_k_sql = (
        f"approx_top_k({{}}, {MAX_REPORTED_VALUES}, {MAX_TRACKED_VALUES})".format
    )
    agg_exprs = [
        f"count({name}) AS filled, CAST({top_k_sql(name)} AS ARRAY<STRUCT<item: STRING, count: BIGINT>>) AS top"
        for name in map(quoted, columns)
    ]
    buckets_df = _aggregate_by_bucket(df, agg_exprs).withColumn(
        "filled_rows", F.sum("filled").over(Window.partitionBy("slot"))
    )
    frequent_df = (
        buckets_df.select("slot", "filled_rows", inline("top"))
        .groupBy("slot", col("item").alias("value_text"), "filled_rows")
        .agg(F.sum("count").alias("approx_rows"))
        .filter(
            f"value_text IS NOT NULL AND approx_rows >= {min_support}D * filled_rows"
        )
    )
    return frequent_df.select(
        get(lit(list(columns)), "slot").alias("column_name"), *frequent_df.columns[1:]
    )


def estimate_from_sample(
    sample_df: DataFrame, columns: Sequence[str], total_rows: int
) -> DataFrame:
    """Estimate each column's distinct count from a uniform row sample of a table with `total_rows` rows.

    The number of unseen values is extrapolated from singletons (values sampled exactly once) using the first-order
    jackknife of Haas and Stokes (1998). It is applied only to rare values, so skew cannot bias the estimate downward.
    `lower_bound` is guaranteed; `upper_bound` is the estimate assuming every singleton is unique in the full table.
    """
    rare_predicate = "is_value AND seen <= 10"
    stats_df = (
        stack_values(sample_df, columns)
        .groupBy("slot", "number", "text")
        .agg(count("*").alias("seen"))
        .withColumn("is_value", F.expr("number IS NOT NULL OR text IS NOT NULL"))
        .groupBy("slot")
        .agg(
            F.expr("sum(seen) AS sample_rows"),
            F.expr("count_if(is_value) AS sample_distinct"),
            F.expr("count_if(is_value AND seen = 1) AS singles"),
            F.expr(f"count_if({rare_predicate}) AS rare_values"),
            F.expr(f"sum(IF({rare_predicate}, seen, 0)) AS rare_rows"),
        )
    )
    slots_df = literal_rows(
        sample_df.sparkSession, enumerate(columns), "slot INT, column_name STRING"
    )
    sample_rate = f"try_divide(sample_rows, {total_rows}L)"
    unseen_count = f"try_divide(rare_values, 1 - (1 - {sample_rate}) * try_divide(singles, rare_rows)) - rare_values"
    return (
        slots_df.join(stats_df, "slot", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            f"{total_rows}L AS total_rows",
            "sample_rows",
            f"sample_distinct + CAST(round(coalesce({unseen_count}, 0)) AS BIGINT) AS estimated_distinct",
            "sample_distinct AS lower_bound",
            f"sample_distinct + ceil(coalesce(try_divide(singles, {sample_rate}) - singles, {total_rows}L)) AS upper_bound",
        )
    )
