"""Approximate versions of the expensive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.config import DEFAULT_RUN_TIME
from keyscout.functions.names import key_like_names
from keyscout.operators import estimates
from keyscout.operators.records import explode_key_cells
from keyscout.operators.scoring import classified_keys
from keyscout.operators.similarity import similar_columns
from keyscout.plans.inventory import profile_keys
from keyscout.schemas import CLASS_COLUMNS, PK_KEY
from keyscout.sources.inputs import read_input
from keyscout.sources.scratch import materialize, resolve_output_dir
from keyscout.sources.stored import read_stored
from keyscout.sources.tables import replace_table, scan_table, table_location


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every key-like column in the ingested records."""
    counts = estimates.count_approximately(
        explode_key_cells(read_input(spark, data_dir, "source_records"))
    )
    return counts.withColumnRenamed("distinct_values", "approx_distinct")


def approx_lookup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each registered primary key using approximate distinct counts."""
    profile = materialize(
        profile_keys(
            spark, data_dir, DEFAULT_RUN_TIME, counter=estimates.count_approximately
        )
    )
    metric_columns = [
        "pk_num_fk_columns",
        "pk_size_class",
        "pk_name_score",
        "pk_lookup_score",
    ]
    return classified_keys(profile).select(*PK_KEY, *metric_columns, *CLASS_COLUMNS)


def monthly_distinct_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sketches of the records into the `monthly_sketches` table and estimate monthly and cumulative distinct counts.

    Updates are incremental: later runs with the same output directory only need the new records.
    """
    table_path = f"{resolve_output_dir(spark, output_dir)}/monthly_sketches"
    sketches = estimates.monthly_sketches(
        explode_key_cells(read_input(spark, data_dir, "source_records"), "extracted_at")
    )
    if table_location(spark, table_path):
        sketches = estimates.merge_sketches(scan_table(spark, table_path), sketches)
    return estimates.running_estimates(replace_table(sketches, table_path))


def approx_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of key columns within a database that have similar value sets, regardless of column name."""
    return similar_columns(
        explode_key_cells(read_input(spark, data_dir, "source_records"))
    )


def approx_wide_table_profile(
    spark: SparkSession, data_dir: str, table: str = "shipments"
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts for a table's key-like columns."""
    df = read_stored(spark, data_dir, table)
    return estimates.approximate_table_profile(df, key_like_names(df.columns))


def approx_heavy_values(
    spark: SparkSession, data_dir: str, table: str = "shipments"
) -> DataFrame:
    """Find the heavy hitters (values with a frequency of at least 5%) in each of a table's key-like columns."""
    df = read_stored(spark, data_dir, table)
    return estimates.find_frequent_values(df, key_like_names(df.columns))


def sampled_distinct_estimate(
    spark: SparkSession,
    data_dir: str,
    table: str = "shipments",
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate the distinct counts of a table's key-like columns from a random sample of its rows."""
    df = read_stored(spark, data_dir, table)
    return estimates.estimate_from_sample(
        df.sample(fraction, seed), key_like_names(df.columns), df.count()
    )
