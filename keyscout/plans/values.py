"""Reports that analyze the values in the landed records, beyond names and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.operators import landed, overlap, profiling
from keyscout.operators.records import value_sets
from keyscout.operators.scoring import verified_keys
from keyscout.plans.inventory import (
    declared_primary_keys,
    registry_targets,
    target_key_columns,
)
from keyscout.schemas import COLUMN_KEY
from keyscout.session import run_concurrently, small_tasks
from keyscout.sources.inputs import read_input
from keyscout.sources.scratch import materialize


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_records")


def _name_match_metrics(
    spark: SparkSession, data_dir: str, *metric_cols: str
) -> DataFrame:
    records = _read_records(spark, data_dir)
    with small_tasks(records):
        metrics = overlap.compare_name_matches(
            records, declared_primary_keys(spark, data_dir)
        )
    return metrics.select(*COLUMN_KEY, "table_name_pk", *metric_cols)


def column_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, distinct and integer counts, value range and length for every landed column."""
    records = _read_records(spark, data_dir)
    with small_tasks(records):
        return materialize(landed.column_value_stats(records))


def top_key_values(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the `count` most frequent values of every landed key column, to expose skew and placeholder codes."""
    return landed.top_key_values(_read_records(spark, data_dir), count)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every declared primary key against the landed records."""
    records = _read_records(spark, data_dir)
    with small_tasks(records):
        return materialize(
            landed.primary_key_violations(
                records, declared_primary_keys(spark, data_dir)
            )
        )


def infer_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate key columns for landed tables with no declared primary key."""
    return landed.infer_primary_keys(
        _read_records(spark, data_dir), declared_primary_keys(spark, data_dir)
    )


def verify_matches_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name match, count how many foreign key values exist in the primary key."""
    return _name_match_metrics(
        spark,
        data_dir,
        "fk_values",
        "pk_values",
        "shared_values",
        "orphan_cells",
        "containment",
    )


def match_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name match, compute the join's output row count and whether it would fan out."""
    return _name_match_metrics(
        spark, data_dir, "join_rows", "max_fk_repeats", "max_pk_repeats", "join_shape"
    )


def verified_lookup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each registered key before and after dropping name matches that fail value verification."""
    targets = materialize(registry_targets(spark, data_dir))
    value_blocks, columns = run_concurrently(
        spark,
        lambda: materialize(
            value_sets(
                profiling.target_key_cells(_read_records(spark, data_dir), targets)
            )
        ),
        lambda: materialize(target_key_columns(spark, data_dir, targets)),
    )
    return verified_keys(
        materialize(
            profiling.attach_distinct_counts(
                columns, profiling.count_blocks(value_blocks)
            )
        ),
        value_blocks,
    )


def inclusion_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inclusion dependencies: key-like columns with at least 90% of their values contained in a primary key."""
    return overlap.inclusion_dependencies(
        _read_records(spark, data_dir), declared_primary_keys(spark, data_dir)
    )


def duplicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed tables with identical content, typically lookups copied between databases."""
    return landed.find_duplicate_tables(_read_records(spark, data_dir))


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between the landed records and the source catalog."""
    return landed.detect_schema_drift(
        _read_records(spark, data_dir), read_input(spark, data_dir, "catalog_columns")
    )
