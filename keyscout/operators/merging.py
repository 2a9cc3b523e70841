"""Change-only upserts and additive schema evolution, as transformations whose result overwrites the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lag,
    lead,
    lit,
    max_by,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from keyscout.operators.joins import skew_join
from keyscout.schemas import COLUMN_KEY, MEASURES
from keyscout.sources.scratch import materialize


def _flag_changes(
    runs: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Add `is_change`: whether a row is the first for its key or differs from the previous row in a tracked column.

    A key has at most one row per run, which bounds the window size. Duplicate rows for a key and timestamp fail the
    job, because their order would be nondeterministic.
    """
    time_window = Window.partitionBy(*keys).orderBy(timestamp_col)
    values = struct(*tracked_cols)
    duplicate_error = raise_error(
        concat(lit("several source rows for "), to_json(struct(*keys, timestamp_col)))
    )
    has_changed = ~values.eqNullSafe(lag(values).over(time_window))
    return runs.withColumn(
        "is_change",
        when(
            lag(timestamp_col).over(time_window) == col(timestamp_col), duplicate_error
        ).otherwise(has_changed),
    )


def build_version_history(
    runs: DataFrame,
    keys: Sequence[str] = COLUMN_KEY,
    tracked_cols: Sequence[str] = MEASURES,
    timestamp_col: str = "load_ts",
) -> DataFrame:
    """Build an SCD Type 2 history of each key's tracked columns, with the number of `measurements` per version."""
    key_window = Window.partitionBy(*keys)
    time_window = key_window.orderBy(timestamp_col)
    numbered_runs = runs.withColumns(
        {
            "position": row_number().over(time_window),
            "runs": count("*").over(key_window),
        }
    )
    next_start = coalesce(lead("position").over(time_window), col("runs") + 1)
    version_starts = _flag_changes(
        numbered_runs, keys, tracked_cols, timestamp_col
    ).filter("is_change")
    return version_starts.select(
        *keys,
        *tracked_cols,
        col(timestamp_col).alias("valid_from"),
        lead(timestamp_col).over(time_window).alias("valid_to"),
        (next_start - col("position")).alias("measurements"),
    )


def get_latest_versions(
    runs: DataFrame,
    keys: Sequence[str] = COLUMN_KEY,
    tracked_cols: Sequence[str] = MEASURES,
    timestamp_col: str = "load_ts",
) -> DataFrame:
    """Return each key's latest tracked values, the timestamp of their last change, and their 1-based `version`."""
    changes = _flag_changes(runs, keys, tracked_cols, timestamp_col).filter("is_change")
    latest_values = (
        max_by(name, timestamp_col).alias(name)
        for name in [*tracked_cols, timestamp_col]
    )
    return changes.groupBy(*keys).agg(*latest_values, count("*").alias("version"))


def upsert_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = COLUMN_KEY,
    tracked_cols: Sequence[str] = MEASURES,
    timestamp_col: str = "load_ts",
) -> DataFrame:
    """Insert new keys, and update a row and its timestamp only if a tracked value changed. Rows are never deleted.

    `source` may contain multiple runs. They are applied in one pass, equivalent to merging them in timestamp order:
    a value that changes and then reverts still updates the timestamp. Target rows with duplicate keys are merged
    independently.
    """
    latest = materialize(get_latest_versions(source, keys, tracked_cols, timestamp_col))
    incoming = latest.select(
        *keys,
        struct(*tracked_cols).alias("_new"),
        col(timestamp_col).alias("_stamp"),
        "version",
    )
    has_changed = col("_new").isNotNull() & (
        (col("version") > 1) | (col("_new") != struct(*tracked_cols))
    )
    new_values = {name: col("_new")[name] for name in tracked_cols} | {
        timestamp_col: col("_stamp")
    }
    # A left join and an anti join can both be split on a skewed target key; a full outer join cannot.
    merged = skew_join(target, incoming, keys, "left").withColumns(
        {
            name: when(has_changed, value).otherwise(col(name))
            for name, value in new_values.items()
        }
    )
    inserted = latest.drop("version").join(
        target.select(*keys).distinct(), list(keys), "left_anti"
    )
    return merged.select(*target.columns).unionByName(
        inserted, allowMissingColumns=True
    )


def add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add any missing columns from `schema` as typed nulls. This operation is idempotent."""
    missing_fields = [
        field for field in StructType.fromDDL(schema) if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
