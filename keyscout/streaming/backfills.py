"""Backfills that replay a full input table through a streaming job and return the job's output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from keyscout.schemas import COLUMN_KEY, INPUT_SCHEMAS, RECORD_HEADERS_SCHEMA
from keyscout.sources.inputs import input_path, read_input
from keyscout.sources.scratch import new_scratch_dir
from keyscout.sources.tables import scan_table
from keyscout.streaming import measurements, records
from keyscout.streaming.runner import replay


def _backfill(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Callable[..., DataStreamWriter],
    schema: str | None = None,
) -> str:
    """Replay an input table through a job, and return the new output directory."""
    output_dir = new_scratch_dir(spark)
    replay(
        spark,
        input_path(data_dir, name),
        schema or INPUT_SCHEMAS[name],
        partial(job, output_dir=output_dir),
    )
    return output_dir


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged measurements, including late and duplicate rows, and return the profile table."""
    output_dir = _backfill(
        spark, data_dir, "staged_profiles", measurements.keep_profile_current
    )
    return scan_table(spark, f"{output_dir}/{measurements.PROFILE_TABLE}")


def stream_lookup_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged measurements and return each primary key's score and class."""
    output_dir = _backfill(
        spark, data_dir, "staged_profiles", measurements.keep_classes_current
    )
    return scan_table(spark, f"{output_dir}/{measurements.KEYS_TABLE}")


def stream_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all source records and return each key-like column's exact distinct count."""
    output_dir = _backfill(spark, data_dir, "source_records", records.count_key_values)
    return scan_table(
        spark,
        f"{output_dir}/{records.COUNTS_TABLE}",
        [*COLUMN_KEY, "distinct_values", "last_new_value_at"],
    )


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all source records and return landing zone and quarantine counts per database and day."""
    output_dir = _backfill(spark, data_dir, "source_records", records.land_records)
    return records.landing_summary(records.read_landed(spark, output_dir))


def stream_table_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all source records and return each table's daily counts of new and late records."""
    output_dir = _backfill(
        spark,
        data_dir,
        "source_records",
        records.count_table_activity,
        RECORD_HEADERS_SCHEMA,
    )
    return scan_table(spark, f"{output_dir}/{records.ACTIVITY_TABLE}")


def stream_unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all source records and return open and resolved alerts for codes used before their lookup row arrived."""
    job = partial(
        records.watch_unresolved_codes,
        relationships=read_input(spark, data_dir, "relationships"),
    )
    return scan_table(
        spark,
        f"{_backfill(spark, data_dir, 'source_records', job)}/{records.ALERTS_TABLE}",
    )
