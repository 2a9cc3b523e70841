"""Streaming jobs that process raw staged measurements.

A late row can conflict with, and so invalidate, a measurement accepted much earlier. A journal therefore stores
one reconciled row per column and run, and is used to recompute the buckets that a batch affects. The journal and
results are bucketed by schema, so a batch reads and writes only the buckets of the schemas it contains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from keyscout.config import ScoringRules
from keyscout.operators.joins import skew_join
from keyscout.operators.merging import get_latest_versions
from keyscout.operators.scoring import classified_keys
from keyscout.operators.staging import (
    MEASUREMENT_KEY,
    accepted_rows,
    validate_staged,
    reconcile,
)
from keyscout.schemas import (
    CLASS_COLUMNS,
    COLUMN_KEY,
    PK_KEY,
    PROFILE_SCHEMA,
    SCHEMA_KEY,
)
from keyscout.sources.buckets import BucketedTable
from keyscout.sources.inputs import empty_dataframe
from keyscout.sources.scratch import materialize
from keyscout.streaming.sinks import for_each_batch, replace_rows

JOURNAL_TABLE = "measurements"
PROFILE_TABLE = "profile"
KEYS_TABLE = "lookup_keys"
KEY_COLUMNS = [
    *PK_KEY,
    "pk_num_fk_columns",
    "pk_size_class",
    "pk_lookup_score",
    *CLASS_COLUMNS,
]

# Partition by row count: Spark sizes tasks by compressed bytes, so better compression would mean more rows per task.
MEASUREMENTS_PER_TASK = 100_000


def _profile_table(output_dir: str) -> BucketedTable:
    return BucketedTable(f"{output_dir}/{PROFILE_TABLE}", PROFILE_SCHEMA, SCHEMA_KEY)


def _group_by_column(measurements_df: DataFrame) -> DataFrame:
    """Repartition reconciled measurements by column key. Rows per column are bounded by runs, not by duplicates."""
    num_partitions = math.ceil(measurements_df.count() / MEASUREMENTS_PER_TASK)
    return measurements_df.repartition(max(num_partitions, 1), *COLUMN_KEY)


def _extend_journal(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming measurements into the journal, sorted so that each column's repeated names compress well."""
    return reconcile(
        _group_by_column(existing_df.unionByName(incoming_df))
    ).sortWithinPartitions(*MEASUREMENT_KEY)


def _merge_measurements(
    batch: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the profile table. Return the affected buckets and the batch's reconciled measurements."""
    journal = BucketedTable(
        f"{output_dir}/{JOURNAL_TABLE}",
        f"{PROFILE_SCHEMA}, contradicted BOOLEAN",
        SCHEMA_KEY,
    )
    incoming_df = materialize(validate_staged(batch))
    history_df = journal.update(
        incoming_df, lambda existing_df: _extend_journal(existing_df, incoming_df)
    )
    # A bucket holds whole schemas. Filtering it to the batch's columns would shuffle more than recomputing them all.
    schemas_df = materialize(history_df.select(*SCHEMA_KEY).distinct())
    latest_df = get_latest_versions(accepted_rows(_group_by_column(history_df))).drop(
        "version"
    )
    return (
        replace_rows(_profile_table(output_dir), schemas_df, latest_df, SCHEMA_KEY),
        incoming_df,
    )


def keep_profile_current(staged: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the `profile` table: each column's latest accepted metrics and the time they last changed."""
    _profile_table(output_dir).create(staged.sparkSession)
    return for_each_batch(
        staged, output_dir, lambda batch, _: _merge_measurements(batch, output_dir)
    )


def keep_classes_current(
    staged: DataFrame, output_dir: str, rules: ScoringRules = ScoringRules()
) -> DataStreamWriter:
    """Maintain the `profile` and `lookup_keys` tables. Only the schemas present in a batch are rescored."""
    spark = staged.sparkSession
    schema = (
        classified_keys(empty_dataframe(spark, PROFILE_SCHEMA), rules)
        .select(*KEY_COLUMNS)
        .schema.toNullable()
        .toDDL()
    )
    keys_table = BucketedTable(f"{output_dir}/{KEYS_TABLE}", schema, PK_KEY[:2])
    for table in (_profile_table(output_dir), keys_table):
        table.create(spark)

    def reclassify(batch: DataFrame, _: int) -> None:
        profile_df, incoming_df = _merge_measurements(batch, output_dir)
        schemas_df = incoming_df.select(*SCHEMA_KEY).distinct()
        keys_df = classified_keys(
            skew_join(profile_df, schemas_df, SCHEMA_KEY, "left_semi"), rules
        )
        affected_schemas_df = schemas_df.toDF(*keys_table.bucket_by)
        replace_rows(
            keys_table,
            affected_schemas_df,
            keys_df.select(*KEY_COLUMNS),
            affected_schemas_df.columns,
        )

    return for_each_batch(staged, output_dir, reclassify)
