"""Helpers for writing micro-batches to tables. Spark may run a batch twice, so every operation is safe to retry."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from keyscout.operators.joins import skew_join
from keyscout.session import session_settings
from keyscout.sources.buckets import BucketedTable
from keyscout.sources.scratch import scratch_scope


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each batch's new or updated rows to `process_batch` and checkpoints in `output_dir`."""

    def process_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution (AQE), but the per-batch merges are batch queries that need it.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_scope():
            process_batch(batch, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_with_aqe)
    return writer.option("checkpointLocation", f"{output_dir}/progress")


def current_batch_id(spark: SparkSession) -> Column:
    """Return the current micro-batch ID as a column.

    Spark exposes the ID only to tasks, so a single-task scalar subquery reads it once per batch.
    """

    def get_batch_id(values):
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(values),
        )

    return (
        spark.range(0, 1, 1, 1).select(arrow_udf(get_batch_id, "bigint")("id")).scalar()
    )


def replace_rows(
    table: BucketedTable, keys_df: DataFrame, updates_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Atomically replace the rows matching `keys_df` with `updates_df`, and return the affected buckets' contents."""
    return table.update(
        keys_df,
        lambda existing_df: updates_df.unionByName(
            skew_join(existing_df, keys_df, on, "left_anti")
        ),
    )


def append_to_journal(df: DataFrame, journal: str, split_by: str) -> DataFrame:
    """Write a batch to an append-only journal and return only the appended rows. Readers must tolerate duplicates.

    Files are partitioned by the `split_by` column, so filters on that column can skip files.
    """
    batch_dir = f"{journal}/{uuid.uuid4().hex}"
    df.withColumn("split", col(split_by)).write.partitionBy("split").parquet(batch_dir)
    return read_journal(df.sparkSession, batch_dir, df.schema)


def read_journal(spark: SparkSession, journal: str, schema: StructType) -> DataFrame:
    """Read all rows appended to a journal."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(journal)
    )
