"""Run streaming jobs on the available data, and replay stored tables to bootstrap their state."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyscout.session import session_settings, shuffle_partitions
from keyscout.sources.scratch import new_scratch_dir, remove_scratch_dir

# To keep results exact there is no watermark, so state is never evicted. Store it on disk rather than on the heap.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
ROWS_PER_STATE_PARTITION = 1_000_000
MAX_BATCH_ROWS = 500_000_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None
) -> Iterator[StreamingQuery]:
    partition_settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or shuffle_partitions(spark)
        )
    }
    with session_settings(spark, STATE_SETTINGS | partition_settings):
        query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def run_available(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Resume a job from its checkpoint, process all available data, and stop it.

    `state_partitions` applies only to a job's first run, and defaults to the session's shuffle partitions.
    """
    with _managed_query(
        spark, writer.trigger(availableNow=True), state_partitions
    ) as query:
        query.awaitTermination()


def run_one_batch(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Resume a job for one micro-batch, regardless of backlog. The long trigger interval prevents a second batch."""
    with _managed_query(
        spark, writer.trigger(processingTime="1 day"), state_partitions
    ) as query:
        while not (query.awaitTermination(0.05) or query.lastProgress):
            continue


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Stream all rows of a Parquet table through a job, as a backfill or as a test run before using live data.

    Uses `num_batches` batches, or more if one would exceed about `MAX_BATCH_ROWS`. The table is read in place unless
    it has fewer files than `num_batches`, in which case a temporary copy with smaller files is used. The job is stopped
    after its first batch and resumed from its checkpoint, so a job that cannot restart fails early.
    """
    source_df = spark.read.schema(schema).parquet(path)
    row_count = source_df.count()
    num_cores = spark.sparkContext.defaultParallelism
    temp_dir = (
        new_scratch_dir(spark)
        if len(source_df.inputFiles()) < max(num_batches, 2)
        else None
    )
    if temp_dir:
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / (num_batches * num_cores))
        ).parquet(temp_dir)
    num_files = len(spark.read.schema(schema).parquet(temp_dir or path).inputFiles())
    files_per_batch = math.ceil(
        num_files / max(num_batches, row_count / MAX_BATCH_ROWS)
    )
    state_partitions = min(
        shuffle_partitions(spark), max(num_cores, row_count // ROWS_PER_STATE_PARTITION)
    )
    for run in (run_one_batch, run_available):
        run(
            spark,
            job(read_parquet_stream(spark, temp_dir or path, schema, files_per_batch)),
            state_partitions,
        )
    if temp_dir:
        remove_scratch_dir(spark, temp_dir)
