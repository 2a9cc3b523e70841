"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance, disk usage and skew handling, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_ACTIONS = 8

# Spark sizes tasks by compressed bytes. Cells repeat their column names, so they are 10 to 30 times larger in memory.
SCAN_BYTES_PER_TASK = 16 * 2**20
SHUFFLE_BYTES_PER_TASK = 8 * 2**20
SHUFFLE_PARTITIONS_PER_SCAN_TASK = 4

# By default Spark reads 4,096 rows per batch and sends Python batches of up to 64 MB. Each batch is copied several
# times off-heap, where no limit applies and freed memory is often not returned to the OS.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("keyscout").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(scan: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes, so that a larger scan produces more tasks rather than larger ones.

    Only affects actions that run before the block exits. Existing lower size limits are preserved.
    """
    spark = scan.sparkSession
    scan_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    limits = {
        scan_size_key: SCAN_BYTES_PER_TASK,
        shuffle_size_key: SHUFFLE_BYTES_PER_TASK,
    }
    with session_settings(
        spark,
        {
            name: str(min(limit, _parse_byte_size(spark.conf.get(name))))
            for name, limit in limits.items()
        },
    ):
        min_partitions = int(
            spark.conf.get(initial_partitions_key, None) or shuffle_partitions(spark)
        )
        num_partitions = max(
            min_partitions,
            SHUFFLE_PARTITIONS_PER_SCAN_TASK * scan.select("*").rdd.getNumPartitions(),
        )
        with session_settings(spark, {initial_partitions_key: str(num_partitions)}):
            yield


def small_batch_settings(spark: SparkSession) -> dict[str, str]:
    """Return batch size settings that limit task memory use on long strings, preserving existing lower limits."""
    return {
        name: str(min(limit, _parse_byte_size(spark.conf.get(name))))
        for name, limit in BATCH_LIMITS.items()
    }


def use_small_batches(spark: SparkSession) -> None:
    """Apply `small_batch_settings` for the rest of the session, so they also cover lazily evaluated results."""
    for name, value in small_batch_settings(spark).items():
        spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
