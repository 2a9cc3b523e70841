"""Deterministic, bounded-size sampling for models that are fitted in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from keyscout.sources.scratch import collect_aggregates


def bounded_sample(df: DataFrame, max_rows: int, *hash_columns: str) -> DataFrame:
    """Return up to `max_rows` rows with the smallest hashes of `hash_columns`, and at least one if `df` is non-empty.

    A prefilter drops nearly all other rows, so the sort input does not grow with the number of partitions.
    """
    hashed = df.withColumn(
        "_draw", shiftrightunsigned(xxhash64(*hash_columns), 11) / 2**53
    )
    stats = collect_aggregates(hashed, rows="count(*)", least="min(_draw)")
    threshold = max((2 * max_rows + 100) / max(stats.rows, 1), stats.least or 0)
    return (
        hashed.filter(col("_draw") <= threshold)
        .orderBy("_draw")
        .limit(max_rows)
        .drop("_draw")
    )
