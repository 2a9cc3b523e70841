"""Helpers to union, replicate, number and preview rows without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, spark_partition_id

from keyscout.session import shuffle_partitions
from keyscout.sources.inputs import literal_rows
from keyscout.sources.scratch import materialize

COPIES_PER_CHUNK = 50_000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. A balanced tree keeps plan analysis cheap for many inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def repeat_rows(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row by the count in its `copies` column, adding a zero-based index column `copy`.

    Large counts are split into chunks so that they are exploded in parallel.
    """
    chunks = df.filter("copies > 0").withColumn(
        "_first", expr(f"explode(sequence(0L, copies - 1, {chunk}L))")
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_index = expr(f"explode(sequence(_first, least(_first + {chunk}, copies) - 1))")
    return repartitioned.withColumn("copy", copy_index).drop("_first", "copies")


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column | None = None
) -> DataFrame:
    """Add `offset`, the count (or total weight) of all preceding rows when sorted by `order_by`.

    Each range partition is summed by its own task. Only one value per partition is collected and broadcast.
    """
    weighted = df.withColumn("_weight", lit(1) if weight is None else weight)
    partitioned = materialize(
        weighted.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals = sorted(
        partitioned.groupBy("_range").agg(F.sum("_weight")).collect()
    )
    start_offsets = zip(
        (partition_id for partition_id, _ in partition_totals),
        accumulate((total for _, total in partition_totals), initial=0),
    )
    start_offsets = literal_rows(
        df.sparkSession, start_offsets, "_range INT, _start BIGINT"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("_start") + F.sum("_weight").over(running_window) - col("_weight")
    return partitioned.join(broadcast(start_offsets), "_range").select(
        *df.columns, offset.alias("offset")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a one-based row number in `place`.

    For counts up to 1,000, Spark applies the limit within each task before the shuffle, so large groups cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def preview(
    df: DataFrame, columns: Sequence[str], count: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows of the selected columns. Without `order_by`, the rows are arbitrary."""
    return (df.orderBy(*order_by) if order_by else df).select(*columns).limit(count)
