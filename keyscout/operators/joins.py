"""Equi-joins for skewed data, where one table, key name or value may account for a large fraction of all rows.

| Function | Use it when |
| --- | --- |
| `bloom_filter`, `split_by_bloom_filter` | a large input should be filtered or split before its first shuffle |
| `skew_join` | the left side may have many rows per key, and the right side has few |
| `lookup_join` | as above, and the left side is large enough that avoiding its shuffle justifies a size check |
| `many_to_many_join` | both sides may have many rows per key, and all matching pairs are needed |

Join keys must have the same names and types on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from keyscout.functions.names import lowercase_join_keys, quoted
from keyscout.operators.rows import repeat_rows
from keyscout.session import shuffle_partitions
from keyscout.sources.scratch import materialize, collect_aggregates

# The Bloom filter's false positive rate is about 1% at 10 million keys, and one in six at 32 million.
SIEVE_SLOTS = 2**21
BITS_PER_KEY = 4
MAX_BROADCAST_BYTES = 64 * 2**20

# A hot key's join is split into tiles of about TILE_SIDE rows from each side. A key with only a few right-side
# rows has a low fan-out and is left to adaptive query execution (AQE).
TILE_SIDE = 1_000
LOW_FANOUT_THRESHOLD = 4
PAIRS_PER_TASK = 4_000_000
MAX_TILE_TASKS = 100_000


def bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[Column | str],
    unless: Column | None = None,
) -> DataFrame:
    """Drop rows whose key is definitely not in `keys`, without shuffling them. Rows matching `unless` are kept.

    Broadcasts a blocked Bloom filter of at most `SIEVE_SLOTS` 64-bit words, regardless of the size of `keys`.
    False positives are possible, so the caller must still match keys exactly downstream.
    """
    predicate = (
        bloom_might_contain(*on)
        if unless is None
        else bloom_might_contain(*on) | unless
    )
    return with_bloom_word(rows, keys, on, on).filter(predicate).drop("_marks")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass `bloom_filter` and those that do not."""
    probed = with_bloom_word(rows, keys, on, on)
    return probed.filter(bloom_might_contain(*on)).drop("_marks"), probed.filter(
        ~bloom_might_contain(*on)
    ).drop("_marks")


def with_bloom_word(
    rows: DataFrame,
    keys: DataFrame,
    slot_cols: Sequence[Column | str],
    value_cols: Sequence[Column | str],
) -> DataFrame:
    """Add `_marks`, the Bloom filter word for the row's slot, built from `value_cols` of the `keys` in that slot."""
    slot = pmod(F.hash(*slot_cols), lit(SIEVE_SLOTS))
    words = keys.groupBy(slot.alias("_slot")).agg(
        bit_or(_bloom_mask(*value_cols)).alias("_marks")
    )
    return rows.join(broadcast(words), slot == col("_slot"), "left").drop("_slot")


def bloom_might_contain(*cols: Column | str) -> Column:
    """Check whether all of a value's Bloom filter bits are set in the row's `_marks`."""
    return isnotnull("_marks") & (
        _bloom_mask(*cols).bitwiseAND(bitwise_not("_marks")) == 0
    )


def _bloom_mask(*cols: Column | str) -> Column:
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    positions = (
        shiftright(F.hash(lit(1), *cols), 6 * index) for index in range(BITS_PER_KEY)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can always split hot keys across tasks.

    Spark skips skew optimization if a join shares its shuffle with an upstream or downstream aggregation. Adding
    a hash of the join keys to the condition gives the join its own shuffles and a cheap integer sort key.
    """
    key_hash = xxhash64(*on)
    joined = left.withColumn("_hash", key_hash).join(
        right.withColumn("_hash", key_hash), ["_hash", *on], how
    )
    return joined.drop("_hash")


def join_ignoring_case(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a case-insensitive semi or anti join, preserving the left side's original case."""
    join_keys = lowercase_join_keys(on)
    right_keys = right.withColumns(join_keys).select(*join_keys).distinct()
    return skew_join(
        left.withColumns(join_keys), right_keys, list(join_keys), how
    ).drop(*join_keys)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large input to a lookup table, broadcasting it if its measured size is small and salting otherwise.

    Only keys with more rows than an average shuffle partition are salted, including the null key.
    There are fewer such keys than partitions, and only their lookup rows are replicated.
    """
    lookup = materialize(lookup)
    if (
        collect_aggregates(lookup, bytes="sum(octet_length(to_json(struct(*))))").bytes
        or 0
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    key_hash = xxhash64(*on)
    counts = materialize(rows.groupBy(key_hash.alias("_key")).count())
    avg_rows = (
        collect_aggregates(counts, rows="sum(`count`)").rows or 1
    ) / shuffle_partitions(rows.sparkSession)
    hot_keys = broadcast(
        counts.select("_key", ceil(col("count") / avg_rows).alias("_salts")).filter(
            "_salts > 1"
        )
    )
    row_hash = xxhash64(
        *(
            quoted(name)
            for name, dtype in rows.dtypes
            if not re.search("map<|variant", dtype)
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return skew_join(
        add_salt(rows, pmod(row_hash, num_salts)),
        replicated_lookup,
        [*on, "_salt"],
        how,
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left many-to-many join, distributing each hot key's output across tasks.

    AQE detects skew from a join's input size, so it misses keys where a few thousand rows produce millions of
    pairs. These keys are found by counting first, and their output is split into tiles that run as separate tasks.
    Both sides are scanned more than once and should be stored or materialized.
    """
    on = list(on)
    tagged_keys = (
        left.selectExpr(*on, "1 AS _left", "0 AS _right")
        .union(right.selectExpr(*on, "0", "1"))
        .dropna()
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        F.sum("_left").alias("_left"), F.sum("_right").alias("_right")
    )
    hot_keys = key_counts.filter(
        f"_right > {LOW_FANOUT_THRESHOLD} AND 1D * _left * _right > {TILE_SIDE**2}"
    )
    num_pairs = collect_aggregates(hot_keys, pairs="sum(1D * _left * _right)").pairs
    if not num_pairs:
        return skew_join(left, right, on, how)

    hot_keys = materialize(hot_keys)
    num_tasks = min(int(num_pairs / PAIRS_PER_TASK), MAX_TILE_TASKS)
    num_tasks = max(num_tasks, shuffle_partitions(left.sparkSession))
    cold_left, cold_right = (
        skew_join(side, hot_keys, on, "left_anti") for side in (left, right)
    )
    hot_left = _salt_and_replicate(skew_join(left, hot_keys, on), "_left", "_right")
    hot_right = _salt_and_replicate(skew_join(right, hot_keys, on), "_right", "_left")
    tile_key = [*on, "_left_band", "_right_band"]
    hot_pairs = hot_left.repartition(num_tasks, *tile_key).join(
        hot_right.repartition(num_tasks, *tile_key).hint("merge"), tile_key
    )
    return skew_join(cold_left, cold_right, on, how).unionByName(
        hot_pairs.drop("_left_band", "_right_band")
    )


def _salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
    """Assign each row to one salt bucket (band) on its own side and replicate it to every bucket on the other side.

    Salts are hashes of materialized rows, so they are deterministic across task retries even if the rows contain
    floating-point sums. Duplicate rows are numbered first so that they can hash to different buckets.
    """
    numbered_rows = repeat_rows(
        materialize(rows).groupBy(*rows.columns).agg(count("*").alias("copies"))
    )
    return (
        numbered_rows.withColumn(
            f"{side}_band", pmod(xxhash64("*"), ceil(col(side) / TILE_SIDE))
        )
        .withColumn(
            f"{other_side}_band",
            expr(f"explode(sequence(0L, ceil({other_side} / {TILE_SIDE}) - 1))"),
        )
        .drop("copy", side, other_side)
    )
