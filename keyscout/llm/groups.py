"""Skew-aware joins of group-level results back to rows, for tables where one group may contain much of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count, struct, to_json

from keyscout.operators.joins import skew_join
from keyscout.operators.rows import top_n_per_group
from keyscout.sources.scratch import collect_aggregates, spill

MAX_BROADCAST_BYTES = 32 * 2**20

# A group is hot if it contains more than 1 / HOT_GROUPS of the rows, so fewer than HOT_GROUPS groups can be hot.
HOT_GROUPS = 10_000

_SIZE_BYTES_SQL = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join `rows` to `groups`, a materialized table with one row per `key` and its row count in `group_size`.

    `groups` is broadcast if its measured size is small enough. Otherwise only its hot keys are broadcast and the
    remaining rows are shuffled, which avoids skewed tasks. Join keys must not be null; wrap a nullable key in a struct.
    """
    stats = collect_aggregates(groups, bytes=_SIZE_BYTES_SQL, rows="sum(group_size)")
    if stats.bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(groups), key, "left")
    hot_keys = broadcast(groups.filter(col("group_size") > stats.rows / HOT_GROUPS))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(groups, key, "left")
    )


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Wrap each row in a `row` struct so that the added helper `columns` cannot collide with its column names."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def apply_dedup_decisions(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter and unwrap `rows` (`row`, `key`) using `decisions` (`key`, `kept`), which has one decision per row.

    One row is retained for each key with any `kept` decision. Only keys with rows to drop are joined to the documents.
    They are broadcast if their measured size is small enough, to avoid shuffling document text.
    """
    key_stats = decisions.groupBy("key").agg(
        bool_or("kept").alias("stays"), count("*").alias("rows")
    )
    affected_keys = spill(key_stats.filter("NOT stays OR rows > 1").drop("rows"))
    stats = collect_aggregates(
        affected_keys, bytes=_SIZE_BYTES_SQL, repeated="count_if(stays)"
    )

    def join_with_keys(keys: DataFrame, how: str) -> DataFrame:
        if stats.bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(keys), "key", how)
        return skew_join(rows, keys, ["key"], how)

    retained = join_with_keys(affected_keys, "left_anti").select("row")
    if stats.repeated:
        duplicates = join_with_keys(affected_keys.filter("stays"), "left_semi")
        retained = retained.union(
            top_n_per_group(duplicates, ["key"], [to_json("row")], 1).select("row")
        )
    return retained.select("row.*")
