"""Exact deduplication that avoids shuffling frequent texts.

Texts are duplicates if they are identical after ASCII lowercasing, and the row with the largest `doc_id` is kept.
Misra-Gries summaries find candidate heavy hitters. These are counted exactly and broadcast with the entry to keep,
so their duplicates are resolved map-side. The remaining digests are infrequent enough to be shuffled.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, struct

from keyscout.llm.batches import null_to_empty, apply_arrow_udf
from keyscout.llm.groups import apply_dedup_decisions, wrap_rows
from keyscout.sources.scratch import delete_scratch_files, spill

MAX_COUNTERS = 10_000


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 text after ASCII lowercasing."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in texts.to_pylist()],
            pa.binary(),
        )

    return apply_arrow_udf(hash_texts, null_to_empty(text).cast("binary"), "binary")


def misra_gries(batches: Iterable[Iterable[bytes]], max_counters: int) -> Counter:
    """Estimate counts for up to `max_counters` items, each undercounted by at most total / (max_counters + 1)."""
    summary = Counter()
    for items in batches:
        summary.update(items)
        if len(summary) > max_counters:
            threshold = heapq.nlargest(max_counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - threshold
                    for item, count in summary.items()
                    if count > threshold
                }
            )
    return summary


def find_heavy_hitters(
    digests: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return (`digest`, `winner`, `group_size`), with exact counts, for at most `max_counters` frequent digests.

    Per-partition summaries are merged, and a digest is a candidate if its lower-bound count exceeds
    1 / (max_counters + 1) of the rows. Every digest with twice that frequency is therefore included.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if summary := misra_gries(
            (batch["digest"].to_pylist() for batch in batches), max_counters
        ):
            yield pa.record_batch(
                {"digest": list(summary), "seen": list(summary.values())}
            )

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest BINARY, seen BIGINT"
    )
    merged = summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
    candidates = merged.filter(
        col("seen") > max(1, digests.count() / (max_counters + 1))
    )
    groups = digests.join(broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    return spill(
        groups.agg(F.max("entry").alias("winner"), F.count("*").alias("group_size"))
    )


def find_exact_duplicates(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return a dedup decision (`doc_id`, `keep_id`, `group_size`, `kept`, `digest`) for each (`doc_id`, `text`) row.

    Null and empty texts are equal. A null id ranks below any other id. Exactly one row per group is kept, even if
    several share the largest id. `max_counters` affects only performance, not the result.
    """
    df = _materialize_digests(docs)
    hot_keys = broadcast(find_heavy_hitters(df, max_counters))
    return _select_dedup_decisions(
        df.join(hot_keys, "digest").unionByName(_group_infrequent_digests(df, hot_keys))
    )


def drop_exact_duplicates(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their original columns."""
    digests = _materialize_digests(docs)
    hot_keys = broadcast(find_heavy_hitters(digests, max_counters))
    is_candidate = col("winner").isNull() | col("winner.doc_id").eqNullSafe(
        col("doc_id")
    )
    join_key = struct("doc_id", "digest").alias("key")

    hot_candidates = digests.join(hot_keys, "digest").filter(
        "winner.doc_id <=> entry.doc_id"
    )
    decisions = _select_dedup_decisions(
        hot_candidates.unionByName(_group_infrequent_digests(digests, hot_keys))
    )
    rows = wrap_rows(docs, doc_id=col("doc_id"), digest=text_digest("text")).join(
        hot_keys, "digest", "left"
    )
    result = apply_dedup_decisions(
        rows.filter(is_candidate).select("row", join_key),
        decisions.select(join_key, "kept"),
    )
    delete_scratch_files(digests)
    return result


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Materialize (`digest`, `entry`). An entry is a doc id and a serial that uniquely identifies a row once stored."""
    digests = docs.select("doc_id", text_digest("text").alias("digest"))
    entry = struct("doc_id", monotonically_increasing_id().alias("serial"))
    return spill(digests.select("digest", entry.alias("entry")))


def _group_infrequent_digests(digests: DataFrame, hot_keys: DataFrame) -> DataFrame:
    window = Window.partitionBy("digest")
    infrequent = digests.join(hot_keys, "digest", "left_anti")
    return infrequent.withColumns(
        {"winner": F.max("entry").over(window), "group_size": F.count("*").over(window)}
    )


def _select_dedup_decisions(grouped: DataFrame) -> DataFrame:
    return grouped.selectExpr(
        "entry.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "entry.serial = winner.serial AS kept",
        "digest",
    )
