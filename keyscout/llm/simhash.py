"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Distinct fingerprints are sharded so that any two within the maximum Hamming distance share at least one shard (Manku,
Jain and Das Sarma, 2007). Executors build a BK-tree for each shard that has more than one member. The trees are
broadcast if their measured size is small, otherwise joined by shard, and each fingerprint queries its shards' trees.
The resulting edges are clustered into duplicate groups with distributed connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from keyscout.llm.batches import null_to_empty, apply_arrow_udf
from keyscout.llm.bktree import build_tree, search_trees
from keyscout.llm.groups import apply_dedup_decisions, join_groups, wrap_rows
from keyscout.operators.graph import connected_components
from keyscout.operators.rows import union_all
from keyscout.sources.scratch import scratch_scope, spill

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
MAX_TREE_SIZE = 256
HASH_BATCH_SIZE = 65_536


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the XXH64 of each space-joined, ASCII-lowercased word shingle. A shorter text forms a single shingle."""
    words = text.lower().split()
    ngrams = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digest = xxhash.xxh64_intdigest
    return np.fromiter(
        (digest(shingle, SEED) for shingle in map(b" ".join, ngrams)), "<u8"
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long: the bits set in over half of the shingle hashes, or 0 for blank text."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bit_votes = np.zeros((len(texts), 64), np.int64)
        for votes, text in zip(bit_votes, texts.to_pylist()):
            hashes = shingle_hashes(text, shingle_words)
            for start in range(0, len(hashes), HASH_BATCH_SIZE):
                bits = np.unpackbits(
                    hashes[start : start + HASH_BATCH_SIZE].view(np.uint8)
                ).reshape(-1, 64)
                votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return pa.array(np.packbits(bit_votes > 0).view("<i8"))

    return apply_arrow_udf(
        compute_fingerprints, null_to_empty(text).cast("binary"), "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` for each (`doc_id`, `text`) row.

    Rows are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the smallest
    id in the row's component. Null and blank texts have fingerprint 0 and are linked like any other. `component_id`
    is null only if all ids in the group are null. Exactly one row per group is kept, and it has that id.
    """
    return _compute_dedup_decisions(docs, shingle_words, max_distance).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    return apply_dedup_decisions(
        wrap_rows(docs, key=_row_key()),
        _compute_dedup_decisions(docs, shingle_words, max_distance),
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_tree_size: int = MAX_TREE_SIZE
) -> DataFrame:
    """Return materialized edges (`src`, `dst`) that connect any two fingerprints within `max_distance` bits.

    The input must be materialized and distinct. Not every matching pair gets a direct edge: each batch of searches
    emits only a spanning forest of its matches.
    """
    if not 0 <= max_distance < max_tree_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the base-2 logarithm of max_tree_size"
        )

    def build_shard_trees(members):
        return pa.array(
            [build_tree(shard) for shard in members.to_pylist()], pa.binary()
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, matches = search_trees(
                batch["tree"].to_pylist(), batch["fingerprint"].to_numpy(), max_distance
            )
            yield _spanning_forest(probes[matches < probes], matches[matches < probes])

    with scratch_scope() as keep:
        members = _build_bounded_shards(fingerprints, max_distance, max_tree_size)
        shards = (
            members.groupBy("shard")
            .agg(collect_set("fingerprint").alias("members"))
            .filter("size(members) > 1")
        )
        tree = arrow_udf(build_shard_trees, "binary")("members")
        trees = spill(
            shards.select(
                "shard", size("members").alias("group_size"), tree.alias("tree")
            )
        )
        probes = (
            join_groups(members, trees, "shard")
            .filter("tree IS NOT NULL")
            .select("fingerprint", "tree")
        )
        return keep(spill(probes.mapInArrow(find_edges, "src BIGINT, dst BIGINT")))


def _build_bounded_shards(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Return (`shard`, `fingerprint`) rows with at most `max_size` members per shard.

    A shard holds the fingerprints that are equal under a bit mask. Near-duplicates match in at least two of
    max_distance + 2 bit blocks. Oversized shards are split similarly: their varying bits are divided into
    max_distance + 1 blocks, and near-duplicates match in at least one of them, so no pair is missed.
    """
    blocks = [
        sum(1 << bit for bit in range(start, 64, max_distance + 2))
        for start in range(max_distance + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    members = _shard_by_masks(
        fingerprints, array(*(lit(mask).cast("bigint") for mask in masks))
    )
    varying_bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (bit & varying) <> 0)"
    split_masks = f"""transform(sequence(0, {max_distance}), part -> aggregate(
        filter({varying_bits}, (bit, place) -> place % {max_distance + 1} = part), shard.mask, (mask, bit) -> mask | bit
    ))"""
    bounded_shards = []
    while True:
        shard_stats = members.groupBy("shard").agg(
            count("*").alias("group_size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = spill(
            shard_stats.filter(col("group_size") > max_size).withColumn(
                "masks", expr(split_masks)
            )
        )
        if oversized.isEmpty():
            return union_all([*bounded_shards, members])
        members_with_masks = join_groups(members, oversized, "shard")
        bounded_shards.append(
            members_with_masks.filter("masks IS NULL").select("shard", "fingerprint")
        )
        members = spill(_shard_by_masks(members_with_masks, col("masks")).distinct())


def _shard_by_masks(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.selectExpr(
        "struct(mask, fingerprint & mask AS bits) AS shard", "fingerprint"
    )


def _spanning_forest(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(*parent[endpoints]):
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    is_child = nodes != nodes[parent]
    return pa.record_batch({"src": nodes[is_child], "dst": nodes[parent[is_child]]})


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate ids by text hash and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _build_duplicate_groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's `group`, with its canonical row and size. Single-row groups are omitted."""
    counts = spill(
        rows.groupBy("fingerprint").agg(
            F.min("entry").alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(link_fingerprints(counts, max_distance)).toDF(
        "fingerprint", "component"
    )
    duplicates = counts.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR rows > 1"
    )
    duplicates = spill(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    group = struct(F.min("first").alias("winner"), F.sum("rows").alias("size"))
    groups = spill(
        duplicates.groupBy("component").agg(
            group.alias("group"), count("*").alias("group_size")
        )
    )
    return join_groups(duplicates, groups, "component").selectExpr(
        "fingerprint", "group", "rows AS group_size"
    )


def _compute_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    rows = docs.select(
        _row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    rows = spill(
        rows.selectExpr(
            "fingerprint",
            "struct(key, monotonically_increasing_id() AS serial) AS entry",
        )
    )
    with scratch_scope() as keep:
        duplicate_groups = keep(spill(_build_duplicate_groups(rows, max_distance)))
    return join_groups(rows, duplicate_groups, "fingerprint").selectExpr(
        "entry.key.doc_id",
        "fingerprint",
        "coalesce(group.winner, entry).key.doc_id AS component_id",
        "coalesce(group.size, 1) AS group_size",
        "coalesce(group.winner, entry).serial = entry.serial AS kept",
        "entry.key",
    )
