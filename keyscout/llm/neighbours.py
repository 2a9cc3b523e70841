"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Vectors are augmented with a coordinate that maps them onto a sphere, where a larger inner product means a smaller
distance. Centroids come from balanced clustering of a bounded sample. Each vector is assigned to its nearest
centroid's posting list and, if it is near a boundary, replicated to a few more. A query finds its nearest centroids
by beam search over an in-memory graph, then scans the lists of those within a ratio of the nearest one's distance.
The beam width and pruning ratio are calibrated to the smallest values at which a sample of the queries reaches the
target recall against brute-force search.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    size,
)

from keyscout.llm.batches import lengths_to_offsets
from keyscout.llm.centroids import CentroidGraph, fit_centroid_graph
from keyscout.llm.inner_products import (
    MATCH_SCHEMA,
    to_embedding_matrix,
    rank_matches,
    top_matches,
)
from keyscout.llm.sampling import bounded_sample
from keyscout.session import shuffle_partitions
from keyscout.sources.inputs import empty_dataframe
from keyscout.sources.scratch import spill

log = logging.getLogger(__name__)

MAX_LISTS = 16_384
SAMPLE_PER_LIST = 64
MAX_SAMPLE_VALUES = 2**23
MAX_REPLICAS = 4
CLOSURE = 1.15

MIN_BEAM = 32
TARGET_RECALL = 0.97
RECALL_QUERIES = 256
PRUNING_RATIOS = (1.0, *(1 + 0.01 * 1.1**step for step in range(72)), math.inf)

# Approximate tile size: how many of a posting list's vectors and queries a task compares at a time.
BLOCK_VECTORS = 4096
BAND_QUERIES = 1024


@dataclass(frozen=True)
class VectorIndex:
    """The centroid graph, materialized `entries` (`vec_id`, `embedding`, `lists`), and posting list sizes."""

    dimensions: int
    graph: CentroidGraph
    entries: DataFrame
    list_sizes: DataFrame


@dataclass(frozen=True)
class _Router:
    """Selects lists to probe: those in the beam within the pruning ratio, but always enough for `wanted` vectors."""

    graph: CentroidGraph
    homes: np.ndarray
    wanted: int
    beam: int
    ratio: float = math.inf

    def route(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for query in queries:
            list_ids, distances = self.graph.search(
                np.append(query / np.linalg.norm(query), 0), self.beam
            )
            min_probes = self.homes[list_ids].cumsum().searchsorted(self.wanted) + 1
            yield list_ids[
                : max(
                    min_probes,
                    distances[: self.beam].searchsorted(
                        self.ratio * distances[0], "right"
                    ),
                )
            ]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index `vectors` and search them with `queries`, both (`vec_id`, `embedding`). See `search_index`."""
    index = build_index(vectors)
    if index is None:
        return rank_matches(empty_dataframe(vectors.sparkSession, MATCH_SCHEMA), count)
    return search_index(index, queries, count, target_recall)


def build_index(
    vectors: DataFrame,
    max_replicas: int = MAX_REPLICAS,
    closure: float = CLOSURE,
    max_lists: int = MAX_LISTS,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> VectorIndex | None:
    """Index all valid (`vec_id`, `embedding`) rows, or return None if there are none.

    Rows with a null id are skipped, as are vectors that are null, zero, contain a null or non-finite component, or
    differ from the most common length. Only the centroids are fitted on a sample, of at most `max_sample_values`
    values. Each vector is assigned to up to `max_replicas` posting lists whose centroids are within `closure` times
    the distance to its nearest centroid.
    """
    shapes = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimensions"))
        .agg(F.count("*"), F.max("norm"))
    )
    most_common = (
        shapes.toDF("dimensions", "rows", "norm")
        .orderBy(desc("rows"), "dimensions")
        .first()
    )
    if most_common is None:
        return None
    dimensions, num_vectors, max_norm = most_common
    vectors = _filter_valid_vectors(vectors, dimensions).drop("norm")

    def map_to_sphere(batch: pa.Table) -> np.ndarray:
        points = to_embedding_matrix(batch) / max_norm
        return np.column_stack(
            [points, np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))]
        )

    num_lists = min(max_lists, math.isqrt(num_vectors))
    sample_size = min(
        SAMPLE_PER_LIST * num_lists, max(1, max_sample_values // dimensions)
    )
    sample = bounded_sample(vectors, sample_size, *vectors.columns).toArrow()
    graph = fit_centroid_graph(
        map_to_sphere(sample), max(1, min(num_lists, len(sample) // 8))
    )

    def assign_lists(embeddings):
        nearest, is_close = graph.assign(
            map_to_sphere(pa.table({"embedding": embeddings})), max_replicas, closure
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_close.sum(axis=1)), nearest[is_close]
        )

    entries = vectors.withColumn(
        "lists", arrow_udf(assign_lists, "ARRAY<INT>")("embedding")
    )
    entries = spill(entries.withColumn("serial", monotonically_increasing_id()))
    postings = entries.selectExpr(
        "vec_id", "posexplode(lists) AS (place, list)"
    ).groupBy("list")
    sizes = postings.agg(
        F.count("*").alias("postings"),
        expr("count(DISTINCT IF(place = 0, vec_id, NULL)) AS homes"),
    )
    return VectorIndex(dimensions, graph, entries, spill(sizes))


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the top `count` matches found for each valid query as (`query_id`, `rank`, `vec_id`, `score`).

    The score is the exact inner product in double precision, and ties go to the smaller id. A query never matches its
    own id, and returns all other vectors if there are at most `count`. Duplicate rows count once. Different vectors
    with the same id are separate candidates, but share one ranking when used as queries.
    """
    queries = _filter_valid_vectors(queries, index.dimensions).drop("norm")
    router = _calibrate_router(index, queries, count, target_recall)

    def route(embeddings):
        return pa.array(
            list(
                router.route(to_embedding_matrix(pa.table({"embedding": embeddings})))
            ),
            pa.list_(pa.int32()),
        )

    routed = queries.withColumn("lists", arrow_udf(route, "ARRAY<INT>")("embedding"))
    routed = spill(routed.withColumn("serial", monotonically_increasing_id()))

    # Split each posting list into evenly sized tiles to handle skew. This table has at most one row per centroid.
    tile_counts = (
        routed.selectExpr("explode(lists) AS list")
        .groupBy("list")
        .count()
        .join(index.list_sizes, "list")
    )
    tile_counts = tile_counts.selectExpr(
        "list", f"ceil(postings / {BLOCK_VECTORS})", f"ceil(count / {BAND_QUERIES})"
    )
    tile_counts = broadcast(tile_counts.toDF("list", "blocks", "bands"))
    tile_keys = ["list", "block", "band"]

    def group_by_tile(df: DataFrame, salt_column: str, replica_column: str):
        return (
            df.withColumn("list", explode("lists"))
            .join(tile_counts, "list")
            .withColumn(salt_column, expr(f"pmod(xxhash64(serial), {salt_column}s)"))
            .withColumn(
                replica_column, expr(f"explode(sequence(0L, {replica_column}s - 1))")
            )
            .select(*tile_keys, "vec_id", "embedding")
            .repartition(shuffle_partitions(df.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = group_by_tile(routed, "band", "block").cogroup(
        group_by_tile(index.entries, "block", "band")
    )
    return rank_matches(
        tiles.applyInArrow(
            lambda query_batch, postings: top_matches(query_batch, postings, count),
            MATCH_SCHEMA,
        ),
        count,
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    norm = expr(
        "sqrt(aggregate(embedding, 0D, (sum, value) -> sum + double(value) * double(value))) AS norm"
    )
    valid = vectors.select(col("vec_id").cast("bigint"), "embedding", norm)
    valid = valid.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')"
    )
    return (
        valid if dimensions is None else valid.filter(size("embedding") == dimensions)
    )


def _calibrate_router(
    index: VectorIndex, queries: DataFrame, count: int, target_recall: float
) -> _Router:
    """Return the router with the smallest beam width and pruning ratio that meet `target_recall` on sampled queries.

    The beam may use half of the allowed recall loss, and the pruning ratio the rest. Neither has an upper limit.
    """
    sizes = index.list_sizes.toArrow()
    primary_counts = np.bincount(
        sizes["list"].to_numpy(), sizes["homes"].to_numpy(), len(index.graph.centroids)
    )
    router = _Router(index.graph, primary_counts, count + 1, beam=len(primary_counts))
    sample = bounded_sample(queries, RECALL_QUERIES, *queries.columns).toArrow()

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_matches(sample, batch, count).to_batches()

    ground_truth = rank_matches(
        index.entries.select("vec_id", "embedding").mapInArrow(
            search_exact, MATCH_SCHEMA
        ),
        count,
    )
    postings = index.entries.selectExpr("vec_id", "explode(lists) AS list").join(
        broadcast(ground_truth), "vec_id"
    )
    ground_truth = (
        postings.groupBy("query_id", "vec_id").agg(collect_set("list")).collect()
    )
    if not ground_truth:
        return router

    def compute_recall(candidate: _Router) -> float:
        routes = (
            set(list_ids.tolist())
            for list_ids in candidate.route(to_embedding_matrix(sample))
        )
        probed = dict(zip(sample["vec_id"].to_pylist(), routes))
        return sum(
            not probed[query_id].isdisjoint(list_ids)
            for query_id, _, list_ids in ground_truth
        ) / len(ground_truth)

    def select_router(min_recall: float, routers: list[_Router]) -> _Router:
        return routers[
            bisect_left(routers, min_recall, hi=len(routers) - 1, key=compute_recall)
        ]

    beam_widths = range(
        max(MIN_BEAM, np.sort(primary_counts).cumsum().searchsorted(router.wanted) + 1),
        len(primary_counts),
    )
    router = select_router(
        (1 + target_recall) / 2,
        [*(replace(router, beam=width) for width in beam_widths), router],
    )
    router = select_router(
        target_recall, [replace(router, ratio=ratio) for ratio in PRUNING_RATIOS]
    )
    log.info(
        "Beam %d and ratio %.3f give a sampled recall of %.3f.",
        router.beam,
        router.ratio,
        compute_recall(router),
    )
    return router
