"""Exact top-k inner product search between two blocks of vectors, and ranking of the matches across blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc

MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Upper bound on how much summation order can change an inner product, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-11


def to_embedding_matrix(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty block of equal-length embeddings to a float64 matrix."""
    return (
        pc.list_flatten(block["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(block.num_rows, -1)
    )


def top_matches(
    queries: pa.Table | pa.RecordBatch, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top `k` candidates as `MATCH_SCHEMA` rows, excluding its own id. Ties go to the smaller id.

    A matrix product selects a shortlist. Its rounding depends on a vector's position in the block, so the shortlist
    is rescored one dimension at a time. Identical vectors therefore get identical scores in any block.
    """
    if not queries.num_rows or not candidates.num_rows:
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_embedding_matrix(queries)
    ids, vectors = _limit_duplicate_vectors(
        candidates["vec_id"].to_numpy(), to_embedding_matrix(candidates), k + 1
    )

    not_self = query_ids[:, None] != ids
    approx = np.where(not_self, query_vectors @ vectors.T, -np.inf)
    limit = min(k, len(ids))
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        not_self
        & (approx >= (np.partition(approx, -limit)[:, -limit] - tolerance)[:, None])
    )

    scores = np.zeros(len(rows))
    for query_components, candidate_components in zip(query_vectors.T, vectors.T):
        scores += query_components[rows] * candidate_components[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[_positions_within_groups(rows[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for each query's top `k` distinct matches."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `max_copies` smallest distinct ids per unique vector, since the others cannot reach the top k."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    order = order[
        np.concatenate(
            [[True], (np.diff(group_ids[order]) != 0) | (np.diff(ids[order]) != 0)]
        )
    ]
    keep_indices = order[_positions_within_groups(group_ids[order]) < max_copies]
    return ids[keep_indices], vectors[keep_indices]


def _positions_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    return np.arange(len(sorted_groups)) - sorted_groups.searchsorted(sorted_groups)
