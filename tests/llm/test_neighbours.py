"""Tests for vector search against brute force. Vectors outside the sample dataset are synthetic."""

from collections import defaultdict

import numpy as np
import pytest

from keyscout.llm import neighbours, reports
from keyscout.llm.centroids import fit_centroid_graph
from keyscout.llm.neighbours import build_index, find_nearest_neighbours, search_index
from keyscout.llm.tables import SCHEMAS, read_table
from tests.support import collect_rows

VECTORS_SCHEMA = SCHEMAS["embeddings"]


def compute_recall(result_df, rows, query_ids, k):
    """Return mean recall@k, asserting that each query has `k` results in rank order with exact scores."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(collect_rows(result_df)):
        assert rank == len(results_by_query[query_id]) + 1
        results_by_query[query_id].append((-score, vec_id))
    assert results_by_query.keys() == set(query_ids)
    for query_id, top_k in results_by_query.items():
        scores = (matrix * matrix[ids == query_id]).cumsum(axis=1)[:, -1]
        exact_ranking = sorted(zip(-scores[ids != query_id], ids[ids != query_id]))
        assert (
            len(top_k) == k
            and top_k == sorted(top_k)
            and set(top_k) <= set(exact_ranking)
        )
        hits += len(set(top_k) & set(exact_ranking[:k]))
    return hits / len(results_by_query) / k


def make_clustered_vectors(num_vectors, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(30, 12))[
        rng.integers(30, size=num_vectors)
    ] + 0.3 * rng.normal(size=(num_vectors, 12))


def test_report_recall_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_rows(read_table(spark, data_dir, "embeddings"))
    query_ids = [row[0] for row in rows if row[0] % 20 == 0]
    assert (
        compute_recall(
            reports.embedding_neighbours(spark, data_dir), rows, query_ids, 20
        )
        >= 0.95
    )


def test_recall_with_varying_norms_skew_and_small_blocks(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(neighbours, "BAND_QUERIES", 50)
    monkeypatch.setattr(neighbours, "RECALL_QUERIES", 100)
    matrix = make_clustered_vectors(3_000) * np.random.default_rng(1).lognormal(
        0, 0.4, (3_000, 1)
    )
    matrix[::3] = 3 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = frame(rows, VECTORS_SCHEMA)
    index = build_index(vectors_df)
    replica_counts = [
        size for (size,) in collect_rows(index.entries.selectExpr("size(lists)"))
    ]
    assert (
        len(replica_counts) == len(rows)
        and min(replica_counts) == 1
        and 1 < max(replica_counts) <= neighbours.MAX_REPLICAS
    )
    assert (
        compute_recall(
            search_index(index, vectors_df.filter("vec_id % 10 = 0"), 10),
            rows,
            range(0, 3_000, 10),
            10,
        )
        >= 0.9
    )


def test_clusters_are_balanced_and_graph_finds_nearest_centroid_without_full_scan():
    points = make_clustered_vectors(20_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = fit_centroid_graph(points, 1_000)
    assignments = graph.assign(points, 1, 1.0)[0][:, 0]
    assert np.bincount(assignments).max() <= 3 * 20
    search_results = [graph.search(point, 32)[0] for point in points[:200]]
    assert (
        np.mean([visited[0] for visited in search_results] == assignments[:200]) >= 0.95
        and np.mean(list(map(len, search_results))) < 400
    )
    assert len(graph.search(points[0], 1_000)[0]) == len(graph.centroids)


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(cluttered):
    valid_rows = [(0, [1, 0]), (3, [2, 5]), (2, [2, -1]), (2, [2, -1]), (1, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 9],
        [float("nan"), 1],
        [float("inf"), 1],
        [9, 9, 9],
    ]
    vectors_df = cluttered(
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 3)"), 20
    )
    expected = [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
        (2, 1, 0, 2),
        (2, 2, 3, -1),
        (2, 3, 1, -2),
    ]
    assert sorted(collect_rows(result_df)) == expected


@pytest.mark.parametrize(
    "vectors, queries", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_candidates_or_queries(frame, vectors, queries):
    result_df = find_nearest_neighbours(
        frame(vectors, VECTORS_SCHEMA), frame(queries, VECTORS_SCHEMA), 5
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert not collect_rows(result_df)
