"""In-memory part of a vector index: balanced centroids on the unit sphere and a nearest-neighbor graph over them."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SPLIT_ITERATIONS = 6
GRAPH_DEGREE = 32
MAX_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class CentroidGraph:
    """Unit-norm centroids and an adjacency list of neighbor indices for each."""

    centroids: np.ndarray
    edges: np.ndarray

    def assign(
        self, points: np.ndarray, max_replicas: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroids and a mask of those within `max_ratio` times the minimum distance."""
        nearest, distances = _nearest_centroids(points, self.centroids, max_replicas)
        return nearest, distances <= max_ratio * distances[:, :1]

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search for a unit vector and return the visited centroid indices and distances, nearest first.

        The search starts from entry points spread evenly over the cluster hierarchy and expands every centroid among
        the `beam_width` nearest so far. The nearest are expanded first, in batches that double in size, so that poor
        entry points are pruned before they are expanded.
        """
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        candidates = np.arange(
            0, len(self.centroids), max(1, math.isqrt(len(self.centroids)) // 2)
        )
        visited = candidates[:0]
        distances = np.empty(0)
        batch_size = 2
        while len(candidates):
            frontier = np.unique(candidates[~is_visited[candidates]])
            is_visited[frontier] = True
            distances = np.concatenate(
                [distances, _distances(self.centroids[frontier] @ query)]
            )
            order = distances.argsort(kind="stable")
            visited = np.concatenate([visited, frontier])[order]
            distances = distances[order]
            to_expand = visited[:beam_width][~is_expanded[visited[:beam_width]]][
                :batch_size
            ]
            is_expanded[to_expand] = True
            candidates = self.edges[to_expand]
            batch_size = 2 * batch_size
        return visited, distances


def fit_centroid_graph(points: np.ndarray, num_clusters: int) -> CentroidGraph:
    """Partition unit vectors into `num_clusters` equal-sized clusters and link each centroid to its nearest neighbors.

    Centroids are deduplicated. Ring edges through all centroids keep the graph connected for any data distribution.
    """
    centroids = np.array(_balanced_centroids(points, num_clusters))
    _, unique_indices = np.unique(centroids.round(9), axis=0, return_index=True)
    centroids = centroids[np.sort(unique_indices)]
    neighbors, _ = _nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)
    ring_edges = np.roll(np.arange(len(centroids)), -1)
    return CentroidGraph(
        centroids, np.column_stack([neighbors, ring_edges]).astype(np.int32)
    )


def _balanced_centroids(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Compute `k` centroids by hierarchical 2-means, splitting points in proportion to each side's cluster count."""
    if k == 1:
        mean = points.mean(axis=0)
        return [mean / np.linalg.norm(mean) if mean.any() else points[0]]
    split_index = len(points) * (k // 2) // k
    direction = points[(points @ points[0]).argmin()] - points[0]
    for _ in range(SPLIT_ITERATIONS):
        left, right = np.split(
            points[(points @ direction).argsort(kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_centroids(left, k // 2) + _balanced_centroids(right, k - k // 2)


def _distances(inner_products: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between unit vectors, clamped above zero so that distance ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * inner_products, 1e-12))


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, len(centroids))
    batch_size = max(1, MAX_CELLS_PER_BATCH // len(centroids))
    nearest = np.empty((len(points), k), np.int32)
    distances = np.empty((len(points), k))
    for start in range(0, len(points), batch_size):
        products = points[start : start + batch_size] @ centroids.T
        top_k = np.argpartition(products, -k, axis=1)[:, -k:]
        top_k = np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(products, top_k, 1), axis=1), 1
        )
        nearest[start : start + batch_size] = top_k
        distances[start : start + batch_size] = _distances(
            np.take_along_axis(products, top_k, 1)
        )
    return nearest, distances
