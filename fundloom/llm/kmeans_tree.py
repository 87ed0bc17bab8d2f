"""Hierarchical k-means tree with best-bin-first leaf traversal for maximum inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10
MAX_DEPTH = 32


@dataclass(frozen=True)
class Branch:
    """An internal node. Each of its `children` is a branch or a leaf id, and has a centroid and a spread.

    The spread estimates how much higher the child's best vector scores than its centroid for a unit-length query.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list["Branch | int"]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree whose leaf ids are assigned depth-first from 0, so leaves with nearby ids hold similar vectors."""

    root: Branch | int
    leaf_count: int
    dimensions: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest centroid at every branch."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[row_indices] = node
            elif len(row_indices):
                assignments = _find_nearest_centroids(
                    vectors[row_indices], node.centres
                )
                stack += [
                    (child, row_indices[assignments == index])
                    for index, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, using a priority queue to visit the highest-scoring unexplored node next."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0, self.root)]
        tie_breaker = 0
        while heap:
            _, _, node = heapq.heappop(heap)
            if isinstance(node, int):
                yield node
                continue
            scores = node.centres @ query + query_norm * node.spreads
            for score, child in zip(scores.tolist(), node.children, strict=True):
                tie_breaker += 1
                heapq.heappush(heap, (-score, tie_breaker, child))


def fit_kmeans_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int
) -> KMeansTree:
    """Recursively split the distinct vectors of `sample` into up to `branching` clusters, down to `leaf_size` vectors."""
    rng, leaf_count = np.random.default_rng(seed), 0

    def build_subtree(vectors: np.ndarray, depth: int) -> Branch | int:
        nonlocal leaf_count
        num_clusters = min(branching, math.ceil(len(vectors) / leaf_size))
        clusters = (
            _run_kmeans(vectors, num_clusters, rng)
            if num_clusters > 1 and depth < MAX_DEPTH
            else []
        )
        if len(clusters) < 2:
            leaf_count += 1
            return leaf_count - 1
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        # Approximate the expected maximum of n normal deviations as sigma * sqrt(2 ln n), where n is the cluster size.
        spreads = np.sqrt(
            [
                cluster.var(axis=0).mean() * 2 * math.log(len(cluster))
                for cluster in clusters
            ]
        )
        return Branch(
            centroids,
            spreads,
            [build_subtree(cluster, depth + 1) for cluster in clusters],
        )

    root = build_subtree(np.unique(sample, axis=0), 0)
    return KMeansTree(root, leaf_count, sample.shape[1])


def _run_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = rng.choice(vectors, num_clusters, replace=False)
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        clusters = [
            vectors[assignments == cluster_id]
            for cluster_id in np.flatnonzero(np.bincount(assignments))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
