"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BRANCHING = 16
LLOYD_ROUNDS = 8


class KMeansTree(NamedTuple):
    """A k-means tree in breadth-first order; node i has children ``bounds[i]:bounds[i + 1]``.

    ``reach`` is the expected margin by which a node's best row outscores its centroid for a
    unit-norm query. It makes high-variance inner nodes and low-variance leaves comparable in a
    single priority queue.
    """

    centroids: np.ndarray
    reach: np.ndarray
    bounds: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        leaf_rows: float,
        branching: int = BRANCHING,
        seed: int = 0,
    ) -> "KMeansTree":
        """Split ``sample`` until each leaf has at most ``leaf_rows`` rows or only identical ones."""
        rng = np.random.default_rng(seed)
        nodes = [np.arange(len(sample))]
        centroids = []
        reach = []
        bounds = [1]
        for indices in nodes:
            rows = sample[indices]
            centroids.append(rows.mean(axis=0))
            reach.append(
                math.sqrt(2 * math.log(len(rows) + 1) * rows.var(axis=0).mean())
            )
            if len(rows) > leaf_rows:
                labels = _k_means(
                    rows, min(branching, math.ceil(len(rows) / leaf_rows)), rng
                )
                if len(unique_labels := np.unique(labels)) > 1:
                    nodes.extend(indices[labels == label] for label in unique_labels)
            bounds.append(len(nodes))
        return cls(np.array(centroids), np.array(reach), np.array(bounds))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, stop = self.bounds[node : node + 2]
            if start == stop:
                leaves[indices] = node
                continue
            nearest = _find_nearest_centroids(
                vectors[indices], self.centroids[start:stop]
            )
            stack += [
                (start + child, indices[nearest == child])
                for child in np.unique(nearest)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-bin-first, by estimated maximum inner product with ``query``."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, stop = self.bounds[node : node + 2].tolist()
            if start == stop:
                yield node
                continue
            estimated_scores = (
                self.centroids[start:stop] @ query + self.reach[start:stop] * query_norm
            )
            for entry in zip((-estimated_scores).tolist(), range(start, stop)):
                heapq.heappush(queue, entry)


def _find_nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return each row's cluster label. Seeding with k-means++ avoids duplicate centroids."""
    centroids = [rows[rng.integers(len(rows))]]
    sq_distances = np.inf
    for _ in range(k - 1):
        sq_distances = np.minimum(
            sq_distances, np.linalg.norm(rows - centroids[-1], axis=1) ** 2
        )
        if not sq_distances.any():
            break
        centroids.append(
            rows[rng.choice(len(rows), p=sq_distances / sq_distances.sum())]
        )
    for _ in range(LLOYD_ROUNDS):
        labels = _find_nearest_centroids(rows, np.array(centroids))
        centroids = [rows[labels == label].mean(axis=0) for label in np.unique(labels)]
    return labels
