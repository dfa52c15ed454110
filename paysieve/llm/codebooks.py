"""Codebooks for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each quantized with its own codebook. A cell is a pair of
centroids, and its squared distance to a query is the sum of the squared subvector distances.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 15


class Codebooks(NamedTuple):
    """Centroids for the two subvectors. Centroid pair (i, j) has cell ID i * len(second) + j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> Codebooks:
        """Fit each codebook by running k-means on its deduplicated subvectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(np.unique(half, axis=0), num_centroids, rng)
                for half in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each vector."""
        first, second = (
            distances.argmin(axis=1) for distances in self._distances(vectors)
        )
        return first * len(self.second) + second

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs by ascending distance to `query`, keeping the frontier in a heap."""
        distances = [half[0] for half in self._distances(query[None])]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )

    def steps_to(self, query: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of `walk` steps needed to reach each cell."""
        first, second = self._distances(query[None])
        cell_distances = np.add.outer(first[0], second[0]).ravel()
        return (cell_distances <= cell_distances[cell_ids, None]).sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            squared_distances(half, codebook)
            for half, codebook in zip(_split_subvectors(vectors), self)
        ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication.

    This is fast, but the rounding error grows with the vector norms.
    """
    return squared_norms(left)[:, None] - 2 * left @ right.T + squared_norms(right)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        blocks = np.array_split(points, len(points) // 4096 + 1)
        nearest = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        np.divide(sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0)
    return centroids
