"""The two codebooks of an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, and a pair of centroids identifies a cell. So
``n`` centroids per half give ``n * n`` cells with only ``2 * n`` distance computations.
"""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 12


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm.

    The omitted term is constant per point, so it does not affect the centroid ranking.
    """
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Run a few k-means iterations, initialised with the first distinct points.

    Imprecise centroids affect only speed, not correctness.
    """
    first_indices = np.sort(np.unique(points.sum(axis=1), return_index=True)[1])
    centroids = points[first_indices[:count]]
    for _ in range(_LLOYD_STEPS):
        labels = _relative_squared_distances(points, centroids).argmin(axis=1)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            sums = np.bincount(labels, values, len(centroids))
            np.divide(
                sums, cluster_sizes, out=centroids[:, axis], where=cluster_sizes > 0
            )
    return centroids


class Codebooks:
    """Up to ``count`` centroids per vector half, fitted on a randomly ordered sample."""

    def __init__(self, sample: np.ndarray, count: int) -> None:
        self._halves = [
            _fit_centroids(half, count) for half in np.array_split(sample, 2, axis=1)
        ]
        self.cell_count = len(self._halves[0]) * len(self._halves[1])

    def _half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _relative_squared_distances,
                np.array_split(vectors, 2, axis=-1),
                self._halves,
            )
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = self._half_distances(vectors)
        return first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)

    def cell_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the summed distance from the query's halves to each cell's two centroids."""
        return np.add.outer(*self._half_distances(query)).ravel()

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by ascending summed distance. The heap holds only the search frontier."""
        distances = self._half_distances(query)
        rows, columns = (half.argsort().tolist() for half in distances)
        first, second = (np.sort(half).tolist() for half in distances)
        frontier = [(first[0] + second[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (first[row] + second[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (first[row + 1] + second[0], row + 1, 0))
