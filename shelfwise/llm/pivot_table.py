"""Task-local nearest-centroid search using distances to fixed pivots (LAESA; Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and a centroid's distances to any pivot is a lower bound on
the distance between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Lower bounds are reduced by this fraction of the underlying distances, which far exceeds any floating-point error.
ROUNDING_MARGIN = 1e-12


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each integer point to its row of ``others``, or to a single point."""
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per point and one column per pivot."""
    return np.sqrt(
        np.column_stack([squared_distances(points, pivot) for pivot in pivots])
    )


def select_farthest_pivots(candidates: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct candidates by farthest-first traversal."""
    pivot_indices = [0]
    min_distances = squared_distances(candidates, candidates[0])
    while len(pivot_indices) < max_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, squared_distances(candidates, candidates[pivot_indices[-1]])
        )
    return candidates[pivot_indices]


class NearestCentroids(NamedTuple):
    """Per-point search results: nearest centroid, squared distance to it, and number of distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


@dataclass(frozen=True)
class CentroidPivotIndex:
    """Integer centroids with their precomputed distances to the pivots."""

    centroids: np.ndarray
    to_pivots: np.ndarray

    def nearest(self, points: np.ndarray, to_pivots: np.ndarray) -> NearestCentroids:
        """Find each point's nearest centroid, searching in lower-bound order until a bound exceeds the best distance.

        Centroids that could tie are still evaluated, so ties resolve to the lowest index.
        """
        lower_bounds = np.zeros((len(points), len(self.centroids)))
        for point_distances, centroid_distances in zip(to_pivots.T, self.to_pivots.T):
            np.maximum(
                lower_bounds,
                np.abs(point_distances[:, None] - centroid_distances),
                out=lower_bounds,
            )
        lower_bounds -= ROUNDING_MARGIN * (
            to_pivots.max(axis=1, keepdims=True) + self.to_pivots.max()
        )

        cluster, n_evaluated = np.zeros((2, len(points)), np.int32)
        best_distances = np.full(len(points), np.iinfo(np.int64).max)
        active = np.arange(len(points))
        for next_centroids in lower_bounds.argsort(axis=1).T:
            active = active[
                lower_bounds[active, next_centroids[active]]
                <= np.sqrt(best_distances[active])
            ]
            if not len(active):
                break
            candidates = next_centroids[active]
            distances = squared_distances(points[active], self.centroids[candidates])
            is_better = (distances < best_distances[active]) | (
                (distances == best_distances[active]) & (candidates < cluster[active])
            )
            best_distances[active[is_better]], cluster[active[is_better]] = (
                distances[is_better],
                candidates[is_better],
            )
            n_evaluated[active] += 1
        return NearestCentroids(cluster, best_distances, n_evaluated)
