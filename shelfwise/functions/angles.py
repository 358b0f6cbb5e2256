"""Executor-side upper bounds on query scores for vectors clustered by direction.

Each vector is assigned to its nearest axis, and a cell contains the vectors within one angular range around an axis.
By the spherical triangle inequality, the angle between a query and any vector in a cell is at least the distance from
the query's angle with that axis to the cell's angular range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwise.functions.arrays import TIE_MARGIN, to_matrix, normalize_rows

# Tolerance well above the floating-point error of an angle computed from its cosine.
ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class ConeAxes:
    """Cone axes as unit ``directions``. If ``cosine`` is set, all vectors are treated as L2-normalized."""

    directions: np.ndarray
    cosine: bool

    def measure(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's norm and its angle to every axis. A zero vector is orthogonal to all axes."""
        matrix = to_matrix(vectors)
        unit_vectors = normalize_rows(matrix)
        norms = np.linalg.norm(unit_vectors if self.cosine else matrix, axis=1)
        return norms, np.arccos(np.clip(unit_vectors @ self.directions.T, -1, 1))


@dataclass(frozen=True)
class ConeBounds:
    """Per-cell statistics: axis index, vector count, and the min/max angle and norm."""

    axes: ConeAxes
    axis_of: np.ndarray
    sizes: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray

    def nearest(self, vectors: pa.Array, min_candidates: int) -> np.ndarray:
        """Return a (query, cell) mask selecting the nearest axes that together cover ``min_candidates`` vectors."""
        _, angles = self.axes.measure(vectors)
        order = angles.argsort(axis=1)
        axis_sizes = np.bincount(self.axis_of, self.sizes, angles.shape[1])[order]
        probe_mask = np.empty(angles.shape, bool)
        np.put_along_axis(
            probe_mask,
            order,
            axis_sizes.cumsum(axis=1) - axis_sizes < min_candidates,
            axis=1,
        )
        return probe_mask[:, self.axis_of]

    def ceilings(self, vectors: pa.Array) -> np.ndarray:
        """Return an upper bound on the score for each (query, cell), including the tie tolerance."""
        norms, angles = self.axes.measure(vectors)
        angles, (min_angles, max_angles), (min_norms, max_norms) = (
            angles[:, self.axis_of],
            self.angles,
            self.lengths,
        )
        cosines = np.cos(
            np.maximum(
                np.maximum(angles - max_angles, min_angles - angles) - ANGLE_MARGIN, 0
            )
        )
        return norms[:, None] * (
            cosines * np.where(cosines > 0, max_norms, min_norms)
            + 2 * TIE_MARGIN * max_norms
        )
