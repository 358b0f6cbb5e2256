"""LambdaRank gradient boosting routines for a single batch of candidate lists (Burges, 2010)."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Sentinel threshold that no bin exceeds: the node is not split and all its rows go left.
NO_CUT = 255
# The result of find_best_split for an empty node.
NO_SPLIT = [0.0] * 6
# Gradients are quantized to multiples of this so their sums are exact and the trees do not depend on partitioning.
GRADIENT_GRID = 2.0**-24


class SplitNode(NamedTuple):
    """An internal node of a fitted tree. Rows whose bin exceeds ``cut`` go right. A child is a node or a leaf value."""

    feature: int
    cut: int
    left: SplitNode | float
    right: SplitNode | float


@dataclass
class LevelWiseTree:
    """A tree grown level-wise on binned features. Node i of a level has children 2i and 2i + 1 in the next level."""

    features: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    values: np.ndarray | None = None

    @property
    def n_slots(self) -> int:
        return 2 ** len(self.levels)

    @property
    def is_finished(self) -> bool:
        return self.values is not None

    def to_record(self) -> dict:
        """Serialize the tree, complete or partial, to a dict of plain lists."""
        levels = [[array.tolist() for array in level] for level in self.levels]
        values = self.values.tolist() if self.is_finished else None
        return {"features": self.features.tolist(), "levels": levels, "values": values}

    @classmethod
    def from_record(cls, record: dict) -> LevelWiseTree:
        levels = [
            (np.array(features), np.array(cuts, np.uint8))
            for features, cuts in record["levels"]
        ]
        return cls(
            np.array(record["features"]),
            levels,
            record["values"] and np.array(record["values"]),
        )

    def add_level(
        self, splits: np.ndarray, max_leaves: int, learning_rate: float
    ) -> None:
        """Add a level with the highest-gain splits allowed by ``max_leaves``. The last level sets the leaf values."""
        gains, feature_idx, cuts, parent_steps, left_steps, right_steps = splits.T
        splits_left = (
            max_leaves
            - 1
            - sum((level_cuts != NO_CUT).sum() for _, level_cuts in self.levels)
        )
        chosen = (gains > 0) & (
            np.argsort(-gains, kind="stable").argsort() < splits_left
        )
        self.levels.append(
            (
                self.features[feature_idx.astype(np.intp)],
                np.where(chosen, cuts, NO_CUT).astype(np.uint8),
            )
        )
        if self.n_slots >= max_leaves:
            steps = np.column_stack(
                [np.where(chosen, left_steps, parent_steps), right_steps]
            )
            self.values = learning_rate * steps.ravel()

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return the fitted tree's contribution to each row's score."""
        return self.values.take(self.slots(bins))

    def slots(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index in the deepest level. ``bins`` has shape (n_features, n_rows)."""
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(self.n_slots - 1))
        for features, cuts in self.levels:
            # A vectorized comparison of the full byte column for each node is faster than a per-row node lookup.
            goes_right = np.zeros(len(node_ids), bool)
            for node_id in np.flatnonzero(cuts != NO_CUT).tolist():
                goes_right |= (node_ids == node_id) & (
                    bins[features[node_id]] > cuts[node_id]
                )
            node_ids = 2 * node_ids + goes_right
        return node_ids.astype(np.intp)

    def histograms(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return (gradient, hessian, row count) histograms with shape (node, candidate feature, 3, bin)."""
        columns = [bins[feature] for feature in self.features]
        return build_node_histograms(
            self.slots(bins), self.n_slots, columns, gradients, hessians, n_bins
        )

    def nested(self, level: int = 0, node_id: int = 0) -> SplitNode | float:
        """Convert the fitted subtree at a node (the root by default) to nested form, collapsing unsplit nodes."""
        if level == len(self.levels):
            return self.values[node_id]
        feature, cut = (array[node_id] for array in self.levels[level])
        left = self.nested(level + 1, 2 * node_id)
        return (
            left
            if cut == NO_CUT
            else SplitNode(feature, cut, left, self.nested(level + 1, 2 * node_id + 1))
        )


def build_node_histograms(
    node_ids: np.ndarray,
    n_nodes: int,
    columns: list[np.ndarray],
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Aggregate (gradient, hessian, row count) by node and bin for each column, with shape (node, column, 3, bin)."""
    histograms = np.empty((n_nodes, len(columns), 3, n_bins))
    node_offsets = node_ids * n_bins
    # Rows from lists with no positive label contribute only to the counts.
    nonzero_rows = np.flatnonzero((gradients != 0) | (hessians != 0))
    # Pack gradient and hessian into one complex number to sum both in a single pass.
    grad_hess = gradients[nonzero_rows] + 1j * hessians[nonzero_rows]
    for i, bins in enumerate(columns):
        flat_idx = node_offsets + bins
        totals = np.zeros(n_nodes * n_bins, complex)
        np.add.at(totals, flat_idx.take(nonzero_rows), grad_hess)
        for j, stat in enumerate(
            [totals.real, totals.imag, np.bincount(flat_idx, None, n_nodes * n_bins)]
        ):
            histograms[:, i, j] = stat.reshape(n_nodes, n_bins)
    return histograms


def find_best_split(
    histogram: np.ndarray, min_leaf_rows: int, l2: float
) -> list[float]:
    """Return a node's best split as (gain, feature index, threshold, Newton step if unsplit, left step, right step)."""
    left = histogram.cumsum(axis=2).swapaxes(0, 1)
    parent = left[:, :1, -1:]
    right = parent - left
    parent_step, left_step, right_step = (
        stats[0] / (stats[1] + l2 + 1e-12) for stats in (parent, left, right)
    )
    gains = left_step * left[0] + right_step * right[0] - parent_step * parent[0]
    gains[np.minimum(left[2], right[2]) < max(min_leaf_rows, 1)] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    return [
        gains[best],
        *map(float, best),
        parent_step.item(),
        left_step[best],
        right_step[best],
    ]


class CandidateLists:
    """Relevance labels for a batch of candidate lists. Lists with a positive label are padded into a matrix."""

    def __init__(self, labels: np.ndarray, lengths: np.ndarray):
        self.has_positive = (
            np.maximum.reduceat(labels, np.cumsum(lengths) - lengths) > 0
        )
        self.rows = np.repeat(self.has_positive, lengths)
        self.filled = np.arange(lengths.max()) < lengths[self.has_positive, None]
        self.gains = self._padded(labels, 0.0)
        self.discounts = 1 / np.log2(np.arange(lengths.max()) + 2)
        self.ideal = np.cumsum(-np.sort(-self.gains, axis=1) * self.discounts, axis=1)

    def _padded(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        matrix = np.full(self.filled.shape, fill_value)
        matrix[self.filled] = values[self.rows]
        return matrix

    def _order(self, scores: np.ndarray) -> np.ndarray:
        return np.argsort(-self._padded(scores, -np.inf), axis=1, kind="stable")

    def ndcg(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Compute NDCG@k for each list with a positive label, ranked by ``scores``. Ties keep their input order."""
        top_gains = np.take_along_axis(self.gains, self._order(scores)[:, :k], axis=1)
        return (top_gains * self.discounts[:k]).sum(axis=1) / self.ideal[:, :k][:, -1]

    def lambdas(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each row's (gradient, hessian) over its pairs, each weighted by the NDCG change from swapping it."""
        discounts = self.discounts[self._order(scores).argsort(axis=1)]
        padded_scores = self._padded(scores, 0.0)
        positives = list_idx, _ = np.nonzero(self.gains > 0)
        gain_diffs = (
            np.maximum(self.gains[positives][:, None] - self.gains[list_idx], 0)
            * self.filled[list_idx]
        )
        delta_ndcg = (
            gain_diffs
            * np.abs(discounts[positives][:, None] - discounts[list_idx])
            / self.ideal[list_idx, -1:]
        )
        swap_prob = 0.5 - 0.5 * np.tanh(
            (padded_scores[positives][:, None] - padded_scores[list_idx]) / 2
        )

        def sum_per_row(pair_terms: np.ndarray, lower_label_sign: int) -> np.ndarray:
            totals = lower_label_sign * np.add.reduceat(
                pair_terms, np.searchsorted(list_idx, np.arange(len(self.gains)))
            )
            totals[positives] += pair_terms.sum(axis=1)
            values = np.zeros(len(scores))
            values[self.rows] = (
                np.rint(totals[self.filled] / GRADIENT_GRID) * GRADIENT_GRID
            )
            return values

        return sum_per_row(delta_ndcg * swap_prob, -1), sum_per_row(
            delta_ndcg * swap_prob * (1 - swap_prob), 1
        )
