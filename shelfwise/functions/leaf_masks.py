"""QuickScorer tree ensemble inference: find a row's exit leaf in all trees using bitmasks (Lucchese et al., 2015)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_LEAVES = 64
MAX_MASKS = 2_000_000
ALL_LEAVES_MASK = (1 << MAX_LEAVES) - 1


class LeafMasks(NamedTuple):
    """Each tree's ``leaves`` in left-to-right order, plus the tree, column, threshold and bitmask of each split.

    When a split sends a row right, its mask clears the leaves of its left subtree and keeps all others. The exit leaf
    is the first one that no split clears. All splits on the same column are evaluated with a single lookup.
    """

    leaves: np.ndarray
    trees: np.ndarray
    columns: np.ndarray
    thresholds: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(
        cls,
        roots: np.ndarray,
        children: np.ndarray,
        columns: np.ndarray,
        thresholds: np.ndarray,
    ) -> LeafMasks | None:
        """Build masks from each node's (right, left) ``children``, where a leaf points to itself.

        Returns None if the trees are too large, have no splits, or contain a NaN threshold.
        """
        leaves = np.zeros((len(roots), MAX_LEAVES), np.intp)
        splits = []
        child_pairs = children.tolist()

        def visit(tree: int, node: int, first_leaf: int, depth: int) -> int:
            """Number a subtree's leaves from ``first_leaf``. Return the next index (above MAX_LEAVES on overflow)."""
            if max(first_leaf, depth) >= MAX_LEAVES:
                return MAX_LEAVES + 1
            right, left = child_pairs[node]
            if left == node:
                leaves[tree, first_leaf] = node
                return first_leaf + 1
            first_right_leaf = visit(tree, left, first_leaf, depth + 1)
            splits.append(
                (
                    tree,
                    node,
                    ALL_LEAVES_MASK & ~((1 << first_right_leaf) - (1 << first_leaf)),
                )
            )
            return visit(tree, right, first_right_leaf, depth + 1)

        if (
            any(
                visit(tree, root, 0, 0) > MAX_LEAVES
                for tree, root in enumerate(roots.tolist())
            )
            or not splits
        ):
            return None
        trees, nodes, masks = map(list, zip(*splits))
        columns = columns[nodes]
        thresholds = thresholds[nodes]
        if (
            np.isnan(thresholds).any()
            or len(set(zip(columns, thresholds))) * len(roots) > MAX_MASKS
        ):
            return None
        return cls(
            leaves, np.array(trees), columns, thresholds, np.array(masks, np.uint64)
        )

    def sums(
        self, rows: np.ndarray, node_values: np.ndarray, batch_size: int
    ) -> np.ndarray:
        """Score each row by summing ``node_values`` over its exit leaves."""
        lookups = [
            self._lookup(column, rows[:, column]) for column in np.unique(self.columns)
        ]
        leaf_values = node_values[self.leaves]
        scores = np.empty(len(rows))
        tree_offsets = np.arange(len(self.leaves)) * MAX_LEAVES - 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            reachable = np.full(
                (len(scores[batch]), len(self.leaves)), ALL_LEAVES_MASK, np.uint64
            )
            for mask_table, bin_idx in lookups:
                reachable &= mask_table.take(bin_idx[batch], axis=0)
            scores[batch] = leaf_values.take(
                tree_offsets + np.bitwise_count(reachable ^ (reachable - 1))
            ).sum(axis=1)
        return scores

    def _lookup(self, column: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a column's per-tree masks, indexed by the number of thresholds exceeded, and each value's index."""
        uses_column = self.columns == column
        thresholds, threshold_idx = np.unique(
            self.thresholds[uses_column], return_inverse=True
        )
        mask_table = np.full(
            (len(thresholds) + 1, len(self.leaves)), ALL_LEAVES_MASK, np.uint64
        )
        np.bitwise_and.at(
            mask_table,
            (threshold_idx + 1, self.trees[uses_column]),
            self.masks[uses_column],
        )
        return np.bitwise_and.accumulate(mask_table), thresholds.searchsorted(values)
