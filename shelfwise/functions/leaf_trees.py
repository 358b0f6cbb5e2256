"""Leaf-wise (best-first) tree growth: split the highest-gain leaf at any depth (Shi, 2007; Ke et al., 2017).

A naive implementation needs one pass over the data per split. Here, each pass speculatively evaluates every split that
would be made if the unevaluated leaves offered no higher gain. When no such split remains, the result is exactly the
best-first tree, after roughly one pass per level of depth. Histograms are built only for the smaller child of a split.
The sibling's is derived by histogram subtraction from the parent, which is exact because gradients are quantized.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from shelfwise.functions.boosting import (
    SplitNode,
    find_best_split,
    build_node_histograms,
)
from shelfwise.settings import RankerSettings


@dataclass(frozen=True)
class LeafWiseTree:
    """A tree stored as ordered (leaf, feature, cut) splits. Split n moves its leaf's rows above the cut to leaf n."""

    splits: list[tuple[int, int, int]]
    values: np.ndarray | None = None

    def to_record(self) -> dict:
        """Serialize the fitted tree to a dict of plain lists."""
        return {"splits": self.splits, "values": self.values.tolist()}

    @classmethod
    def from_record(cls, record: dict) -> LeafWiseTree:
        return cls(list(map(tuple, record["splits"])), np.array(record["values"]))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``bins`` has shape (n_features, n_rows)."""
        leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(self.splits)))
        for new_leaf, (leaf, feature, cut) in enumerate(self.splits, 1):
            leaves += ((leaves == leaf) & (bins[feature] > cut)) * leaves.dtype.type(
                new_leaf - leaf
            )
        return leaves.astype(np.intp)

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return the fitted tree's contribution to each row's score."""
        return self.values.take(self.leaves(bins))

    def histograms(
        self,
        bins: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        _n_bins: int,
    ) -> np.ndarray:
        """Return (gradient, hessian, row count) totals as a single histogram with one bin per leaf."""
        leaves = self.leaves(bins)
        n_leaves = len(self.splits) + 1
        return np.array(
            [
                [
                    [
                        np.bincount(leaves, weights, n_leaves)
                        for weights in (gradients, hessians, None)
                    ]
                ]
            ],
            float,
        )

    def fitted_to(
        self, totals: np.ndarray | None, settings: RankerSettings
    ) -> LeafWiseTree:
        """Return the tree with Newton-step leaf values. ``totals`` sums its :meth:`histograms` (None if no rows)."""
        gradients, hessians, _ = (
            np.zeros((3, len(self.splits) + 1))
            if totals is None
            else totals.reshape(3, -1)
        )
        return LeafWiseTree(
            self.splits,
            settings.learning_rate * gradients / (hessians + settings.l2 + 1e-12),
        )

    def nested(self) -> SplitNode | float:
        """Convert the fitted tree to nested form and return its root."""
        subtrees = self.values.tolist()
        for leaf, feature, cut in reversed(self.splits):
            subtrees[leaf] = SplitNode(feature, cut, subtrees[leaf], subtrees.pop())
        return subtrees[0]


@dataclass(frozen=True)
class HistogramRequest:
    """A request for executors to build histograms over ``features`` for the ``wanted`` leaves of a tree."""

    tree: LeafWiseTree
    features: np.ndarray
    wanted: list[int]

    def histograms(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return (gradient, hessian, row count) sums shaped (requested leaf, feature, 3, bin), skipping other rows."""
        leaf_to_slot = np.full(len(self.tree.splits) + 1, -1)
        leaf_to_slot[self.wanted] = np.arange(len(self.wanted))
        slots = leaf_to_slot.take(self.tree.leaves(bins))
        rows = np.flatnonzero(slots >= 0)
        columns = [bins[feature].take(rows) for feature in self.features]
        return build_node_histograms(
            slots[rows],
            len(self.wanted),
            columns,
            gradients[rows],
            hessians[rows],
            n_bins,
        )


class _Node:
    """A node with its histogram and best split. Children are attached once their histograms are available."""

    def __init__(self, histogram: np.ndarray, settings: RankerSettings):
        self.histogram, self.children = histogram, []
        self.gain, feature_idx, cut, *_ = find_best_split(
            histogram, settings.min_leaf_rows, settings.l2
        )
        self.position = int(feature_idx)
        self.cut = int(cut)
        row_counts = histogram[self.position, 2]
        self.left_is_smaller = 2 * row_counts[: self.cut + 1].sum() <= row_counts.sum()


class LeafWiseTreeBuilder:
    """Builds the best-first tree over ``features``, using the gradients computed after the first ``born`` trees."""

    def __init__(self, features: np.ndarray, born: int, settings: RankerSettings):
        self.born = born
        self.passes = 0
        self._settings = settings
        self.question = HistogramRequest(LeafWiseTree([]), features, [0])
        self._root: _Node | None = None
        self._unopened: list[_Node] = []

    @property
    def is_grown(self) -> bool:
        """Whether the tree in the current request (``question``) is final."""
        return not self.question.wanted

    def to_record(self) -> dict:
        """Serialize the state needed to replay the build. Histograms take megabytes, so they are recomputed instead."""
        return {
            "features": self.question.features.tolist(),
            "born": self.born,
            "passes": self.passes,
        }

    def answer(self, histograms: dict[int, np.ndarray]) -> None:
        """Update the tree with the histograms requested by ``question``. Empty histograms may be omitted."""
        shape = len(self.question.features), 3, self._settings.bins
        if self._root is None:
            self._root = _Node(
                histograms.get(0, np.zeros(shape)).reshape(shape), self._settings
            )
        for slot, parent in enumerate(self._unopened):
            smaller_hist = histograms[slot].reshape(shape)
            children = [
                _Node(hist, self._settings)
                for hist in (smaller_hist, parent.histogram - smaller_hist)
            ]
            parent.children = children if parent.left_is_smaller else children[::-1]
        self.passes += 1
        self._choose_splits()

    def _choose_splits(self) -> None:
        """Select splits best-first among the evaluated nodes, breaking gain ties by lowest leaf index."""
        features, splits, requested_leaves, self._unopened = (
            self.question.features,
            [],
            [],
            [],
        )
        heap = [(-self._root.gain, 0, self._root)]
        while heap and heap[0][0] < 0 and len(splits) + 1 < self._settings.max_leaves:
            _, leaf, node = heapq.heappop(heap)
            splits.append((leaf, int(features[node.position]), node.cut))
            for child_leaf, child in zip((leaf, len(splits)), node.children):
                heapq.heappush(heap, (-child.gain, child_leaf, child))
            if not node.children and len(splits) + 1 < self._settings.max_leaves:
                self._unopened.append(node)
                requested_leaves.append(leaf if node.left_is_smaller else len(splits))
        self.question = HistogramRequest(
            LeafWiseTree(splits), features, requested_leaves
        )
