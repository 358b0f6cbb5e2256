"""Ranker training: LambdaRank gradient-boosted trees built from distributed histograms.

MLlib has no ranking loss, so the trees are grown here. Each pass over the candidate lists computes
gradients and per-node histograms on the executors, and returns only their sums. Every split and leaf
value is therefore based on all rows.

Each boosting round adds one tree, whose leaves are fitted to the gradients after all previous trees. One pass per
level would take 1,800 passes, so by default a pass also grows the next few trees by one level. The default
model then needs little more than one pass per tree. ``overlap=False`` grows one tree at a time.

Given a folder, training checkpoints its trees there periodically. An interrupted run resumes from the latest
checkpoint and produces exactly the same trees as an uninterrupted one.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.functions.boosting import (
    NO_SPLIT,
    SplitNode,
    LevelWiseTree,
    find_best_split,
)
from shelfwise.functions.leaf_trees import LeafWiseTreeBuilder, LeafWiseTree
from shelfwise.operators.binned_lists import BinnedDataset, NdcgMetrics, Tree
from shelfwise.operators.features import get_ranker_feature_names
from shelfwise.operators.forest import Forest, Node
from shelfwise.settings import RankerSettings
from shelfwise.sources.iterations import IterationCheckpoint

log = logging.getLogger("shelfwise")

# Finished trees are re-evaluated in every pass until this many can be added to the stored scores in one batch.
MAX_UNAPPLIED_TREES = 30
# Bounds the cost of a pass over leaf-wise trees and the staleness of the gradients used for their splits.
MAX_GROWING_TREES = 20
# Checkpoint interval: an interrupted run loses fewer passes than this.
PASSES_PER_RECORD = 30


@dataclass
class LearningCurve:
    """The (training, held-out) mean NDCG after 0, 1, 2, ... trees, up to the point where training should stop.

    ``grown`` holds the trees of all those rounds, including those after the ``best`` iteration.
    """

    settings: RankerSettings
    points: list[tuple[float, float]] = field(default_factory=list)
    best: int = 1
    grown: Forest | None = None

    @property
    def is_complete(self) -> bool:
        """Whether the early-stopping patience is exhausted or the tree limit is reached."""
        return len(self.points) > min(
            self.best + self.settings.patience, self.settings.trees
        )

    def extend(self, points: list[tuple[float, float]]) -> None:
        """Append points until the curve is complete. Ties for the best iteration go to the earliest."""
        for point in points:
            if self.is_complete:
                return
            if len(self.points) > self.best and point[1] > self.points[self.best][1]:
                self.best = len(self.points)
            self.points.append(point)


class _Booster(ABC):
    """The state of one training run, including its finished and in-progress trees."""

    def __init__(
        self, labelled: DataFrame, settings: RankerSettings, folder: str | None
    ):
        self.settings = settings
        self.features = get_ranker_feature_names(settings)
        self.lists = BinnedDataset.pack(labelled, len(self.features), settings)
        self.random = np.random.default_rng(settings.seed)
        self.finished: list[Tree] = []
        self.growing: list = []
        self.curve = LearningCurve(settings)
        self._records = (
            IterationCheckpoint(labelled.sparkSession, folder) if folder else None
        )

    def __enter__(self) -> _Booster:
        return self

    def __exit__(self, *_) -> None:
        self.lists.close()

    @abstractmethod
    def advance(self, eval_rounds: range = range(0)) -> NdcgMetrics:
        """Run one pass and return the mean NDCG for each number of already finished trees in ``eval_rounds``."""

    @abstractmethod
    def _restore(self, finished: list[dict], growing: list[dict]) -> None:
        """Restore the trees from a checkpoint."""

    def run(self, early_stopping: bool) -> None:
        """Run passes until all trees are finished or, with ``early_stopping``, the learning curve is complete."""
        self._resume()
        passes = 0
        while not (
            self.curve.is_complete
            if early_stopping
            else len(self.finished) >= self.settings.trees
        ):
            eval_rounds = (
                range(len(self.curve.points), len(self.finished) + 1)
                if early_stopping
                else range(0)
            )
            self.curve.extend(self.advance(eval_rounds))
            passes += 1
            if self._records and passes % PASSES_PER_RECORD == 0:
                self._record()

    def _basis(self) -> list:
        """Return the settings and bin edges that a checkpoint must match, since its splits are bin indices."""
        return [repr(self.settings), [edges.tolist() for edges in self.lists.edges]]

    def _record(self) -> None:
        checkpoint = {
            "basis": self._basis(),
            "finished": [tree.to_record() for tree in self.finished],
            "growing": [tree.to_record() for tree in self.growing],
            "random": self.random.bit_generator.state,
            "curve": self.curve.points,
        }
        self._records.save(pa.table({"record": [json.dumps(checkpoint)]}))

    def _resume(self) -> None:
        if not self._records or not self._records.done:
            return
        checkpoint = json.loads(self._records.newest().first().record)
        if checkpoint["basis"] != self._basis():
            log.warning(
                "the recorded trees belong to other settings or feature values; the ranker starts afresh"
            )
            return
        self.random.bit_generator.state = checkpoint["random"]
        self.curve.extend(list(map(tuple, checkpoint["curve"])))
        self._restore(checkpoint["finished"], checkpoint["growing"])

    def _settle(self, *required_rounds: int) -> None:
        """Periodically add finished trees to the stored scores, up to the earliest round that a pass still needs."""
        n_trees = min([len(self.finished), *required_rounds])
        if n_trees - self.lists.applied >= MAX_UNAPPLIED_TREES:
            self.lists = self.lists.with_scores_of(self.finished[:n_trees])

    def _may_start_tree(self) -> bool:
        max_growing = MAX_GROWING_TREES if self.settings.overlap else 1
        return len(self.growing) < min(
            max_growing, self.settings.trees - len(self.finished)
        )

    def _drawn_features(self) -> np.ndarray:
        n_sampled = max(1, round(self.settings.feature_fraction * len(self.features)))
        return np.sort(self.random.permutation(len(self.features))[:n_sampled])

    def forest(self, n_trees: int) -> Forest:
        """Build a forest from the first ``n_trees``, converting bin indices to feature thresholds."""
        nodes: list[Node] = []

        def add_subtree(tree_id: int, subtree: SplitNode | float, depth: int) -> int:
            if isinstance(subtree, SplitNode):
                children = [
                    add_subtree(tree_id, child, depth + 1)
                    for child in (subtree.left, subtree.right)
                ]
                split = (
                    self.features[subtree.feature],
                    self.lists.edges[subtree.feature][subtree.cut],
                )
                nodes.append(
                    Node(len(nodes), tree_id, depth, False, *split, *children, 0.0)
                )
            else:
                nodes.append(
                    Node(
                        len(nodes),
                        tree_id,
                        depth,
                        True,
                        "",
                        0.0,
                        len(nodes),
                        len(nodes),
                        subtree,
                    )
                )
            return len(nodes) - 1

        for tree_index, tree in enumerate(self.finished[:n_trees]):
            add_subtree(tree_index, tree.nested(), 0)
        return Forest(nodes, self.features)


class _LevelWiseBooster(_Booster):
    """Grows every tree by one level per pass, using the gradients of that pass."""

    def _restore(self, finished: list[dict], growing: list[dict]) -> None:
        self.finished, self.growing = (
            list(map(LevelWiseTree.from_record, trees)) for trees in (finished, growing)
        )

    def advance(self, eval_rounds: range = range(0)) -> NdcgMetrics:
        settings = self.settings
        self._settle(*eval_rounds)
        if self._may_start_tree():
            self.growing.append(LevelWiseTree(self._drawn_features()))

        def find_split(histogram: np.ndarray) -> np.ndarray:
            return np.array(
                find_best_split(
                    histogram.reshape(-1, 3, settings.bins),
                    settings.min_leaf_rows,
                    settings.l2,
                )
            )

        requests = [(len(self.finished), tree) for tree in self.growing]
        results, metrics = self.lists.examine(
            self.finished, requests, eval_rounds, find_split
        )
        for tree, best_splits in zip(self.growing, results):
            splits = np.array(
                [best_splits.get(slot, NO_SPLIT) for slot in range(tree.n_slots)]
            )
            tree.add_level(splits, settings.max_leaves, settings.learning_rate)
        self.finished += [tree for tree in self.growing if tree.is_finished]
        self.growing = [tree for tree in self.growing if not tree.is_finished]
        return metrics


class _LeafWiseBooster(_Booster):
    """Grows every tree best-first, using its initial gradients. Each pass refits the leaves of one grown tree."""

    def _restore(self, finished: list[dict], growing: list[dict]) -> None:
        """Restore the trees, replaying in-progress split searches together in about one pass per tree level."""
        self.finished = list(map(LeafWiseTree.from_record, finished))
        self.growing = [
            LeafWiseTreeBuilder(
                np.array(record["features"]), record["born"], self.settings
            )
            for record in growing
        ]
        self._settle(*[tree.born for tree in self.growing])
        while pending := [
            tree
            for tree, record in zip(self.growing, growing)
            if tree.passes < record["passes"]
        ]:
            results, _ = self.lists.examine(
                self.finished,
                [(tree.born, tree.question) for tree in pending],
                range(0),
            )
            for tree, histograms in zip(pending, results):
                tree.answer(histograms)

    def advance(self, eval_rounds: range = range(0)) -> NdcgMetrics:
        if self._may_start_tree():
            self.growing.append(
                LeafWiseTreeBuilder(
                    self._drawn_features(), len(self.finished), self.settings
                )
            )
        to_split = [tree for tree in self.growing if not tree.is_grown]
        to_refit = [tree for tree in self.growing if tree.is_grown][:1]
        self._settle(*eval_rounds, *[tree.born for tree in to_split])

        requests = [(tree.born, tree.question) for tree in to_split]
        requests += [(len(self.finished), tree.question.tree) for tree in to_refit]
        results, metrics = self.lists.examine(self.finished, requests, eval_rounds)
        for tree, histograms in zip(to_split, results):
            tree.answer(histograms)
        for tree in to_refit:
            self.growing.remove(tree)
            self.finished.append(
                tree.question.tree.fitted_to(results[-1].get(0), self.settings)
            )
        return metrics


def _create_booster(
    labelled: DataFrame, settings: RankerSettings, folder: str | None = None
) -> _Booster:
    return (_LeafWiseBooster if settings.leaf_wise else _LevelWiseBooster)(
        labelled, settings, folder
    )


def fit_ranker(
    labelled: DataFrame, settings: RankerSettings, folder: str | None = None
) -> Forest:
    """Fit all trees to a materialized ranking set, whose ``features`` must match the settings, in the same order.

    A checkpoint ``folder`` lets an interrupted run resume. It must not be shared with a run on different data.
    """
    with _create_booster(labelled, settings, folder) as booster:
        booster.run(early_stopping=False)
    return booster.forest(settings.trees)


def fit_with_early_stopping(
    labelled: DataFrame, settings: RankerSettings, folder: str | None = None
) -> tuple[Forest, LearningCurve]:
    """Fit until ``held_out`` NDCG has not improved for ``patience`` trees, then truncate to the best iteration."""
    with _create_booster(labelled, settings, folder) as booster:
        booster.run(early_stopping=True)
    curve = booster.curve
    curve.grown = booster.forest(len(curve.points) - 1)
    return booster.forest(curve.best), curve
