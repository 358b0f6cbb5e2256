"""Binned ranking data for gradient boosting, and the distributed histogram pass used to find splits."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    struct,
)

from shelfwise.functions.arrays import (
    flatten_values,
    list_lengths,
    to_list_array,
    to_matrix,
)
from shelfwise.functions.boosting import CandidateLists, LevelWiseTree
from shelfwise.functions.leaf_trees import LeafWiseTree, HistogramRequest
from shelfwise.operators.ordering import collect_bounded, collect_sorted_list
from shelfwise.operators.ranking_set import EmptyRankingSetError
from shelfwise.operators.sums import collect_reduced_sums
from shelfwise.session import task_slots
from shelfwise.settings import RankerSettings
from shelfwise.sources.iterations import IterationCheckpoint

BINNED_LIST_SCHEMA = (
    "held_out boolean, labels array<int>, bins binary, scores array<double>"
)
MIN_TASK_ROWS = 30_000
MAX_TASK_ROWS = 5_000_000
# Bin edges come from a grid that covers magnitudes from 2^-NUM_OCTAVES to 2^NUM_OCTAVES.
NUM_OCTAVES = 32
GRID_POINTS_PER_OCTAVE = 64
# Relative offset of an edge above its grid point, so floating-point summation error cannot change a value's bin.
NOISE_TOLERANCE = 1e-9
# Sentinel tree index for the NDCG sums that are aggregated alongside the histograms.
METRICS_KEY = -1

Batches = Iterator[pa.RecordBatch]
Tree = LevelWiseTree | LeafWiseTree
# A histogram request: (number of finished trees to compute gradients from, histogram builder).
Question = tuple[int, LevelWiseTree | LeafWiseTree | HistogramRequest]
NdcgMetrics = list[tuple[float, float]]


@dataclass(frozen=True)
class BinnedDataset:
    """One row per customer: labels, one byte per feature value and the scores from the first ``applied`` trees.

    Rows stay cached on the executors until :meth:`close`. If an executor is lost, its partitions are reloaded from
    shared storage, where ``copies`` retains only the latest checkpoint.
    """

    table: DataFrame
    copies: IterationCheckpoint
    edges: list[np.ndarray]
    tasks: int
    settings: RankerSettings
    applied: int = 0

    @classmethod
    def pack(
        cls, labelled: DataFrame, n_features: int, settings: RankerSettings
    ) -> BinnedDataset:
        """Bin and checkpoint all labelled rows. Lists with no positive label have no gradient, but their rows count."""
        edges, n_rows = _compute_bin_edges(labelled, n_features, settings.bins)
        n_tasks = max(
            math.ceil(n_rows / MAX_TASK_ROWS),
            min(task_slots(labelled.sparkSession), n_rows // MIN_TASK_ROWS),
        )
        held_out = col("held_out") if "held_out" in labelled.columns else lit(False)
        lists = (
            labelled.repartition(n_tasks, "customer_id")
            .groupBy("customer_id", held_out.alias("held_out"))
            .agg(
                collect_sorted_list("fusion_rank", struct("label", "features")).alias(
                    "rows"
                )
            )
            .select("held_out", "rows")
        )
        binned = lists.mapInArrow(
            partial(_bin_features, edges=edges), BINNED_LIST_SCHEMA
        )
        checkpoint = IterationCheckpoint(labelled.sparkSession)
        return cls(
            checkpoint.save(binned).persist(), checkpoint, edges, n_tasks, settings
        )

    def with_scores_of(self, trees: list[Tree]) -> BinnedDataset:
        """Checkpoint and return a dataset scored by ``trees``, all trees so far. It replaces and closes this one."""
        rescored = self.table.mapInArrow(
            partial(_add_tree_scores, trees=trees[self.applied :]), BINNED_LIST_SCHEMA
        )
        checkpointed = self.copies.save(rescored)
        self.close()
        return replace(self, table=checkpointed.persist(), applied=len(trees))

    def close(self) -> None:
        """Unpersist the cached rows to free executor memory."""
        self.table.unpersist()

    def examine(
        self,
        finished: list[Tree],
        requests: list[Question],
        eval_tree_counts: range,
        digest: Callable = np.asarray,
    ) -> tuple[list[dict[int, np.ndarray]], NdcgMetrics]:
        """Compute histograms and NDCG in one pass, using scores from some or all of the ``finished`` trees.

        Returns ``digest`` applied to each request's flat histograms, keyed by slot with empty slots omitted, and the
        (training, held-out) mean NDCG for each value in ``eval_tree_counts``. The histograms take a few megabytes
        regardless of data size, and only the output of ``digest`` is collected to the driver.
        """
        training_pass = _TrainingPass(
            self.applied,
            finished[self.applied :],
            requests,
            eval_tree_counts,
            self.settings,
        )
        partial_sums = self.table.mapInArrow(
            training_pass.partial_sums, "tree long, slot long, sums binary"
        )
        totals = collect_reduced_sums(
            partial_sums,
            ["tree", "slot"],
            self.tasks,
            lambda key, sums: sums if key[0] == METRICS_KEY else digest(sums),
        )
        results = defaultdict(dict)
        for (request_idx, slot), sums in totals.items():
            results[request_idx][slot] = sums

        def mean_ndcg(n_trees: int) -> tuple[float, float]:
            sums, n_lists = results[METRICS_KEY][n_trees].reshape(2, 2)
            return tuple(np.round(sums / np.maximum(n_lists, 1), 12).tolist())

        return [results[request_idx] for request_idx in range(len(requests))], [
            mean_ndcg(n_trees) for n_trees in eval_tree_counts
        ]


def _compute_bin_edges(
    labelled: DataFrame, n_features: int, n_bins: int
) -> tuple[list[np.ndarray], int]:
    """Return the upper edges of each feature's quantile bins, and the row count.

    Values are counted on a fixed logarithmic grid. Unlike a quantile sketch, these counts do not depend on
    row order, so training is deterministic for a given set of rows.
    """
    value = greatest(least("value", lit(2.0**NUM_OCTAVES)), lit(-(2.0**NUM_OCTAVES)))
    step = (
        F.pow(2.0, floor(log2(greatest(F.abs(value), lit(2.0**-NUM_OCTAVES)))))
        / GRID_POINTS_PER_OCTAVE
    )
    values = labelled.select(posexplode("features").alias("feature", "value"))
    grid_counts = values.groupBy(
        "feature", ceil(value / step - NOISE_TOLERANCE) * step
    ).count()
    max_points = n_features * 4 * (NUM_OCTAVES + 1) * GRID_POINTS_PER_OCTAVE
    counts = np.array(sorted(collect_bounded(grid_counts, max_points, "grid points")))
    if not len(counts):
        raise EmptyRankingSetError
    if counts[-1, 0] + 1 != n_features:
        raise ValueError(
            f"the ranking set has {counts[-1, 0] + 1:.0f} features, but {n_features} are listed"
        )
    edges = []
    for feature in range(n_features):
        _, points, row_counts = counts[counts[:, 0] == feature].T
        quantiles = np.unique(
            points[
                np.searchsorted(
                    row_counts.cumsum(),
                    row_counts.sum() * np.arange(1, n_bins) / n_bins,
                )
            ]
        )
        edges.append(quantiles + NOISE_TOLERANCE * np.abs(quantiles))
    return edges, int(row_counts.sum())


def _bin_features(batches: Batches, edges: list[np.ndarray]) -> Batches:
    for batch in batches:
        rows, lengths = batch["rows"].flatten(), list_lengths(batch["rows"])
        bins = np.column_stack(
            list(map(np.searchsorted, edges, to_matrix(rows.field("features")).T))
        )
        packed = [
            chunk.tobytes()
            for chunk in np.split(bins.astype(np.uint8), np.cumsum(lengths)[:-1])
        ]
        labels = to_list_array(rows.field("label").to_numpy(), lengths)
        scores = to_list_array(np.zeros(len(rows)), lengths)
        yield pa.record_batch(
            {
                "held_out": batch["held_out"],
                "labels": labels,
                "bins": packed,
                "scores": scores,
            }
        )


def _get_bin_matrix(batch: pa.RecordBatch) -> np.ndarray:
    row_major = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8)
    return np.ascontiguousarray(
        row_major.reshape(list_lengths(batch["labels"]).sum(), -1).T
    )


def _add_tree_scores(batches: Batches, trees: list[Tree]) -> Batches:
    for batch in batches:
        bins = _get_bin_matrix(batch)
        scores = sum(
            (tree.scores(bins) for tree in trees), flatten_values(batch["scores"])
        )
        yield batch.drop_columns("scores").append_column(
            "scores", to_list_array(scores, list_lengths(batch["scores"]))
        )


@dataclass(frozen=True)
class _TrainingPass:
    """State sent to the tasks of one pass. ``unapplied`` holds the finished trees not yet in the stored scores."""

    applied: int
    unapplied: list[Tree]
    questions: list[Question]
    measured: range
    settings: RankerSettings

    def partial_sums(self, batches: Batches) -> Batches:
        """Yield a partition's histograms per request, and its NDCG sums and list counts per ``measured`` tree count."""
        histograms = defaultdict(float)
        ndcg_sums = defaultdict(float)
        for batch in batches:
            bins, scores, lengths = (
                _get_bin_matrix(batch),
                flatten_values(batch["scores"]),
                list_lengths(batch["labels"]),
            )
            lists = CandidateLists(flatten_values(batch["labels"]), lengths)
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            split_ids, train_mask = held_out[lists.has_positive], np.repeat(
                ~held_out, lengths
            )
            train_bins = bins.compress(train_mask, axis=1)
            # Lists without a positive label have no gradient or NDCG, so their scores can be left stale.
            scores, scored_bins = scores.copy(), bins.compress(lists.rows, axis=1)
            current_scores = scores[lists.rows]
            for n_trees, tree in enumerate([None, *self.unapplied], self.applied):
                if tree:
                    current_scores += tree.scores(scored_bins)
                builders = {
                    request_idx: builder
                    for request_idx, (tree_count, builder) in enumerate(self.questions)
                    if tree_count == n_trees
                }
                if builders or n_trees in self.measured:
                    scores[lists.rows] = current_scores
                if n_trees in self.measured:
                    ndcg = lists.ndcg(scores, self.settings.ndcg_at)
                    ndcg_sums[n_trees] += np.array(
                        [
                            np.bincount(split_ids, ndcg, 2),
                            np.bincount(split_ids, None, 2),
                        ]
                    )
                gradient_stats = (
                    [values[train_mask] for values in lists.lambdas(scores)]
                    if builders
                    else []
                )
                for request_idx, builder in builders.items():
                    histograms[request_idx] += builder.histograms(
                        train_bins, *gradient_stats, self.settings.bins
                    )
        records = [
            (METRICS_KEY, n_trees, sums.astype(np.float64).tobytes())
            for n_trees, sums in ndcg_sums.items()
        ]
        for request_idx, by_slot in histograms.items():
            records += [
                (request_idx, slot, sums.tobytes())
                for slot, sums in enumerate(by_slot)
                if sums[0, 2].any()
            ]
        if records:
            yield pa.record_batch(
                list(map(list, zip(*records))), names=["tree", "slot", "sums"]
            )
