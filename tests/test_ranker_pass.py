"""Tests for a single training pass over the ranker's candidate lists."""

import numpy as np
import pyarrow as pa

from shelfwise.functions.boosting import LevelWiseTree
from shelfwise.operators.binned_lists import _add_tree_scores, _TrainingPass
from shelfwise.settings import DEFAULTS


def test_training_pass_scores_only_lists_with_positive_labels_without_changing_sums(
    monkeypatch,
):
    columns = {"held_out": [False] * 3, "labels": [[0, 1, 0], [0, 0], [0, 0, 0]]}
    columns |= {
        "bins": [bytes([1, 5, 9]), bytes([2, 7]), bytes([3, 4, 8])],
        "scores": [[0.0] * 3, [0.0] * 2, [0.0] * 3],
    }
    batch = pa.record_batch(columns)
    features = np.array([0])
    tree = LevelWiseTree(
        features, [(features, np.array([4], np.uint8))], np.array([-0.3, 0.4])
    )
    histogram_requests = [(1, LevelWiseTree(features))]
    scored_row_counts = []
    original_scores = LevelWiseTree.scores
    (expected,) = _TrainingPass(
        1, [], histogram_requests, range(1, 2), DEFAULTS.ranker
    ).partial_sums(_add_tree_scores([batch], [tree]))
    monkeypatch.setattr(
        LevelWiseTree,
        "scores",
        lambda self, bins: scored_row_counts.append(bins.shape[1])
        or original_scores(self, bins),
    )
    (actual,) = _TrainingPass(
        0, [tree], histogram_requests, range(1, 2), DEFAULTS.ranker
    ).partial_sums([batch])
    assert actual.equals(expected) and scored_row_counts == [3]
