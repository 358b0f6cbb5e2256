from dataclasses import replace
from itertools import groupby, permutations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from shelfwise.functions.boosting import (
    NO_CUT,
    CandidateLists,
    LevelWiseTree,
    find_best_split,
    build_node_histograms,
)
from shelfwise.functions.leaf_trees import LeafWiseTreeBuilder
from shelfwise.operators import binned_lists, ranker, sums
from shelfwise.operators.forest import Forest, Node, compute_feature_importance
from shelfwise.operators.ranking_set import with_holdout_flag
from shelfwise.settings import RankerSettings
from shelfwise.sources.files import FileStore
from shelfwise.sources.workspace import materialize, create_local_dataframe
from tests.support import group_rows, collect_as_dicts

SMALL_RANKER_SETTINGS = RankerSettings(trees=12, max_leaves=7, learning_rate=0.2)
RANKING_SET_SCHEMA = "customer_id string, article_id string, fusion_rank int, features array<double>, label int"


def ndcg(labels, k=None):
    def dcg(gains):
        return sum(
            gain / np.log2(position + 2) for position, gain in enumerate(gains[:k])
        )

    return dcg(list(labels)) / dcg(sorted(labels, reverse=True))


def mean_ndcg(rows):
    ranked_lists = [
        sorted(group, key=lambda row: -row["score"])
        for group in group_rows(rows, "customer_id", "fusion_rank").values()
    ]
    return np.mean(
        [
            ndcg([row["label"] for row in group], 12)
            for group in ranked_lists
            if any(row["label"] for row in group)
        ]
    )


def test_lambdas_match_pairwise_definition():
    labels = np.array([0, 2, 1, 0, 1, 1, 0, 0])
    lengths = np.array([4, 1, 3])
    scores = np.array([0.5, -1.0, 0.5, 0.2, 3.0, 0.0, 0.0, 1.0])
    gradients, hessians = np.zeros(8), np.zeros(8)
    for rows in np.split(np.arange(8), np.cumsum(lengths)[:-1]):
        order = sorted(rows, key=lambda row: -scores[row])
        for better, worse in permutations(rows, 2):
            if labels[better] > labels[worse]:
                swapped = [
                    {better: worse, worse: better}.get(row, row) for row in order
                ]
                delta_ndcg = abs(ndcg(labels[order]) - ndcg(labels[swapped]))
                misorder_prob = 1 / (1 + np.exp(scores[better] - scores[worse]))
                gradients[[better, worse]] += (
                    delta_ndcg * misorder_prob * np.array([1, -1])
                )
                hessians[[better, worse]] += (
                    delta_ndcg * misorder_prob * (1 - misorder_prob)
                )
    np.testing.assert_allclose(
        CandidateLists(labels, lengths).lambdas(scores),
        [gradients, hessians],
        atol=1e-7,
    )


def test_best_split_maximizes_gain_subject_to_min_leaf_rows():
    rng = np.random.default_rng(0)
    bins, gradients, hessians = rng.integers(
        8, size=(3, 60), dtype=np.uint8
    ), *rng.random((2, 60))
    gradients -= 0.5

    def compute_leaf_gain(rows):
        return gradients[rows].sum() ** 2 / (hessians[rows].sum() + 1)

    gains = {
        (feature, threshold): compute_leaf_gain(left)
        + compute_leaf_gain(~left)
        - compute_leaf_gain(slice(None))
        for feature in range(3)
        for threshold in range(8)
        if 20 <= (left := bins[feature] <= threshold).sum() <= 40
    }
    gain, *split = find_best_split(
        LevelWiseTree(np.arange(3)).histograms(bins, gradients, hessians, 8)[0], 20, 1.0
    )[:3]
    assert tuple(split) == max(gains, key=gains.get) and gain == pytest.approx(
        max(gains.values())
    )


@pytest.mark.parametrize("depth", [0, 6, 8, 10])
def test_slot_assignment_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(8, size=(5, 200), dtype=np.uint8)
    thresholds = np.array([1, 3, 5, NO_CUT], np.uint8)
    levels = [
        (rng.integers(5, size=2**level), rng.choice(thresholds, 2**level))
        for level in range(depth)
    ]

    def traverse(row):
        slot = 0
        for features, level_thresholds in levels:
            slot = 2 * slot + int(row[features[slot]] > level_thresholds[slot])
        return slot

    assert LevelWiseTree(np.arange(5), levels).slots(bins).tolist() == [
        traverse(row) for row in bins.T
    ]


@pytest.fixture(scope="module")
def planted(spark):
    """Generate a synthetic ranking set with a known signal.

    Labels are positive when the first feature is high and the sixth is low, independent of fusion rank.
    """
    rng, rows = np.random.default_rng(1), []
    for customer in range(150):
        for rank, features in enumerate(rng.normal(size=(1 + customer % 40, 20)), 1):
            label = int(features[0] - features[5] + rng.normal(0, 0.7) > 2)
            rows.append(
                (f"c{customer:03d}", f"a{rank}", rank, features.tolist(), label)
            )
    return materialize(create_local_dataframe(spark, rows, RANKING_SET_SCHEMA))


@pytest.fixture(scope="module")
def fitted(planted):
    return ranker.fit_ranker(
        planted.filter("customer_id < 'c110'"), SMALL_RANKER_SETTINGS
    )


def test_ranker_learns_synthetic_signal_and_generalizes_to_unseen_customers(
    spark, planted, fitted
):
    unseen_df = planted.filter("customer_id >= 'c110'")
    ranked, baseline = (
        collect_as_dicts(unseen_df.withColumn("score", score))
        for score in (fitted.score("features"), lit(0.0))
    )
    assert mean_ndcg(ranked) > mean_ndcg(baseline) + 0.3
    assert {
        row.feature_name
        for row in compute_feature_importance(fitted.to_table(spark)).head(2)
    } == {"purchase_count", "age"}


def group_nodes_by_tree(forest):
    return [
        list(nodes) for _, nodes in groupby(forest.nodes, key=lambda node: node.tree_id)
    ]


def get_leaf_ids(df, trees):
    """Return the ID of the leaf that each row reaches in each tree."""
    leaf_id_cols = [
        Forest([node._replace(node_value=node.node_id) for node in tree]).score(
            "features"
        )
        for tree in trees
    ]
    return np.array(
        [
            row[2:]
            for row in sorted(
                df.select("customer_id", "fusion_rank", *leaf_id_cols).collect()
            )
        ]
    )


@pytest.mark.parametrize("overlap", [True, False])
@pytest.mark.parametrize("leaf_wise", [False, True])
def test_leaf_values_use_gradients_from_all_previous_trees(planted, overlap, leaf_wise):
    trees = group_nodes_by_tree(
        ranker.fit_ranker(
            planted,
            replace(
                SMALL_RANKER_SETTINGS, trees=6, overlap=overlap, leaf_wise=leaf_wise
            ),
        )
    )
    customers, _, labels = zip(
        *sorted(planted.select("customer_id", "fusion_rank", "label").collect())
    )
    candidate_lists = CandidateLists(
        np.array(labels), np.unique_counts(customers).counts
    )
    scores = np.zeros(len(labels))
    for tree, leaf_ids in zip(trees, get_leaf_ids(planted, trees).T):
        gradients, hessians = candidate_lists.lambdas(scores)
        for leaf in (node for node in tree if node.is_leaf):
            in_leaf = leaf_ids == leaf.node_id
            newton_step = gradients[in_leaf].sum() / (
                hessians[in_leaf].sum() + SMALL_RANKER_SETTINGS.l2
            )
            assert leaf.node_value == pytest.approx(
                SMALL_RANKER_SETTINGS.learning_rate * newton_step
            )
            scores[in_leaf] += leaf.node_value


def test_lists_without_positive_labels_count_toward_leaf_size(spark):
    rows = [
        (f"c{c}", f"a{i}", i + 1, [float(i)] * 20, int(c == 0 and i == 1))
        for c in range(20)
        for i in range(2)
    ]
    forest = ranker.fit_ranker(
        materialize(create_local_dataframe(spark, rows, RANKING_SET_SCHEMA)),
        replace(SMALL_RANKER_SETTINGS, trees=1),
    )
    assert sum(node.is_leaf for node in forest.nodes) == 2


def test_ranker_uses_configured_features(planted):
    settings = replace(
        SMALL_RANKER_SETTINGS, features=("shoe_size", "hat_size"), feature_fraction=1.0
    )
    two_feature_df = planted.withColumn(
        "features", expr("array(features[18], features[5])")
    )
    forest = ranker.fit_ranker(two_feature_df, settings)
    assert (
        "hat_size"
        in {node.feature_name for node in forest.nodes if not node.is_leaf}
        <= set(settings.features)
    )
    named_features_df = two_feature_df.withColumns(
        {"hat_size": col("features")[1], "shoe_size": col("features")[0]}
    )
    assert all(
        a == b
        for a, b in named_features_df.select(
            forest.score(), forest.score("features")
        ).collect()
    )
    with pytest.raises(ValueError, match="20 features, but 19 are listed"):
        ranker.fit_ranker(
            planted,
            replace(SMALL_RANKER_SETTINGS, features=tuple("abcdefghijklmnopqrs")),
        )


def reference_best_first_tree(bins, gradients, hessians, settings):
    """Grow a best-first tree naively, rebuilding every leaf's histogram from its rows after each split."""
    leaf_ids = np.zeros(bins.shape[1], int)
    splits = []
    while len(splits) + 1 < settings.max_leaves:
        histograms = build_node_histograms(
            leaf_ids, len(splits) + 1, list(bins), gradients, hessians, settings.bins
        )
        candidate_splits = [
            find_best_split(histogram, settings.min_leaf_rows, settings.l2)[:3]
            for histogram in histograms
        ]
        best_leaf = int(np.argmax([gain for gain, *_ in candidate_splits]))
        gain, feature, threshold = candidate_splits[best_leaf]
        if gain <= 0:
            break
        splits.append((best_leaf, int(feature), int(threshold)))
        leaf_ids[(leaf_ids == best_leaf) & (bins[int(feature)] > threshold)] = len(
            splits
        )
    return splits, leaf_ids


@pytest.mark.parametrize(
    ("rows", "max_leaves"), [(6000, 63), (6000, 2), (300, 63), (20_000, 300)]
)
def test_lookahead_with_histogram_subtraction_matches_reference_best_first_tree(
    rows, max_leaves
):
    rng = np.random.default_rng(rows)
    settings = RankerSettings(max_leaves=max_leaves)
    bins = rng.integers(64, size=(4, rows), dtype=np.uint8)
    gradients = np.rint(rng.normal(size=rows) * (bins[0] / 16.0) ** 4 * 64) / 64
    hessians, rows_per_pass = np.ones(rows), []
    builder = LeafWiseTreeBuilder(np.arange(4), 0, settings)
    while not builder.is_grown:
        histograms = builder.question.histograms(
            bins, gradients, hessians, settings.bins
        )
        rows_per_pass.append(histograms[:, 0, 2].sum())
        builder.answer(dict(enumerate(histograms)))
    splits, leaf_ids = reference_best_first_tree(bins, gradients, hessians, settings)
    assert (
        builder.question.tree.splits == splits
        and builder.question.tree.leaves(bins).tolist() == leaf_ids.tolist()
    )
    assert max(rows_per_pass[1:], default=0) <= rows / 2 and len(rows_per_pass) <= max(
        len(splits) // 2, 10
    )


def test_leaf_wise_trees_reach_max_leaves_beyond_depth_six_regardless_of_partitioning(
    planted, monkeypatch
):
    # Disable L2 regularization, or this small dataset would run out of positive-gain splits before reaching max_leaves.
    settings = RankerSettings(trees=2, leaf_wise=True, min_leaf_rows=10, l2=0.0)
    forest = ranker.fit_ranker(planted, settings)
    for tree, leaf_ids in zip(
        group_nodes_by_tree(forest),
        get_leaf_ids(planted, group_nodes_by_tree(forest)).T,
    ):
        leaf_sizes = np.unique_counts(leaf_ids).counts
        assert (
            len(leaf_sizes) == 63
            and leaf_sizes.min() >= 10
            and max(node.node_depth for node in tree) > 6
        )
    monkeypatch.setattr(binned_lists, "MIN_TASK_ROWS", 1000)
    assert ranker.fit_ranker(planted.repartition(5), settings) == forest


def test_trees_respect_max_leaves_and_min_leaf_rows(planted, fitted):
    trees = group_nodes_by_tree(fitted)
    leaf_id_matrix = get_leaf_ids(planted.filter("customer_id < 'c110'"), trees)
    for tree, leaf_ids in zip(trees, leaf_id_matrix.T):
        leaf_sizes = np.unique(leaf_ids, return_counts=True)[1]
        assert (
            len(leaf_sizes)
            == sum(node.is_leaf for node in tree)
            <= SMALL_RANKER_SETTINGS.max_leaves
        )
        assert leaf_sizes.min() >= SMALL_RANKER_SETTINGS.min_leaf_rows


def test_trees_are_independent_of_task_count_and_score_materialization(
    planted, fitted, monkeypatch
):
    monkeypatch.setattr(binned_lists, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(sums, "DIRECT_TASKS", 0)
    monkeypatch.setattr(ranker, "MAX_UNAPPLIED_TREES", 4)
    assert (
        ranker.fit_ranker(
            planted.filter("customer_id < 'c110'").repartition(5), SMALL_RANKER_SETTINGS
        )
        == fitted
    )


def test_training_passes_share_one_cached_dataset_and_survive_cache_eviction(
    spark, planted, fitted, monkeypatch
):
    original_examine = binned_lists.BinnedDataset.examine
    cached_dfs = {}

    def examine_spy(dataset, finished_trees, *args):
        assert (
            dataset.table.storageLevel.useMemory
            and len(FileStore(spark).matching(dataset.copies._path, "*")) == 1
        )
        cached_dfs[dataset.applied] = dataset.table
        if len(finished_trees) == 2:
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
        return original_examine(dataset, finished_trees, *args)

    monkeypatch.setattr(binned_lists.BinnedDataset, "examine", examine_spy)
    monkeypatch.setattr(ranker, "MAX_UNAPPLIED_TREES", 4)
    assert (
        ranker.fit_ranker(planted.filter("customer_id < 'c110'"), SMALL_RANKER_SETTINGS)
        == fitted
    )
    assert list(cached_dfs) == [0, 4, 8] and not any(
        df.storageLevel.useMemory for df in cached_dfs.values()
    )


@pytest.mark.parametrize("leaf_wise", [False, True])
def test_early_stopping_evaluates_every_tree_and_truncates_at_best_iteration(
    planted, monkeypatch, leaf_wise
):
    monkeypatch.setattr(ranker, "MAX_UNAPPLIED_TREES", 4)
    split_df = with_holdout_flag(planted)
    forest, curve = ranker.fit_with_early_stopping(
        split_df,
        replace(SMALL_RANKER_SETTINGS, trees=100, patience=5, leaf_wise=leaf_wise),
    )
    holdout_ndcg = [value for _, value in curve.points]
    assert (
        curve.best
        == holdout_ndcg.index(max(holdout_ndcg[1:]), 1)
        == len(curve.points) - 6
    )
    assert {node.tree_id for node in forest.nodes} == set(range(curve.best))
    for n_trees, score in ((0, lit(0.0)), (curve.best, forest.score("features"))):
        rows = collect_as_dicts(split_df.withColumn("score", score))
        subsets = [
            [row for row in rows if row["held_out"] == is_holdout]
            for is_holdout in (False, True)
        ]
        assert curve.points[n_trees] == pytest.approx(
            [mean_ndcg(subset) for subset in subsets]
        )
    assert {row["customer_id"] for row in subsets[1]} == {
        f"c{customer:03d}" for customer in range(0, 150, 5)
    }


@pytest.fixture
def passes(monkeypatch):
    """Count training passes and raise ``InterruptedError`` on pass number ``stop_at``."""
    original_examine = binned_lists.BinnedDataset.examine
    counter = SimpleNamespace(made=0, stop_at=None)

    def examine_spy(*args):
        counter.made += 1
        if counter.made == counter.stop_at:
            raise InterruptedError
        return original_examine(*args)

    monkeypatch.setattr(binned_lists.BinnedDataset, "examine", examine_spy)
    return counter


@pytest.mark.parametrize("fit", [ranker.fit_ranker, ranker.fit_with_early_stopping])
@pytest.mark.parametrize("leaf_wise", [False, True])
def test_interrupted_fit_resumes_from_checkpoint_with_identical_trees(
    planted, passes, monkeypatch, tmp_path, fit, leaf_wise
):
    monkeypatch.setattr(ranker, "PASSES_PER_RECORD", 3)
    monkeypatch.setattr(ranker, "MAX_UNAPPLIED_TREES", 4)
    df = materialize(with_holdout_flag(planted))
    settings = replace(SMALL_RANKER_SETTINGS, leaf_wise=leaf_wise)
    expected = fit(df, settings)
    total_passes = passes.made
    passes.made, passes.stop_at = 0, 11
    with pytest.raises(InterruptedError):
        fit(df, settings, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 1
    passes.made, passes.stop_at = 0, None
    assert fit(df, settings, str(tmp_path)) == expected
    # Leaf-wise trees redo their unfinished split searches on resume, which costs at most one pass per split.
    assert (
        total_passes - 9
        <= passes.made
        <= total_passes - 9 + leaf_wise * (SMALL_RANKER_SETTINGS.max_leaves - 1)
    )


def test_checkpoint_from_different_feature_values_is_not_reused(
    planted, fitted, monkeypatch, tmp_path
):
    monkeypatch.setattr(ranker, "PASSES_PER_RECORD", 5)
    assert ranker.fit_ranker(planted, SMALL_RANKER_SETTINGS, str(tmp_path)) != fitted
    assert (
        ranker.fit_ranker(
            planted.filter("customer_id < 'c110'"), SMALL_RANKER_SETTINGS, str(tmp_path)
        )
        == fitted
    )


@pytest.mark.parametrize("leaf_wise", [False, True])
def test_no_positive_labels_yields_single_leaf_trees(planted, leaf_wise):
    forest = ranker.fit_ranker(
        planted.withColumn("label", lit(0)),
        replace(SMALL_RANKER_SETTINGS, leaf_wise=leaf_wise),
    )
    assert [(node.is_leaf, node.node_value) for node in forest.nodes] == [
        (True, 0.0)
    ] * SMALL_RANKER_SETTINGS.trees


def test_rejects_forest_with_cycle(spark):
    with pytest.raises(ValueError, match="never reaches a leaf"):
        Forest([Node(1, 0, 0, False, "age", 30.0, 1, 1, 0.0)]).score()


def test_driver_receives_each_histogram_once_regardless_of_task_count(
    planted, monkeypatch
):
    original_totals_of = sums.totals_of
    duplicate_counts = []

    def totals_spy(partial_sums, keys):
        totals = original_totals_of(partial_sums, keys)
        duplicate_counts.append(len(partial_sums) - len(totals))
        return totals

    monkeypatch.setattr(sums, "totals_of", totals_spy)
    monkeypatch.setattr(binned_lists, "MAX_TASK_ROWS", 500)
    ranker.fit_ranker(planted, replace(SMALL_RANKER_SETTINGS, trees=1))
    assert duplicate_counts and not any(duplicate_counts)


def test_driver_receives_splits_instead_of_histograms(planted, fitted, monkeypatch):
    original_totals_of = sums.totals_of
    payload_sizes = set()

    def totals_spy(partial_sums, keys):
        payload_sizes.update(map(len, partial_sums["sums"].to_pylist()))
        return original_totals_of(partial_sums, keys)

    monkeypatch.setattr(sums, "totals_of", totals_spy)
    monkeypatch.setattr(binned_lists, "MAX_TASK_ROWS", 500)
    assert (
        ranker.fit_ranker(planted.filter("customer_id < 'c110'"), SMALL_RANKER_SETTINGS)
        == fitted
    )
    assert payload_sizes == {6 * 8}
