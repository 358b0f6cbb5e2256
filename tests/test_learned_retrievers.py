import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from shelfwise.functions import tower_network as network
from shelfwise.operators import als, sums, towers
from shelfwise.plans.model import Trainer
from shelfwise.settings import Settings, TowerSettings
from shelfwise.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, collect_as_dicts, write_tables

SETTINGS = Settings.from_dict(
    {
        "als": {"factors": 4, "iterations": 6, "candidates": 3},
        "towers": {
            "width": 24,
            "epochs": 5,
            "batch_size": 32,
            "learning_rate": 0.01,
            "candidates": 3,
        },
    }
)


@pytest.fixture(scope="module")
def communities(tmp_path_factory):
    """Generate four customer communities, identified by ID prefix, that each buy only their own articles."""
    rng = random.Random(0)
    purchase_date = date(2020, 8, 1)
    purchases = [
        (
            purchase_date,
            f"{group}-customer{customer}",
            f"{group}{article}",
            datetime(2020, 8, 1),
        )
        for group in "abcd"
        for customer in range(30)
        for article in rng.choices(range(14), k=10)
    ]
    articles = [
        (f"{group}{article}", "Dress", "Black", "Basics")
        for group in "abc"
        for article in range(14)
    ]
    return (
        write_tables(
            tmp_path_factory.mktemp("communities"),
            purchases=purchases,
            articles=articles,
        ),
        purchases,
    )


def test_saved_tower_weights_reproduce_embeddings(spark, communities):
    trainer = Trainer(spark, communities[0], SETTINGS)
    embeddings = collect_as_dicts(trainer.tower_fit)
    units, inputs, losses = (
        trainer.folder.table(f"tower_{name}").latest()
        for name in ("units", "inputs", "losses")
    )
    assert_same_rows(
        collect_as_dicts(towers.TowerWeights.from_table(units).embed(inputs)),
        embeddings,
        tolerance=1e-6,
    )
    assert np.linalg.norm(
        [row["embedding"] for row in embeddings], axis=1
    ) == pytest.approx(1)
    assert {len(row["embedding"]) for row in embeddings} == {SETTINGS.towers.width}
    loss_by_epoch = dict(losses.collect())
    assert (
        sorted(loss_by_epoch) == [1, 2, 3, 4, 5] and loss_by_epoch[5] < loss_by_epoch[1]
    )


def test_sharding_preserves_purchase_counts_and_stays_balanced_under_skew(spark):
    rows = [(customer, customer % 17, 3) for customer in range(1, 2001)] + [
        (0, 0, 3001)
    ]
    feedback_df = create_local_dataframe(
        spark, rows, "customer_idx long, article_idx long, n_purchases long"
    )
    pairs_df, n_shards = towers.deal_into_shards(
        feedback_df, TowerSettings(batch_size=16)
    )
    pair_counts, shard_counts = Counter(), Counter()
    for shard, customer, article, n_purchases in pairs_df.collect():
        pair_counts[customer, article] += n_purchases
        shard_counts[shard] += n_purchases
    assert pair_counts == {row[:2]: row[2] for row in rows}
    assert (
        n_shards == len(shard_counts) == 8
        and max(shard_counts.values()) < 1.2 * 9001 / 8
    )


def test_tower_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    dense = network.init_dense_params(64, 0.5, seed=0) + rng.normal(
        0, 0.1, (network.count_dense_rows(64), 64)
    )
    batch = {
        tower: (
            rng.normal(size=(6, 64)),
            rng.normal(size=(6, n)),
            (rng.random((6, 32)) > 0.2) / 0.8,
        )
        for tower, n in network.FEATURE_COUNTS.items()
    }
    _, dense_gradient, id_gradients = network.loss_and_gradients(dense, batch)
    checks = [
        (dense[-1, -1:], dense_gradient[-1, -1:]),
        *[(batch[tower][0], id_gradients[tower]) for tower in batch],
    ]
    for tower in batch:
        for layer, gradients in zip(
            network.layer_views(dense)[tower],
            network.layer_views(dense_gradient)[tower],
        ):
            checks += zip(layer, gradients)
    for values, gradient in checks:
        perturbation = rng.normal(0, 1e-7, values.shape)
        losses = []
        for step in (perturbation, -2 * perturbation):
            values += step
            losses.append(network.loss_and_gradients(dense, batch)[0])
        values += perturbation
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-4, abs=1e-14
        )


def test_adam_sums_gradients_of_duplicate_rows_and_leaves_other_rows_unchanged():
    adam = network.Adam(
        network.Adam.initial_state(np.ones((3, 2))), learning_rate=0.1, weight_decay=0.0
    )
    adam.step(np.array([2, 0, 2]), np.array([[1.0, 1.0], [5.0, -5.0], [-3.0, 1.0]]))
    np.testing.assert_allclose(adam.values, [[0.9, 1.1], [1.0, 1.0], [1.1, 0.9]])
