import math

import numpy as np
import pytest
from shelfwise.operators.evaluation import ModelLists, compute_customer_metrics
from shelfwise.plans.evaluation import bootstrap_ci
from shelfwise.sources.workspace import create_local_dataframe
from tests.support import group_rows, collect_as_dicts, run_reference_sql


def test_metrics_match_hand_computed_values(spark):
    recommendations = {
        "partly": ["a", "x", "b"],
        "perfect": ["b", "a"],
        "empty": [],
        "late": [*"vwxyz", "a"],
    }
    recommendations_df = create_local_dataframe(
        spark,
        [("m", *row) for row in recommendations.items()],
        "model_name string, customer_id string, article_ids array<string>",
    )
    ground_truth_df = create_local_dataframe(
        spark,
        [(c, a) for c in [*recommendations, "unserved"] for a in "ab"],
        "customer_id string, article_id string",
    )
    metrics_df = compute_customer_metrics(
        ModelLists(recommendations_df, ["m"]), ground_truth_df, [5]
    )
    actual = {
        row[0]: row[1:]
        for row in metrics_df.select(
            "customer_id", "precision_at_k", "recall", "ap", "ndcg", "hit"
        ).collect()
    }
    assert actual["partly"] == pytest.approx(
        (0.4, 1, 5 / 6, 1.5 / (1 + 1 / math.log2(3)), 1)
    )
    assert actual["perfect"] == pytest.approx((0.4, 1, 1, 1, 1))
    assert actual["empty"] == actual["late"] == actual["unserved"] == (0, 0, 0, 0, 0)


def assert_plausible_interval(row, values):
    """Assert that the confidence bounds lie in the tails of a standard bootstrap with many more resamples."""
    means = np.random.default_rng(0).choice(values, (20_000, len(values))).mean(axis=1)
    lower_min, lower_max, upper_min, upper_max = np.percentile(
        means, [0.5, 6, 94, 99.5]
    )
    assert row["users"] == len(values) and row["mean_value"] == pytest.approx(
        np.mean(values)
    )
    assert (
        lower_min - 1e-12 <= row["ci_lower"] <= lower_max + 1e-12
        and upper_min - 1e-12 <= row["ci_upper"] <= upper_max + 1e-12
    )


def test_every_stored_model_gets_confidence_intervals(spark, awkward_dir):
    metrics_by_model = group_rows(
        [
            row
            for row in run_reference_sql(awkward_dir, "user_ranking_metrics")
            if row["k"] == 12
        ],
        "model_name",
        "k",
    )
    rows = collect_as_dicts(bootstrap_ci(spark, awkward_dir))
    assert len(rows) == 4 * len(metrics_by_model)
    for row in rows:
        assert_plausible_interval(
            row,
            [
                customer[row["metric"]]
                for customer in metrics_by_model[row["model_name"]]
            ],
        )


def test_stored_recommendations_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(50).selectExpr(
        "'only' AS model_name",
        "string(id) AS customer_id",
        "array('a', string(id), 'b') AS article_ids",
    ).write.parquet(str(tmp_path / "lists"))
    model_lists = ModelLists(spark.read.parquet(str(tmp_path / "lists")), ["only"])
    ground_truth_df = spark.range(10**9).selectExpr(
        "string(id) AS customer_id", "string(id) AS article_id"
    )
    compute_customer_metrics(model_lists, ground_truth_df).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
