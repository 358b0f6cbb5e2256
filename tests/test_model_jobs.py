"""Test jobs that vary, tune or reuse the trained model against plain Python reference implementations."""

import json
import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from shelfwise.operators import als
from shelfwise.plans.model import CUSTOMER_KEYS, SavedModel, Trainer
from shelfwise.session import configured
from shelfwise.sources.workspace import materialize, create_local_dataframe
from tests.support import (
    FAST_SETTINGS,
    get_query_executions,
    group_rows,
    collect_as_dicts,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return Trainer(spark, awkward_dir, FAST_SETTINGS).train()


@pytest.fixture
def run(spark, awkward_dir, model, tmp_path, monkeypatch):
    """Return a function that runs a job on the saved model, with ALS fitting disabled to catch retraining."""
    monkeypatch.setattr(als, "fit_factors", None)
    return lambda job, **options: collect_as_dicts(
        job(
            spark,
            awkward_dir,
            model_dir=model.folder.path,
            output=str(tmp_path),
            **options,
        )
    )


def get_ground_truth(data_dir, split):
    return [
        row
        for row in run_reference_sql(data_dir, "ground_truth")
        if row.pop("split") == split
    ]


def reference_mean_metrics(
    recommendations: dict[str, list[str]], ground_truth: list[dict], k: int
) -> dict:
    """Compute ranking metrics at ``k`` for each customer and return their means."""
    purchases_by_customer = defaultdict(set)
    customer_metrics = []
    for row in ground_truth:
        purchases_by_customer[row["customer_id"]].add(row["article_id"])
    for customer, articles in purchases_by_customer.items():
        hit_ranks = [
            rank
            for rank, article in enumerate(recommendations.get(customer, [])[:k], 1)
            if article in articles
        ]
        max_hits = min(k, len(articles))
        ap = sum(hits / rank for hits, rank in enumerate(hit_ranks, 1)) / max_hits
        ndcg = sum(1 / np.log2(np.add(hit_ranks, 1))) / sum(
            1 / np.log2(np.arange(max_hits) + 2)
        )
        customer_metrics.append(
            (
                len(hit_ranks) / k,
                len(hit_ranks) / len(articles),
                ap,
                ndcg,
                bool(hit_ranks),
            )
        )
    metric_names = "mean_precision", "mean_recall", "mean_ap", "mean_ndcg", "hit_rate"
    return {
        "users": len(purchases_by_customer),
        **dict(zip(metric_names, np.mean(customer_metrics, axis=0))),
    }


def group_articles_by_customer(ranked: list[dict]) -> dict[str, list[str]]:
    return {
        customer: [row["article_id"] for row in rows]
        for customer, rows in group_rows(ranked, "customer_id").items()
    }


def get_plan_ancestors(lines: list[str], node_index: int) -> list[str]:
    """Return the ancestors of a node in a printed query plan, nearest first."""
    ancestors = []
    depth = len(lines[node_index]) - len(lines[node_index].lstrip(" :+-"))
    for line in reversed(lines[:node_index]):
        if (line_depth := len(line) - len(line.lstrip(" :+-"))) < depth:
            ancestors = [*ancestors, line.lstrip(" :+-*")]
            depth = line_depth
    return ancestors


def test_serving_does_not_shuffle_model_tables_in_customer_joins(spark, model):
    requests_df = materialize(
        model.table("user_features").select("customer_id").limit(9)
    )
    last_execution_id = max(
        execution.executionId() for execution in get_query_executions(spark)
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            SavedModel(spark, model.folder.path)
            .recommender()
            .recommend(requests_df)
            .rows()
            .collect()
        )
    joined_tables = set()
    for execution in (
        execution
        for execution in get_query_executions(spark)
        if execution.executionId() > last_execution_id
    ):
        plan_tree, *nodes = execution.physicalPlanDescription().split("\n\n")
        for node in (node for node in nodes if "EqualTo(entity,article)" not in node):
            scan = re.match(r"\s*(\(\d+\)) Scan parquet.*/(\w+)/v0+-", node, re.DOTALL)
            if scan and scan[2] in CUSTOMER_KEYS:
                lines = plan_tree.splitlines()
                scan_index = next(
                    i for i, line in enumerate(lines) if line.endswith(scan[1])
                )
                nearest_operator = next(
                    name
                    for name in get_plan_ancestors(lines, scan_index)
                    if re.search("Exchange|Join", name)
                )
                assert (
                    "Join" in nearest_operator
                ), f"{scan[2]} is shuffled in\n{plan_tree}"
                joined_tables.add(scan[2])
    assert joined_tables == set(CUSTOMER_KEYS) and not spark.catalog.listTables()
