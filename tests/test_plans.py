"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from shelfwise.catalog import jobs


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job_name: str) -> str:
        jobs()[job_name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["user_affinities", "covisitation", "cold_items", "interaction_confidence"]
)
def test_purchase_scans_push_down_training_period_filter_and_prune_columns(
    plan_of, name
):
    scans = re.findall(
        r"purchases\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan_of(name)
    )
    assert scans and all(
        "LessThan(t_dat,2020-09-01)" in filters and "received_at" not in schema
        for filters, schema in scans
    )


@pytest.mark.parametrize("name", ["user_ranking_metrics"])
def test_top_k_applies_partial_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["id_index", "user_history"])
def test_large_jobs_avoid_python_udfs_single_partitions_and_cross_joins(plan_of, name):
    assert not re.search(
        r"SinglePartition|EvalPython|InArrow|InPandas|NestedLoop|Cartesian",
        plan_of(name),
    )
