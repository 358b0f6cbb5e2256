"""Tests for rank fusion of input candidate feeds."""

import re

import pytest

from shelfwise.operators import fusion
from shelfwise.settings import DEFAULTS
from tests.support import assert_same_rows, collect_as_dicts


@pytest.fixture
def feeds(spark):
    return spark.range(900).selectExpr(
        "string(if(id < 600, 0, id % 50)) AS customer_id",
        "if(id % 7 < 3, 'als', 'editorial') AS source_name",
        "int(id % 23) AS source_rank",
        "string(id % 131) AS article_id",
        "id / 900 AS score",
    )


def test_votes_are_not_reshuffled_for_each_aggregation(feeds, capsys):
    fusion.fuse_feeds(feeds, DEFAULTS.fusion).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    assert shuffle_keys and not any("article_id" in key for key in shuffle_keys)


def test_salting_skewed_feed_does_not_change_result(feeds, monkeypatch):
    expected = collect_as_dicts(fusion.fuse_feeds(feeds, DEFAULTS.fusion))
    monkeypatch.setattr(fusion, "LANE_VOTES", 50)
    assert_same_rows(
        collect_as_dicts(fusion.fuse_feeds(feeds, DEFAULTS.fusion)), expected
    )


def test_unskewed_feed_is_shuffled_only_once(feeds, capsys):
    fusion.fuse_feeds(feeds, DEFAULTS.fusion).explain()
    plan_above_join = capsys.readouterr().out.partition("BroadcastHashJoin")[0]
    assert "Window" in plan_above_join and plan_above_join.count("Exchange") == 1
