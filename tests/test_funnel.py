"""Tests for counting the purchases retained at each stage of the candidate funnel."""

import re

from shelfwise.operators.funnel import compute_candidate_funnel
from shelfwise.session import configured
from shelfwise.sources.workspace import create_local_dataframe

PAIR_SCHEMA = "customer_id string, article_id string"


def test_counts_hits_per_split_without_shuffling_candidates_by_split(spark, capsys):
    votes_df = create_local_dataframe(
        spark,
        [("c", article, "als") for article in "xyz"],
        f"{PAIR_SCHEMA}, source_name string",
    )
    retained_df = create_local_dataframe(
        spark, [("c", "x", 3)], f"{PAIR_SCHEMA}, depth int"
    )
    ground_truth_df = create_local_dataframe(
        spark,
        [("c", "x", "val"), ("c", "x", "test"), ("c", "y", "test")],
        f"{PAIR_SCHEMA}, split string",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = compute_candidate_funnel(
            votes_df, retained_df, ground_truth_df, votes_df, ["val", "test"]
        )
        report_df.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    assert shuffle_keys and not any(
        "split" in key and "article_id" in key for key in shuffle_keys
    )
    delivered_df = report_df.filter("is_total AND stage = 'delivered'").select(
        "split", "candidates", "hits"
    )
    assert sorted(delivered_df.collect()) == [("test", 3, 2), ("val", 3, 1)]
