"""Tests for labeling fused candidates with ground-truth purchases."""

import re

from shelfwise.operators.evaluation import compute_source_recall
from shelfwise.operators.features import FeatureTables
from shelfwise.operators.fusion import fuse_sources
from shelfwise.session import configured
from shelfwise.settings import DEFAULTS
from shelfwise.sources.workspace import materialize, create_local_dataframe

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PAIR_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(customer_id#\d+, article_id"


def test_recall_keeps_candidates_partitioned_by_customer(spark, capsys):
    candidates = [("c", 1, "a", 1.0), ("c", 2, "b", 0.5), ("d", 1, "a", 1.0)]
    ranked_df = create_local_dataframe(
        spark,
        candidates,
        "customer_id string, rank int, article_id string, score double",
    )
    purchases = [("c", "b"), ("c", "z"), ("e", "a"), ("d", "A")]
    ground_truth_df = create_local_dataframe(
        spark, purchases, "customer_id string, article_id string"
    )
    with configured(spark, NO_BROADCAST_CONF):
        recall_df = compute_source_recall(
            fuse_sources({"content": ranked_df}, DEFAULTS.fusion), ground_truth_df
        )
        recall_df.explain()
        assert sorted(map(tuple, recall_df.collect())) == [
            ("any", 3, 1, 1, 0.25),
            ("content", 3, 1, 1, 0.25),
        ]
    assert not re.search(PAIR_SHUFFLE_PATTERN, capsys.readouterr().out)
