"""Tests for which candidate votes are shuffled before rank fusion."""

import re

from shelfwise.plans.tables import RULE_STAGES, DerivedTables
from shelfwise.sources.workspace import materialize


def test_trending_articles_are_joined_to_customers_after_shuffle(
    spark, awkward_dir, capsys
):
    tables = DerivedTables(spark, awkward_dir, reused=RULE_STAGES)
    tables.rule_recommender().candidates(materialize(tables.customers)).explain(
        "formatted"
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert sum("article_id" in columns for columns in shuffle_inputs) == 2
    assert not any("source_name" in columns for columns in shuffle_inputs)
