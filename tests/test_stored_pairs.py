"""Tests for the partitioning and row order of the materialized customer-article totals."""

from datetime import date, datetime
from itertools import groupby

from shelfwise.operators import interactions
from shelfwise.plans import tables
from shelfwise.plans.tables import DerivedTables
from tests.support import write_tables


def test_stored_pairs_are_clustered_by_customer(spark, uncoalesced, tmp_path):
    purchases = [
        (date(2020, 8, 1), f"c{i % 20}", f"a{i % 31}", datetime(2020, 8, 1))
        for i in range(700)
    ]
    pairs = DerivedTables(
        spark, write_tables(tmp_path, purchases=purchases), reused=["pairs"]
    ).pairs.collect()
    assert [
        len(list(group)) for _, group in groupby(pairs, lambda pair: pair.customer_id)
    ] == [31] * 20
    assert sum(pair.n_purchases for pair in pairs) == 700


def test_pairs_are_aggregated_and_partitioned_in_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "materialize", lambda df: df)
    purchases = [(date(2020, 8, 1), "c", "a", datetime(2020, 8, 1))]
    DerivedTables(
        spark, write_tables(tmp_path, purchases=purchases), reused=["pairs"]
    ).pairs.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_skewed_customer_pairs_are_fully_aggregated_and_spread_across_partitions(
    spark, uncoalesced
):
    purchases_df = spark.range(12_000).selectExpr(
        "if(id < 10000, 'heavy', string(id DIV 4)) AS customer_id",
        "string(id % 500) AS article_id",
        "now() AS t_dat",
    )
    totals = (
        interactions.pair_totals_by_customer(purchases_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    skewed_pairs = [pair for pair in totals if pair.customer_id == "heavy"]
    assert [pair.n_purchases for pair in skewed_pairs] == [20] * 500 and len(
        {pair.task for pair in skewed_pairs}
    ) == 8
    assert len(totals) == 2500
