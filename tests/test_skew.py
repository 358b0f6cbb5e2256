"""Check that partitions stay balanced when one key holds a third of the rows and auto-broadcast is disabled."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import (
    col,
    current_date,
    explode,
    lit,
    spark_partition_id,
    when,
)

from shelfwise.catalog import jobs
from shelfwise.operators import diversity, features, interactions, sparse_search
from shelfwise.operators.lookup import salted_join
from shelfwise.operators.popularity import PopularLists
from shelfwise.operators.tiles import TileGrid
from shelfwise.plans.data import RetailData
from shelfwise.session import SKEW_JOIN_CONFIG_KEY
from shelfwise.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def as_on_a_cluster(spark, uncoalesced):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_partition_fraction(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, as_on_a_cluster, how
):
    skewed_df = spark.range(30_000).select(
        "id", when(col("id") % 3 == 0, 0).when(col("id") > 9, col("id") % 2000)
    )
    skewed_df = skewed_df.toDF("id", "key")
    lookup_df = spark.range(1500).select(col("id").alias("key"), -col("id"))
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert (
        largest_partition_fraction(joined_df)
        < 0.25
        < largest_partition_fraction(skewed_df.join(lookup_df, "key", how))
    )


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    """Write a dataset in which a third of the purchases are duplicates of one row."""
    base_rows = [
        (date(2020, 8, 1 + i % 30), f"c{i % 997}", f"a{i % 499}") for i in range(12_000)
    ]
    purchases = [
        (*row, datetime(2020, 9, 1)) for row in base_rows + base_rows[:1] * 6000
    ]
    return write_tables(tmp_path_factory.mktemp("copies"), purchases=purchases)


@pytest.mark.parametrize("name", ["user_history", "tower_pairs"])
def test_per_purchase_jobs_spread_duplicates_across_partitions(
    spark, as_on_a_cluster, copies_dir, name
):
    result_df = jobs()[name](spark, copies_dir)
    assert_same_rows(collect_as_dicts(result_df), run_reference_sql(copies_dir, name))
    assert largest_partition_fraction(result_df) < 0.3


def test_hot_key_links_are_spread_across_partitions(spark, as_on_a_cluster):
    queries_df = spark.range(2000).selectExpr(
        "string(id) AS query_id",
        "explode(array('hub', string(id))) AS key",
        "1D AS weight",
    )
    links_df = spark.range(22_000).selectExpr(
        "if(id < 2000, string(id), 'hub') AS key",
        "string(id) AS target_id",
        "1D AS strength",
    )
    _, tile_links_df = sparse_search._build_tile_inputs(
        queries_df, links_df, TileGrid(64, 1)
    )
    assert largest_partition_fraction(tile_links_df.select(explode("strength"))) < 0.3


def test_large_popularity_request_causes_no_skew_or_truncation(spark, as_on_a_cluster):
    scores_df = spark.range(25_000).selectExpr(
        "'all' AS age_group", "string(id) AS article_id", "1 / (id + 1) AS score"
    )
    audience_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "'all' AS age_group", "if(id = 0, 1000000, 12) AS n"
    )
    result_df = (
        PopularLists(scores_df, 1_000_000)
        .for_audience(materialize(audience_df), col("n"))
        .select("id", "rank")
    )
    assert largest_partition_fraction(result_df) < 0.2
    assert sorted(row["rank"] for row in result_df.filter("id = 0").collect()) == list(
        range(1, 25_001)
    )
    assert result_df.count() == 25_000 + 12 * 39_999


def attribute_totals(pairs_df, catalog_df, index):
    return features.attribute_totals(pairs_df, catalog_df)


def attach_ranker_features(pairs_df, catalog_df, index):
    totals_df = materialize(features.attribute_totals(pairs_df, catalog_df))
    customers_df = features.compute_customer_behaviour(
        totals_df, current_date()
    ).withColumn("age", lit(30.0))
    return features.FeatureTables(
        customers_df, features.compute_customer_affinities(totals_df), catalog_df
    ).attach(pairs_df)


def build_feedback_matrix(pairs_df, catalog_df, index):
    return interactions.interaction_confidence(pairs_df, index)


def apply_category_cap(pairs_df, catalog_df, index):
    return diversity.cap_categories(
        diversity.with_category(pairs_df, catalog_df), "rank", 3
    )


def apply_mmr(pairs_df, catalog_df, index):
    return diversity.maximal_marginal_relevance(
        pairs_df, catalog_df.select("article_id", "embedding"), 0.7, width=1
    )


def test_skew_join_handling_is_enabled_in_caller_provided_session(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset(SKEW_JOIN_CONFIG_KEY)
    RetailData(session, awkward_dir)
    assert session.conf.get(SKEW_JOIN_CONFIG_KEY) == "true"
