"""Diagnostics for served lists: underperforming customer segments and per-customer audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import diagnostics, examples, features
from shelfwise.plans.data import RetailData
from shelfwise.plans.segments import stored_segment_members
from shelfwise.plans.serving import LIVE_MODEL
from shelfwise.plans.tables import DerivedTables
from shelfwise.session import run_concurrently
from shelfwise.settings import DEFAULTS, Settings


def user_archetypes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select an example customer for each of five archetypes, from those with both training and test purchases."""
    tables = DerivedTables(spark, data_dir, settings)
    return examples.archetypes(
        tables.behaviour.join(tables.buyers("test"), "customer_id")
    )


def recommendation_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each known test customer's profile, recent purchases and live list, with later purchases flagged."""
    tables = DerivedTables(spark, data_dir, settings)
    segment_members, (median_age, served_lists) = run_concurrently(
        spark,
        lambda: stored_segment_members(tables),
        lambda: tables.together("median_age", "served_lists"),
    )
    customers = features.with_age(segment_members, tables.profiles, median_age)
    recommendations = (
        served_lists.of_model(LIVE_MODEL)
        .entries()
        .select("customer_id", "position", "article_id")
    )
    return examples.audit(
        customers, recommendations, tables.training, tables.truth(), tables.articles
    )


def popularity_bias(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each model's served recommendations that are among the 100 best sellers."""
    data = RetailData(spark, data_dir, settings)
    return diagnostics.popularity_bias(data.served_lists, data.truth(), data.training)


def activity_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each served model's ranking quality by customer history length."""
    data = RetailData(spark, data_dir, settings)
    return diagnostics.activity_performance(
        data.served_lists, data.truth(), data.training
    )


def echo_chamber(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much each model's served lists overlap with sections the customer already buys from."""
    data = RetailData(spark, data_dir, settings)
    return diagnostics.echo_chamber(
        data.served_lists, data.truth(), data.training, data.articles
    )


def cold_vs_warm(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each served model's ranking quality for cold and warm customers, and the gap between them."""
    data = RetailData(spark, data_dir, settings)
    return diagnostics.cold_vs_warm(
        data.served_lists, data.truth(), data.training, settings.lists.warm_from
    )
