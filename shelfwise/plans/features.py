"""Jobs that build feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.functions.age import fit_group, lookup_group
from shelfwise.operators import towers
from shelfwise.plans.data import RetailData
from shelfwise.plans.tables import DerivedTables
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.outputs import OutputFolder


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two age groups to each profile: one for model fitting (plausible ages only) and one for list lookup."""
    age = col("age")
    age_group_columns = {"fit_group": fit_group(age), "lookup_group": lookup_group(age)}
    return RetailData(spark, data_dir).profiles.withColumns(age_group_columns)


def user_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build and write the customer features: activity, variety, favourite section and age.

    Missing ages are imputed with the median age of the training customers.
    """
    features = DerivedTables(spark, data_dir, settings).user_features
    return (
        OutputFolder(spark, "user_features", output)
        .table("user_features")
        .publish(features)
    )


def item_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build and write the features of sold catalog articles: sales, repurchase, lifecycle and rank in the section."""
    features = DerivedTables(spark, data_dir, settings).item_features
    return (
        OutputFolder(spark, "item_features", output)
        .table("item_features")
        .publish(features)
    )


def user_affinities(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's share of training purchases per section, colour and product type."""
    return DerivedTables(spark, data_dir, settings).user_affinities


def covisitation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count same-customer, same-day co-purchases per article pair, both raw and normalized by the maximum count."""
    return DerivedTables(spark, data_dir, settings).covisitation


def tower_pairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the two-tower model's positive pairs: one per training purchase, with indexes and raw features."""
    tables = DerivedTables(spark, data_dir, settings)
    return towers.tower_pairs(
        *tables.together("training", "id_index", "behaviour", "article_sales")
    )
