"""Per-customer behavioural features, maintained incrementally in Spark's state store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators.features import activity_rates
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS, complete
from shelfwise.plans.data import RetailData
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.feeds import TableFeed
from shelfwise.sources.outputs import KeyedTable, OutputFolder
from shelfwise.streaming.backfill import backfill
from shelfwise.streaming.stateful import (
    upsert_changes,
    deduplicate_with_counts,
    join_static_table,
)


def activity_table(folder: OutputFolder) -> KeyedTable:
    """Return the activity feature table, keyed by customer."""
    return folder.keyed_table("activity", ["customer_id"])


def track_activity(
    purchases: DataFrame,
    articles: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a stream writer that upserts features for the customers in each micro-batch.

    The state store holds one small entry per customer and per article or colour they have bought, so distinct
    counts are exact and no entry grows with a customer's history.
    """
    purchases = complete(purchases)
    unpivot_expr = stack(
        lit(2), lit("article"), "article_id", lit("colour"), "colour_group_name"
    )
    colours_df = articles.select("article_id", "colour_group_name").dropna()
    enriched_df = join_static_table(
        deduplicate_with_counts(purchases.select(*CUSTOMER_ARTICLE_KEYS)),
        colours_df,
        "article_id",
        "customer_id",
    )
    first_seen_df = (
        enriched_df.select("customer_id", unpivot_expr.alias("kind", "value"))
        .dropna()
        .dropDuplicates()
    )
    features_df = (
        purchases.unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count("t_dat").alias("purchase_count"),
            count_if(col("kind") == "article").alias("unique_items"),
            count_if(col("kind") == "colour").alias("unique_colors"),
            F.min("t_dat").alias("first_date"),
            F.max("t_dat").alias("last_date"),
        )
        .withColumns(
            {
                **activity_rates(),
                "is_cold": col("purchase_count") < settings.lists.warm_from,
            }
        )
    )
    return upsert_changes(features_df, activity_table(folder), folder)


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update each customer's purchase counts, diversity, active period and cold-start flag as purchases arrive."""
    build_writer = partial(
        track_activity, articles=RetailData(spark, data_dir).articles, settings=settings
    )
    purchase_feed = TableFeed(spark, data_dir, "purchases", "received_at")
    return activity_table(
        backfill(
            OutputFolder(spark, "stream_user_activity", output),
            build_writer,
            purchase_feed,
        )
    ).current()
