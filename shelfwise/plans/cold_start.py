"""Cold-start jobs for customers and articles with too little history for collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.operators import cold_start, content
from shelfwise.operators.interactions import CANDIDATE_COLUMNS, with_purchase_count
from shelfwise.operators.popularity import PopularLists
from shelfwise.plans.tables import CONTENT_STAGES, DerivedTables
from shelfwise.session import run_concurrently
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.workspace import materialize


def _flag_cold_articles(tables: DerivedTables) -> DataFrame:
    purchase_counts = with_purchase_count(
        tables.articles.select("article_id"), tables.training, "article_id"
    )
    return purchase_counts.withColumn("is_cold", col("n_train") == 0)


def cold_users(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the customers with fewer than three training purchases."""
    return DerivedTables(spark, data_dir, settings).flagged_customers()


def cold_items(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the catalog articles without a training purchase."""
    return _flag_cold_articles(DerivedTables(spark, data_dir, settings))


def new_user_recs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend trending articles to customers without history, by age group with a fallback to the overall list."""
    tables = DerivedTables(spark, data_dir, settings)
    new_customers = cold_start.with_profile_age_group(
        tables.flagged_customers().filter(col("n_train") == 0), tables.profiles
    )
    return (
        PopularLists(tables.popularity, settings.lists.size)
        .for_audience(new_customers)
        .select(*CANDIDATE_COLUMNS, "list_used")
    )


def cold_user_blend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend articles similar to each cold customer's one or two purchases, backfilled with trending articles."""
    tables = DerivedTables(spark, data_dir, settings, CONTENT_STAGES)
    list_size = settings.lists.size
    cold_customers = (
        tables.flagged_customers().filter("is_cold").withColumn("n", lit(list_size))
    )
    audience, (history, neighbors), popular_lists = run_concurrently(
        spark,
        lambda: materialize(
            cold_start.with_profile_age_group(cold_customers, tables.profiles)
        ),
        lambda: tables.together("history", "content_neighbors"),
        lambda: PopularLists(tables.popularity, list_size),
    )
    return cold_start.cold_lists(
        audience,
        history.of(audience).materialized(),
        neighbors,
        popular_lists,
        settings,
    ).drop("n")


def new_item_neighbors(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Return the ``k`` most similar catalog articles for each article without a training purchase."""
    tables = DerivedTables(spark, data_dir, settings)
    cold_articles = _flag_cold_articles(tables).filter("is_cold")
    return content.explode_neighbors(
        content.find_similar_articles(tables.tfidf_vectors, k, cold_articles)
    )
