"""Cold-start recommendations for customers with too little history for the personalised models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit, when

from shelfwise.functions.age import lookup_group
from shelfwise.operators.content import content_candidates
from shelfwise.operators.history import PurchaseHistory
from shelfwise.operators.ordering import position
from shelfwise.operators.popularity import PopularLists
from shelfwise.session import wide_partitions
from shelfwise.settings import Settings

MAX_CONTENT_PERCENT = 80


def with_profile_age_group(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``age_group`` from the age in the customer's profile; null if the profile or age is missing."""
    age_groups = profiles.select(
        "customer_id", lookup_group(col("age")).alias("age_group")
    )
    return customers.join(age_groups, "customer_id", "left")


def cold_lists(
    audience: DataFrame,
    own: PurchaseHistory,
    neighbors: DataFrame,
    popular: PopularLists,
    settings: Settings,
) -> DataFrame:
    """Run :func:`blend_cold_start_candidates` with content candidates from the materialized history ``own``."""
    warm_threshold = settings.lists.warm_from
    # A long list may need every neighbour of every purchase in the history.
    content_recs = content_candidates(
        own.latest, own.bought, neighbors, settings.content.neighbors * warm_threshold
    )
    return blend_cold_start_candidates(audience, content_recs, popular, warm_threshold)


def blend_cold_start_candidates(
    audience: DataFrame, content: DataFrame, popular: PopularLists, warm_threshold: int
) -> DataFrame:
    """Return (customer_id, n, rank, article_id, score, source_name) for requests (customer_id, n, n_train, age_group).

    The closer ``n_train`` is to ``warm_threshold``, the more of the n slots go to ``content`` candidates; trending
    articles fill the rest. Duplicate articles keep their earliest position, and the list is not backfilled.
    """
    n = col("n").cast("long")
    content_quota = least(
        floor(n * col("n_train") / warm_threshold), floor(n * MAX_CONTENT_PERCENT / 100)
    )
    content_slots = when(col("n_train") > 0, greatest(content_quota, lit(1))).otherwise(
        0
    )
    audience = audience.filter(n >= 1).withColumn("slots", content_slots)
    request_keys = ["customer_id", "n"]

    def format_candidates(df: DataFrame, source: str, rank_offset) -> DataFrame:
        list_position = (col("rank") + rank_offset).alias("place")
        return df.select(
            *request_keys,
            list_position,
            "article_id",
            "score",
            lit(source).alias("source_name"),
        )

    content_recs = format_candidates(
        audience.join(content, "customer_id").filter(col("rank") <= col("slots")),
        "content",
        0,
    )
    trending_recs = format_candidates(
        popular.for_audience(audience, n - col("slots")), "popularity", col("slots")
    )
    return (
        content_recs.unionByName(trending_recs)
        .repartition(wide_partitions(audience.sparkSession), *request_keys)
        .withColumn("occurrence", position([*request_keys, "article_id"], ["place"]))
        .filter(col("occurrence") == 1)
        .select(
            *request_keys,
            position(request_keys, ["place"]).alias("rank"),
            "article_id",
            "score",
            "source_name",
        )
    )
