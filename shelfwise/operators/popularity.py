"""Trending articles, overall and per age group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from shelfwise.functions.age import fit_group
from shelfwise.functions.numeric import ranking_order
from shelfwise.operators.ordering import collect_sorted_list, with_row_numbers, top_k
from shelfwise.settings import PopularitySettings
from shelfwise.sources.workspace import materialize

OVERALL_GROUP = "all"
MAX_BROADCAST_DEPTH = 20_000
PAGE_SIZE = 50


def buyer_age_group(settings: PopularitySettings) -> Column:
    """Return the age group a purchase is attributed to, if any, based on the buyer's ``age``."""
    return fit_group(coalesce("age", lit(settings.assumed_age)))


def explode_buyer_groups(settings: PopularitySettings) -> Column:
    """Explode into one row for the overall group and one for the buyer's age group, if any."""
    return explode(array_compact(array(lit(OVERALL_GROUP), buyer_age_group(settings))))


def normalize_sales(sales: DataFrame) -> DataFrame:
    """Divide ``sales`` by each age group's maximum, returning rows (age_group, article_id, score)."""
    # Small enough to broadcast: one row per age group.
    max_sales = broadcast(sales.groupBy("age_group").agg(F.max("sales").alias("best")))
    score = coalesce(try_divide("sales", "best"), lit(0.0))
    return sales.join(max_sales, "age_group").select(
        "age_group", "article_id", score.alias("score")
    )


def compute_overall_scores(decayed_sales: DataFrame) -> DataFrame:
    """Compute scores for the group ``all`` from rows with an ``article_id`` and its time-decayed ``sales``."""
    sales = decayed_sales.groupBy("article_id").agg(F.sum("sales").alias("sales"))
    score = col("sales") / sales.agg(F.max("sales")).scalar()
    return sales.select(
        lit(OVERALL_GROUP).alias("age_group"), "article_id", score.alias("score")
    )


def compute_age_group_scores(
    customer_sales: DataFrame, profiles: DataFrame, settings: PopularitySettings
) -> DataFrame:
    """Compute scores within each age group from time-decayed ``sales`` per customer and article."""
    with_age_group = customer_sales.join(profiles, "customer_id", "left").withColumn(
        "age_group", buyer_age_group(settings)
    )
    return normalize_sales(
        with_age_group.groupBy("age_group", "article_id").agg(
            F.sum("sales").alias("sales")
        )
    )


def with_popularity_rank(scores: DataFrame) -> DataFrame:
    """Add every article's ``rank`` within its group."""
    ranked = with_row_numbers(
        scores, ["age_group"], ranking_order("score", "article_id"), "rank"
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def top_lists(scores: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` articles per age group as rows (age_group, rank, article_id, score)."""
    ranked = top_k(scores, ["age_group"], ranking_order("score", "article_id"), depth)
    return ranked.select("age_group", "rank", "article_id", "score")


class PopularLists:
    """The top ``depth`` articles of each group, materialized once and reused across audiences."""

    def __init__(self, scores: DataFrame, depth: int):
        self.lists = materialize(
            top_lists(scores, depth).withColumnRenamed("age_group", "list_used")
        )
        self.depth = (
            depth
            if depth <= MAX_BROADCAST_DEPTH
            else self.lists.agg(F.max("rank")).first()[0] or 0
        )

    def with_list_used(self, audience: DataFrame) -> DataFrame:
        """Add ``list_used``: the row's ``age_group``, or ``all`` if that is null or has no list."""
        # Small enough to broadcast: one row per age group.
        groups = broadcast(
            self.lists.filter(col("rank") == 1).select(
                col("list_used").alias("known_group")
            )
        )
        joined = audience.join(groups, col("age_group") == col("known_group"), "left")
        return joined.select(
            *audience.columns,
            coalesce("known_group", lit(OVERALL_GROUP)).alias("list_used"),
        )

    def for_audience(
        self, audience: DataFrame, n: Column | int | None = None
    ) -> DataFrame:
        """Join each row to the top ``n`` entries of its list, adding list_used, rank, article_id and score.

        A row joins only the pages it needs. The first ``MAX_BROADCAST_DEPTH`` entries of each list are always
        broadcast, so only rows that request more are shuffled, and the page key spreads them over all tasks.
        """
        limit, audience = least(lit(n), lit(self.depth)), self.with_list_used(audience)
        pages = self.lists.withColumn("page", ceil(col("rank") / PAGE_SIZE))

        def join_pages(
            list_pages: DataFrame, offset: int, max_rank: Column
        ) -> DataFrame:
            page_numbers = sequence(
                lit(offset // PAGE_SIZE + 1), ceil(max_rank / PAGE_SIZE)
            )
            page_requests = audience.filter(limit > offset).withColumn(
                "page", explode(page_numbers)
            )
            return (
                page_requests.join(list_pages, ["list_used", "page"])
                .filter(col("rank") <= limit)
                .drop("page")
            )

        exceeds_broadcast_depth = col("rank") > MAX_BROADCAST_DEPTH
        top_entries = join_pages(
            broadcast(pages.filter(~exceeds_broadcast_depth)),
            0,
            least(limit, lit(MAX_BROADCAST_DEPTH)),
        )
        if self.depth <= MAX_BROADCAST_DEPTH:
            return top_entries
        return top_entries.unionByName(
            join_pages(
                pages.filter(exceeds_broadcast_depth), MAX_BROADCAST_DEPTH, limit
            )
        )

    def overall_for(self, audience: DataFrame, n: Column) -> DataFrame:
        """Explode each row over the top ``n`` entries of the overall list, adding rank, article_id and score."""
        entries = collect_sorted_list("rank", struct("rank", "article_id", "score"))
        overall = (
            self.lists.filter(col("list_used") == OVERALL_GROUP).agg(entries).scalar()
        )
        return audience.select("*", inline(F.slice(overall, 1, greatest(n, lit(0)))))
