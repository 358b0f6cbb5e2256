"""Weighted reciprocal rank fusion of candidate lists, which does not require sources to share a score scale."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.numeric import ranking_order, nan_to_null, null_to_zero
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS
from shelfwise.operators.lookup import MAX_HOT_KEYS
from shelfwise.operators.ordering import top_k
from shelfwise.operators.tiles import hash_block
from shelfwise.session import wide_partitions
from shelfwise.settings import FusionSettings

SOURCES = ("als", "content", "popularity", "recency", "two_tower")
# Approximate number of rows per salt bucket when fusing a customer's feed.
LANE_VOTES = 2000


def union_source_votes(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows (customer_id, article_id, source_name, source_rank, score) from each retriever's ranked candidates."""
    source_dfs = [
        df.select(*CUSTOMER_ARTICLE_KEYS, lit(name), "rank", "score")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.union, source_dfs).toDF(
        *CUSTOMER_ARTICLE_KEYS, "source_name", "source_rank", "score"
    )


def repartition_by_customer(rows: DataFrame) -> DataFrame:
    """Repartition by ``customer_id`` to match the partitioning used for fusion."""
    return rows.repartition(wide_partitions(rows.sparkSession), "customer_id")


def fuse_sources(sources: dict[str, DataFrame], settings: FusionSettings) -> DataFrame:
    """Fuse the retrievers' candidate lists, each with rows (customer_id, rank, article_id, score).

    Each list is repartitioned separately, so one already partitioned by :func:`repartition_by_customer` is not shuffled.
    """
    return fuse_votes(
        union_source_votes(
            {name: repartition_by_customer(df) for name, df in sources.items()}
        ),
        sources,
        settings,
    )


def fuse_votes(
    votes: DataFrame, sources: Iterable[str], settings: FusionSettings
) -> DataFrame:
    """Fuse the output of :func:`union_source_votes` for the named retrievers.

    Their lists are short and have no duplicate articles, so one shuffle by customer covers both the aggregation
    and the final top-k.
    """
    source_names = sorted(sources)
    source_list = concat_ws(
        ",", *[when(_source_score(name).isNotNull(), name) for name in source_names]
    )
    return _fuse(repartition_by_customer(votes), source_names, source_list, settings)


def filter_valid_votes(feeds: DataFrame) -> DataFrame:
    """Keep feed rows with a non-null article and a positive rank."""
    return feeds.filter(col("article_id").isNotNull() & (col("source_rank") >= 1))


def rank_divisor(settings: FusionSettings) -> Column:
    """Return the reciprocal rank denominator for a vote at ``source_rank``."""
    return col("source_rank") + (settings.rank_offset - 1.0)


def fuse_feeds(feeds: DataFrame, settings: FusionSettings) -> DataFrame:
    """Fuse feeds of any source and length, with rows (customer_id, source_name, source_rank, article_id, score).

    Rows without an article or a positive rank are ignored. Articles are deduplicated per customer and source,
    keeping the best rank. One shuffle by customer covers both aggregations and the final top-k. Only the longest
    feeds are salted by article, and need a second shuffle for the top-k.
    """
    votes = filter_valid_votes(feeds)
    n_salts = ceil(col("count") / LANE_VOTES)
    long_feeds = votes.groupBy("customer_id").count().filter(col("count") > LANE_VOTES)
    hot_keys = broadcast(
        long_feeds.orderBy(desc("count"), "customer_id").limit(MAX_HOT_KEYS)
    )
    flagged = votes.join(hot_keys, "customer_id", "left")
    unsalted = flagged.filter(col("count").isNull())
    salted = flagged.filter(col("count").isNotNull()).withColumn(
        "lane", hash_block("article_id", n_salts)
    )
    return _fuse_feed_votes(unsalted, settings).unionByName(
        _fuse_feed_votes(salted, settings, "lane")
    )


def _fuse_feed_votes(
    votes: DataFrame, settings: FusionSettings, *salt_cols: str
) -> DataFrame:
    dedup_keys = [*CUSTOMER_ARTICLE_KEYS, *salt_cols, "source_name"]
    best_vote = F.min(
        struct("source_rank", (-null_to_zero(nan_to_null("score"))).alias("negated"))
    )
    votes = (
        votes.repartition("customer_id", *salt_cols)
        .groupBy(*dedup_keys)
        .agg(best_vote.alias("best"))
        .select(*dedup_keys, "best.source_rank", (-col("best.negated")).alias("score"))
    )
    return _fuse(
        votes,
        SOURCES,
        array_join(sort_array(collect_list("source_name")), ","),
        settings,
        *salt_cols,
    )


def _source_score(source: str) -> Column:
    return F.max(when(col("source_name") == source, col("score")))


def _fuse(
    votes: DataFrame,
    scored_sources: Iterable[str],
    source_list: Column,
    settings: FusionSettings,
    *salt_cols: str,
) -> DataFrame:
    source_weights = [
        when(col("source_name") == name, float(value))
        for name, value in settings.weights.items()
    ]
    weight = coalesce(*source_weights, lit(float(settings.other_weight)))
    fused = (
        votes.groupBy(*CUSTOMER_ARTICLE_KEYS, *salt_cols)
        .agg(
            F.sum(weight / rank_divisor(settings)).alias("fused_score"),
            count("*").cast("int").alias("n_sources"),
            source_list.alias("source_list"),
            *[
                null_to_zero(_source_score(name)).alias(f"{name}_score")
                for name in scored_sources
            ],
        )
        .drop(*salt_cols)
    )
    ranked = top_k(
        fused,
        ["customer_id"],
        ranking_order("fused_score", "article_id"),
        settings.candidates,
        "fusion_rank",
    )
    return ranked.select(*CUSTOMER_ARTICLE_KEYS, "fusion_rank", *fused.columns[2:])
