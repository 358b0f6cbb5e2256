"""Candidate retrieval based on article co-occurrence in recent purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, stack, when

from shelfwise.functions.numeric import time_decay
from shelfwise.operators.baskets import generate_article_pairs, group_by_pair
from shelfwise.operators.interactions import CANDIDATE_COLUMNS, CUSTOMER_ARTICLE_KEYS
from shelfwise.operators.link_pruning import HubGraph, pruned_top_k
from shelfwise.settings import RecencySettings


def recent_weights(as_of: Column, settings: RecencySettings) -> dict[str, Column]:
    """Return the columns to sum per customer and article for :func:`cooccurrence`; null before the window."""
    weight = when(is_recent(as_of, settings), time_decay(as_of, settings.decay_days))
    return {
        "recent_weight": weight,
        "recent_squares": weight * weight,
        "n_recent": when(weight.isNotNull(), 1),
    }


def is_recent(as_of: Column, settings: RecencySettings) -> Column:
    """Return a predicate for purchases within the lookback window."""
    return col("t_dat") >= date_sub(as_of, settings.window_days)


def cooccurrence(totals: DataFrame) -> DataFrame:
    """Build the symmetric graph (article_a, article_b, score) of recent purchases by the same customer.

    Each pair of a customer's purchases adds the product of their weights. Materialized customer-article ``totals``
    of :func:`recent_weights` give the same sums from far fewer pairs. Repeat purchases of an article form a self-edge.
    """
    recent = totals.select(
        *CUSTOMER_ARTICLE_KEYS, "recent_weight", "recent_squares", "n_recent"
    ).dropna()
    items = recent.toDF(*CUSTOMER_ARTICLE_KEYS, "weight", "squares", "n")
    self_edges = (
        items.filter(col("n") > 1)
        .groupBy("article_id")
        .agg(F.sum(col("weight") * col("weight") - col("squares")).alias("score"))
        .select(
            col("article_id").alias("article_a"),
            col("article_id").alias("article_b"),
            "score",
        )
    )
    pairs = generate_article_pairs(
        items.select(*CUSTOMER_ARTICLE_KEYS, "weight"), ["customer_id"]
    )
    edges = group_by_pair(pairs).agg(
        F.sum(col("a.weight") * col("b.weight")).alias("score")
    )
    symmetric_pairs = stack(
        lit(2), "article_a", "article_b", "article_b", "article_a"
    ).alias("article_a", "article_b")
    return edges.select(symmetric_pairs, "score").unionByName(self_edges)


def build_search_graph(edges: DataFrame) -> HubGraph:
    """Prepare a materialized :func:`cooccurrence` graph for :func:`recency_candidates`."""
    return HubGraph.prepare(_links(edges))


def recency_candidates(
    bought: DataFrame, graph: HubGraph, settings: RecencySettings
) -> DataFrame:
    """Return rows (customer_id, rank, article_id, score) of unpurchased articles linked to a customer's purchases.

    ``bought`` has materialized rows (customer_id, article_id, weight).
    """
    return graph.top_k(
        _build_queries(bought, settings), settings.candidates, skip_own_keys=True
    ).toDF(*CANDIDATE_COLUMNS)


def approximate_recency_candidates(
    bought: DataFrame, edges: DataFrame, settings: RecencySettings, target_recall: float
) -> DataFrame:
    """Approximate :func:`recency_candidates` with just enough of each article's top edges for ``target_recall``."""
    matches = pruned_top_k(
        _build_queries(bought, settings),
        _links(edges),
        settings.candidates,
        target_recall,
        skip_own_keys=True,
    )
    return matches.toDF(*CANDIDATE_COLUMNS)


def _build_queries(bought: DataFrame, settings: RecencySettings) -> DataFrame:
    return bought.select(*CUSTOMER_ARTICLE_KEYS, settings.boost * col("weight")).toDF(
        "query_id", "key", "weight"
    )


def _links(edges: DataFrame) -> DataFrame:
    return edges.select("article_a", "article_b", "score").toDF(
        "key", "target_id", "strength"
    )
