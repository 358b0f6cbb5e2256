"""Sparse top-k searches that avoid scanning the long link lists of hubs (high-degree keys, such as best sellers).

Scanning a hub's links for every query that contains it would cost O(queries * targets). The tables use the
same schemas as :mod:`shelfwise.operators.sparse_search`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from shelfwise.operators.ordering import top_k
from shelfwise.operators.sparse_search import PAIR_KEYS, sparse_top_k
from shelfwise.operators.tiles import sample_queries
from shelfwise.session import run_concurrently
from shelfwise.sources.workspace import materialize

# A key with more links than this is a hub. Below the threshold, a full scan is cheaper than checking
# the bounds for early termination. A hub's head is its HEAD_LINKS strongest links.
HUB_LINKS = 25_000
HEAD_LINKS = 1000
# Approximate search: the initial limit on links per key, and the minimum fraction of queries that must get a match.
FIRST_CUT = 500
MIN_QUERY_COVERAGE = 0.997


def top_links_per_key(links: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` strongest links for each key."""
    return top_k(links, ["key"], [desc("strength"), "target_id"], n).drop("rank")


@dataclass(frozen=True)
class HubGraph:
    """Materialized links for repeated exact searches, which scan only each hub's head when that is provably enough.

    A hub's remaining links are looked up within the query's tile, so only final matches are shuffled.
    See :class:`shelfwise.functions.link_lists.ThresholdTopKSearch`.
    """

    links: DataFrame
    head_links: int
    hub_links: int

    @classmethod
    def prepare(cls, links: DataFrame) -> HubGraph:
        """Create a graph from materialized ``links`` with the default head size and hub threshold."""
        return cls(links, HEAD_LINKS, HUB_LINKS)

    def top_k(
        self, queries: DataFrame, k: int, skip_own_keys: bool = False
    ) -> DataFrame:
        """Return the exact top ``k`` matches per query, identical to a full scan of the links."""
        return sparse_top_k(
            queries, self.links, k, skip_own_keys, self.head_links, self.hub_links
        )


def pruned_top_k(
    queries: DataFrame,
    links: DataFrame,
    k: int,
    target_recall: float,
    skip_own_keys: bool = False,
) -> DataFrame:
    """Approximate :func:`sparse_top_k` using only each key's strongest links. Scores are lower bounds.

    The number of links needed depends on the graph, so a sample of queries is also searched exactly. The
    per-key limit is raised until the sample reaches both ``target_recall`` and ``MIN_QUERY_COVERAGE``.
    """

    def search(queries_df: DataFrame, links_df: DataFrame) -> DataFrame:
        return HubGraph.prepare(links_df).top_k(queries_df, k, skip_own_keys)

    def search_sample(links_df: DataFrame) -> DataFrame:
        return materialize(search(sample, links_df))

    spark = queries.sparkSession
    link_limit = FIRST_CUT
    get_exact_matches = cache(lambda: search_sample(links))
    sample, pruned_links, n_links = run_concurrently(
        spark,
        partial(
            materialize,
            queries.join(
                sample_queries(queries.select("query_id").distinct()), "query_id"
            ),
        ),
        partial(materialize, top_links_per_key(links, link_limit)),
        links.count,
    )
    while pruned_links.count() < n_links:
        if _meets_recall_target(
            *run_concurrently(
                spark, get_exact_matches, partial(search_sample, pruned_links)
            ),
            target_recall,
        ):
            break
        link_limit *= 4
        pruned_links = materialize(top_links_per_key(links, link_limit))
    return search(queries, pruned_links)


def _meets_recall_target(
    exact: DataFrame, approx: DataFrame, target_recall: float
) -> bool:
    joined = exact.select(*PAIR_KEYS, "rank").join(
        approx.select(*PAIR_KEYS, col("rank").alias("found")), PAIR_KEYS, "full"
    )
    exact_rank = col("rank")
    approx_rank = col("found")
    meets_recall = count_if(
        exact_rank.isNotNull() & approx_rank.isNotNull()
    ) >= target_recall * count(exact_rank)
    meets_coverage = count_if(approx_rank == 1) >= MIN_QUERY_COVERAGE * count_if(
        exact_rank == 1
    )
    return joined.agg(meets_recall & meets_coverage).first()[0]
