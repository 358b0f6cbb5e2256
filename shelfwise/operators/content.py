"""Content-based retrieval using TF-IDF similarity of catalog text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    first,
    inline,
    lit,
    log,
    posexplode,
    sha2,
    sqrt,
    struct,
    to_json,
)

from shelfwise.functions.numeric import ranking_order, ratio
from shelfwise.functions.text import terms
from shelfwise.operators.features import ATTRIBUTES
from shelfwise.operators.interactions import (
    CANDIDATE_COLUMNS,
    CUSTOMER_ARTICLE_KEYS,
    PURCHASE_COLUMNS,
)
from shelfwise.operators.link_pruning import HubGraph
from shelfwise.operators.lookup import salted_join
from shelfwise.operators.ordering import collect_sorted_list, top_k
from shelfwise.operators.sparse_search import sparse_top_k
from shelfwise.sources.workspace import materialize

MAX_BROADCAST_TERMS = 100_000


def tfidf_vectors(articles: DataFrame, vocabulary_size: int) -> DataFrame:
    """Return (article_id, term, weight): smoothed, L2-normalized TF-IDF over the most frequent terms."""
    term_counts = (
        articles.select("article_id", explode(terms(*ATTRIBUTES)).alias("term"))
        .groupBy("article_id", "term")
        .agg(count("*").alias("tf"))
    )
    idf = log((articles.agg(count("*")).scalar() + 1) / (col("df") + 1)) + 1
    vocabulary = (
        term_counts.groupBy("term")
        .agg(F.sum("tf").alias("occurrences"), count("*").alias("df"))
        .orderBy(desc("occurrences"), "term")
        .limit(vocabulary_size)
        .select("term", idf.alias("idf"))
    )
    tfidf = col("tf") * col("idf")
    # Summing in term order gives identical texts bit-identical weights, which find_similar_articles relies on.
    article_window = Window.partitionBy("article_id").orderBy("term")
    norm = sqrt(
        F.sum(tfidf * tfidf).over(
            article_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
    )
    in_vocabulary = term_counts.join(
        broadcast(vocabulary) if vocabulary_size <= MAX_BROADCAST_TERMS else vocabulary,
        "term",
    )
    return in_vocabulary.select("article_id", "term", (tfidf / norm).alias("weight"))


def find_similar_articles(
    vectors: DataFrame, k: int, article_filter: DataFrame | None = None
) -> DataFrame:
    """Return (article_id, neighbors): the ``k`` most similar other articles as (article_id, score), best first.

    Many articles share the same text, so vectors are deduplicated and keyed by their lowest article id.
    The result is still exact: the top k + 1 articles belong to the top k + 1 vectors and are among their k + 1
    lowest ids, and the one extra allows the article itself to be excluded. ``article_filter`` limits which articles
    get a list; neighbours always come from the whole catalog. Posting lists of very common terms are pruned
    using an upper bound on the score.
    """
    by_article = vectors.groupBy("article_id").agg(
        collect_sorted_list("term", struct("term", "weight")).alias("vector")
    )
    by_article = materialize(
        by_article.withColumn("digest", sha2(to_json("vector"), 256))
    )
    lowest_ids = top_k(by_article, ["digest"], ["article_id"], k + 1)
    distinct_vectors = materialize(
        lowest_ids.groupBy("digest").agg(
            F.min("article_id").alias("text_id"),
            collect_list("article_id").alias("members"),
            first("vector").alias("vector"),
        )
    )
    query_articles = by_article.select("article_id", "digest")
    query_vectors = distinct_vectors
    if article_filter is not None:
        query_articles = materialize(
            query_articles.join(
                article_filter.select("article_id").distinct(), "article_id"
            )
        )
        query_vectors = distinct_vectors.join(
            query_articles.select("digest").distinct(), "digest"
        )

    queries = query_vectors.select("digest", inline("vector")).toDF(
        "query_id", "key", "weight"
    )
    postings = distinct_vectors.select("text_id", inline("vector")).toDF(
        "target_id", "key", "strength"
    )
    nearest = (
        HubGraph.prepare(postings)
        .top_k(queries, k + 1)
        .join(
            distinct_vectors.select(col("text_id").alias("target_id"), "members"),
            "target_id",
        )
        .select(
            col("query_id").alias("digest"),
            explode("members").alias("article_id"),
            "score",
        )
    )
    neighbor_lists = (
        top_k(nearest, ["digest"], ranking_order("score", "article_id"), k + 1)
        .groupBy("digest")
        .agg(
            collect_sorted_list("rank", struct("article_id", "score")).alias("nearest")
        )
    )
    excluding_self = F.filter(
        "nearest", lambda neighbor: neighbor["article_id"] != col("article_id")
    )
    with_neighbors = salted_join(
        query_articles, neighbor_lists, ["digest"], "article_id"
    )
    return with_neighbors.select(
        "article_id", F.slice(excluding_self, 1, k).alias("neighbors")
    )


def explode_neighbors(neighbors: DataFrame) -> DataFrame:
    """Explode the output of :func:`find_similar_articles` into rows (article_id, rank, neighbor_id, score)."""
    return neighbors.select(
        "article_id", posexplode("neighbors").alias("place", "neighbor")
    ).select(
        "article_id",
        (col("place") + 1).alias("rank"),
        col("neighbor.article_id").alias("neighbor_id"),
        "neighbor.score",
    )


def latest_purchases(purchases: DataFrame, n: int) -> DataFrame:
    """Return each customer's last ``n`` purchases with a recency ``weight``.

    Weights decay exponentially from 1 for the latest to 1/e for the earliest. A single purchase gets 1/e.
    """
    latest = top_k(
        purchases.select(*PURCHASE_COLUMNS),
        ["customer_id"],
        [desc("t_dat"), desc("article_id")],
        n,
    )
    n_recent = count("*").over(Window.partitionBy("customer_id"))
    recency = ratio(n_recent - col("rank"), n_recent - 1)
    return latest.select(*PURCHASE_COLUMNS, exp(recency - 1).alias("weight"))


def content_candidates(
    latest: DataFrame, bought: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Return (customer_id, rank, article_id, score): neighbours of the ``latest`` purchases, excluding ``bought``.

    All three inputs should be materialized.
    """
    exclusions = bought.select(*CUSTOMER_ARTICLE_KEYS, lit(None))
    queries = latest.select(*CUSTOMER_ARTICLE_KEYS, "weight").union(exclusions)
    links = neighbors.select("article_id", inline("neighbors")).toDF(
        "key", "target_id", "strength"
    )
    matches = sparse_top_k(
        queries.toDF("query_id", "key", "weight"), links, k, skip_own_keys=True
    )
    return matches.toDF(*CANDIDATE_COLUMNS)
