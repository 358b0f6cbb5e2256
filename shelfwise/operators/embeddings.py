"""Embedding-based retrieval over learned vectors, given as rows (entity, entity_id, vector column)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from shelfwise.functions.numeric import null_to_zero, round_nine_digits
from shelfwise.operators.interactions import (
    CANDIDATE_COLUMNS,
    CUSTOMER_ARTICLE_KEYS,
    filter_by_entity,
)
from shelfwise.operators.ivf import IvfIndex
from shelfwise.operators.lookup import salted_join
from shelfwise.operators.ordering import collect_sorted_list
from shelfwise.operators.vector_search import exact_top_k
from shelfwise.sources.workspace import materialize

INDEX_TARGET_RECALL = 0.95


def best_articles(
    vectors: DataFrame,
    bought: DataFrame,
    k: int,
    indexed: bool = False,
    keep_bought: bool = False,
) -> DataFrame:
    """Return (customer_id, rank, article_id, score): the top ``k`` articles for each customer in ``bought``.

    Already purchased articles are excluded unless ``keep_bought`` is set. The search is exact at any scale by default;
    ``indexed`` uses an inverted-file (IVF) index instead, with enough probes for 95% recall against exact search.
    """
    bought = bought.select(*CUSTOMER_ARTICLE_KEYS).toDF("query_id", "target_id")
    customers = filter_by_entity(vectors, "customer").toDF("query_id", "vector")
    # Force a sort-merge join: stored pairs compress so well that Spark would broadcast a huge set of customer ids.
    customers = customers.join(
        bought.select("query_id").distinct().hint("merge"), "query_id"
    )
    articles = filter_by_entity(vectors, "article").toDF("target_id", "vector")
    excluded = None if keep_bought else bought
    if indexed:
        index = IvfIndex.fit(articles)
        matches = index.search(
            customers,
            k,
            excluded,
            index.probes_for_recall(customers, k, INDEX_TARGET_RECALL, excluded),
        )
    else:
        matches = exact_top_k(customers, articles, k, excluded)
    return _round_to_rank_precision(matches).toDF(*CANDIDATE_COLUMNS)


def find_nearest_articles(vectors: DataFrame, k: int) -> DataFrame:
    """Return (article_id, rank, neighbor_id, score): each article's ``k`` nearest by cosine, including itself."""
    articles = filter_by_entity(vectors, "article")
    matches = exact_top_k(
        articles.toDF("query_id", "vector"),
        articles.toDF("target_id", "vector"),
        k,
        cosine=True,
    )
    return _round_to_rank_precision(matches).toDF(
        "article_id", "rank", "neighbor_id", "score"
    )


def with_repurchase_stats(candidates: DataFrame, pair_totals: DataFrame) -> DataFrame:
    """Add ``times_bought`` from ``pair_totals``, and ``again_rank``, the rank among previously purchased candidates.

    A union computes both with one shuffle by customer. A join would need two, or would broadcast the pair totals
    because their files are small.
    """
    combined = candidates.unionByName(
        pair_totals.select(*CUSTOMER_ARTICLE_KEYS, "n_purchases"),
        allowMissingColumns=True,
    )
    by_pair = combined.repartition("customer_id").groupBy(*CUSTOMER_ARTICLE_KEYS)
    enriched = by_pair.agg(
        *[F.max(name).alias(name) for name in ("rank", "score", "n_purchases")]
    ).dropna(subset="rank")
    running_count = count("n_purchases").over(
        Window.partitionBy("customer_id").orderBy("rank")
    )
    repurchase_rank = when(col("n_purchases").isNotNull(), running_count).cast("int")
    return enriched.select(
        *CANDIDATE_COLUMNS,
        null_to_zero("n_purchases").alias("times_bought"),
        repurchase_rank.alias("again_rank"),
    )


def impute_vectors(neighbors: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (article_id, vector, donor_ids) from materialized ``neighbors`` (article_id, rank, neighbor_id, score).

    An article's vector is imputed as the score-weighted mean over its donors, the neighbours that have a learned
    vector. Articles without donors are omitted.
    """
    donor_vectors = filter_by_entity(vectors, "article").toDF("neighbor_id", "lent")
    joined = salted_join(neighbors, donor_vectors, ["neighbor_id"], "article_id")
    donors = collect_sorted_list("rank", struct("neighbor_id", "score", "lent")).alias(
        "donors"
    )
    total_weight = aggregate("donors.score", lit(0.0), lambda acc, score: acc + score)

    def add_weighted_vector(sums: Column, donor: Column) -> Column:
        return zip_with(
            sums,
            donor["lent"],
            lambda acc, value: null_to_zero(acc) + donor["score"] * value,
        )

    weighted_sum = aggregate(
        "donors", array().cast("array<double>"), add_weighted_vector
    )
    vector = transform(weighted_sum, lambda value: value / col("total")).alias("vector")
    by_article = (
        joined.groupBy("article_id").agg(donors).withColumn("total", total_weight)
    )
    return by_article.select(
        "article_id", vector, col("donors.neighbor_id").alias("donor_ids")
    )


def top_imputed_articles(vectors: DataFrame, imputed: DataFrame, k: int) -> DataFrame:
    """Return (customer_id, rank, article_id, score, donor_ids): each customer's top ``k`` imputed articles.

    ``imputed`` is the materialized output of :func:`impute_vectors`.
    """
    customers = filter_by_entity(vectors, "customer").toDF("query_id", "vector")
    matches = exact_top_k(
        customers, imputed.select("article_id", "vector").toDF("target_id", "vector"), k
    )
    candidates = materialize(_round_to_rank_precision(matches).toDF(*CANDIDATE_COLUMNS))
    return salted_join(
        candidates, imputed.drop("vector"), ["article_id"], "customer_id"
    ).select(*CANDIDATE_COLUMNS, "donor_ids")


def clip_cosine_scores(candidates: DataFrame) -> DataFrame:
    """Clip cosine scores to [-1, 1]; unit vectors stored in single precision can exceed that range."""
    return candidates.withColumn("score", greatest(lit(-1.0), least("score", lit(1.0))))


def _round_to_rank_precision(matches: DataFrame) -> DataFrame:
    """Round scores to the precision used for ranking, so that they never increase with rank."""
    return matches.withColumn("score", round_nine_digits("score"))
