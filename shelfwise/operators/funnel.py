"""Candidate funnel metrics: recall at each stage from retrieval to the final recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    size,
)

from shelfwise.functions.numeric import null_to_zero, ratio
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS

STAGES = ("delivered", "fused", "ranked", "final")
COUNT_COLUMNS = ("candidates", "hits", "sole_hits")


def compute_candidate_funnel(
    votes: DataFrame,
    fused_pairs: DataFrame,
    ground_truth: DataFrame,
    sources: DataFrame,
    splits: Sequence[str],
) -> DataFrame:
    """Compute candidate counts, hits and recall per split, stage and source, plus totals across sources.

    ``votes`` has the delivered rows (customer_id, article_id, source_name). ``fused_pairs`` has the ``depth`` each
    fused pair reaches, an index into ``STAGES``. ``ground_truth`` has distinct rows (split, customer_id, article_id).
    Every ``source_name`` in ``sources`` is reported, and each split counts only customers with a purchase in it.
    """
    delivered = votes.groupBy(*CUSTOMER_ARTICLE_KEYS).agg(
        collect_set("source_name").alias("sources")
    )
    purchased = ground_truth.groupBy(*CUSTOMER_ARTICLE_KEYS).agg(
        collect_set("split").alias("bought_in")
    )
    is_hit = array_contains("bought_in", col("split"))
    total_marker = lit(None).cast("string")
    counts_by_depth = (
        delivered.join(fused_pairs, CUSTOMER_ARTICLE_KEYS, "left")
        .join(purchased, CUSTOMER_ARTICLE_KEYS, "left")
        .join(ground_truth.select("split", "customer_id").distinct(), "customer_id")
        .withColumn("source_name", explode(array_append("sources", total_marker)))
        .groupBy("split", "source_name", null_to_zero("depth").alias("depth"))
        .agg(count("*"), count_if(is_hit), count_if(is_hit & (size("sources") == 1)))
        .toDF("split", "source_name", "depth", *COUNT_COLUMNS)
    )
    source_names = (
        sources.select("source_name")
        .distinct()
        .union(votes.sparkSession.range(1).select(total_marker))
    )
    spine = source_names.select(
        "*",
        explode(lit(list(splits))).alias("split"),
        lit(len(STAGES) - 1).alias("depth"),
    )

    served_customers = fused_pairs.select(
        "customer_id", lit(True).alias("served")
    ).distinct()
    split_sizes = ground_truth.join(served_customers, "customer_id", "left").groupBy(
        "split"
    )
    # One row per split, so it is safe to broadcast.
    split_sizes = broadcast(
        split_sizes.agg(
            count("*").alias("truth_pairs"), count("served").alias("covered_pairs")
        )
    )
    return (
        counts_by_depth.unionByName(spine, allowMissingColumns=True)
        .withColumn("stage", explode(F.slice(lit(list(STAGES)), 1, col("depth") + 1)))
        .groupBy("split", "stage", "source_name")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
        .join(split_sizes, "split", "left")
        .select(
            "split",
            "stage",
            col("source_name").isNull().alias("is_total"),
            coalesce("source_name", lit("")).alias("source_name"),
            *[
                null_to_zero(name).alias(name)
                for name in (*COUNT_COLUMNS, "truth_pairs", "covered_pairs")
            ],
            ratio("hits", "truth_pairs").alias("recall"),
            ratio("hits", "covered_pairs").alias("covered_recall"),
        )
    )
