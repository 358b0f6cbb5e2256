"""Offline evaluation of recommendation lists against customers' subsequent purchases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from shelfwise.functions.numeric import null_to_zero, ratio
from shelfwise.operators.diversity import category, with_category
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS
from shelfwise.operators.lookup import with_purchase_flag
from shelfwise.operators.ordering import collect_bounded, collect_sorted_list, top_k
from shelfwise.sources.workspace import create_local_dataframe

CUTOFFS = (5, 12, 20)
HEADLINE_CUTOFF = 12
INTERVAL_METRICS = ("ap", "ndcg", "hit", "recall")
SUMMARY_METRICS = (
    "mean_precision",
    "mean_recall",
    "mean_ap",
    "mean_ndcg",
    "hit_rate",
    "catalog_coverage",
)
LIST_KEYS = ["model_name", "customer_id"]
MAX_MODELS = 10_000


@dataclass(frozen=True)
class ModelLists:
    """``table`` has rows (model_name, customer_id, article_ids), at most one per model and customer.

    ``models`` names every model to report on, also those without any list.
    """

    table: DataFrame
    models: list[str]

    @classmethod
    def latest_served(cls, served: DataFrame) -> ModelLists:
        """Return the latest served list for each model and customer."""
        latest = top_k(served, LIST_KEYS, [desc("created_at"), desc("list_id")], 1)
        model_names = collect_bounded(
            served.select("model_name").distinct(), MAX_MODELS, "models"
        )
        return cls(
            latest.select(*LIST_KEYS, "article_ids"),
            sorted(name for (name,) in model_names),
        )

    @classmethod
    def from_ranked(cls, ranked: dict[str, DataFrame]) -> ModelLists:
        """Build lists from each model's rows (customer_id, rank, article_id)."""
        tables = [
            df.groupBy(lit(name).alias("model_name"), "customer_id").agg(
                collect_sorted_list("rank", "article_id").alias("article_ids")
            )
            for name, df in ranked.items()
        ]
        return cls(reduce(DataFrame.unionByName, tables), list(ranked))

    def of_model(self, name: str) -> ModelLists:
        """Filter to one model. An unknown model leaves ``models`` empty."""
        return ModelLists(
            self.table.filter(col("model_name") == name),
            [name] if name in self.models else [],
        )

    def entries(self, depth: int | None = None) -> DataFrame:
        """Explode lists into (model_name, customer_id, length, position, article_id), keeping nulls and duplicates."""
        article_ids = F.slice("article_ids", 1, depth) if depth else col("article_ids")
        exploded = self.table.select(
            *LIST_KEYS, size("article_ids").alias("length"), posexplode(article_ids)
        )
        return exploded.select(
            *LIST_KEYS,
            "length",
            (col("pos") + 1).alias("position"),
            col("col").alias("article_id"),
        )

    def for_each_model(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` for every ``model_name``."""
        return df.withColumn(
            "model_name", explode(lit(self.models).cast("array<string>"))
        )

    def per_model(self, *reports: DataFrame, **dimensions: Sequence) -> DataFrame:
        """Merge small reports into one row per model and combination of ``dimensions``; missing metrics are 0."""
        df = create_local_dataframe(
            self.table.sparkSession,
            [(name,) for name in self.models],
            "model_name string",
        )
        for name, values in dimensions.items():
            df = df.withColumn(name, explode(lit(list(values))))
        keys = df.columns
        for report in reports:
            df = df.unionByName(report, allowMissingColumns=True)
        return df.groupBy(*keys).agg(
            *[null_to_zero(F.max(name)).alias(name) for name in df.columns[len(keys) :]]
        )


def count_truth_items(truth: DataFrame) -> DataFrame:
    """Rows (customer_id, truth_size) from distinct rows (customer_id, article_id)."""
    return truth.groupBy("customer_id").agg(count("*").alias("truth_size"))


def compute_customer_metrics(
    lists: ModelLists, truth: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute ranking metrics per model, customer with ground truth and cutoff ``k``. A missing list scores 0."""
    # Force a sort-merge join: Spark estimates size from the list files and would broadcast millions of exploded rows.
    hit_positions = (
        lists.entries(max(cutoffs))
        .hint("merge")
        .join(truth, CUSTOMER_ARTICLE_KEYS)
        .groupBy(*LIST_KEYS)
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
    k = col("k")
    hits_by_cutoff = (
        lists.for_each_model(count_truth_items(truth))
        .join(hit_positions, LIST_KEYS, "left")
        .withColumn("k", explode(lit(list(cutoffs))))
        .withColumn(
            "positions", F.filter(coalesce("positions", array()), lambda pos: pos <= k)
        )
    )

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def dcg(positions: Column | str) -> Column:
        return array_sum(transform(positions, lambda pos: 1 / log2(pos + 1)))

    hits = size("positions")
    max_hits = least("truth_size", "k")
    return hits_by_cutoff.select(
        *LIST_KEYS,
        "k",
        "truth_size",
        hits.alias("hits"),
        (hits / k).alias("precision_at_k"),
        (hits / col("truth_size")).alias("recall"),
        (
            array_sum(
                transform("positions", lambda pos, prior_hits: (prior_hits + 1) / pos)
            )
            / max_hits
        ).alias("ap"),
        (dcg("positions") / dcg(sequence(lit(1), max_hits))).alias("ndcg"),
        (hits > 0).cast("int").alias("hit"),
    )


def unpivot_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the ``INTERVAL_METRICS`` columns into rows (keys, metric, value)."""
    return metrics.unpivot(keys, list(INTERVAL_METRICS), "metric", "value")


def summarize_metrics(
    lists: ModelLists, truth: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute mean metrics over all customers with ground truth per model and cutoff, plus each model's coverage.

    ``catalog_coverage`` is the number of distinct articles recommended to those customers, divided by the number in
    the ground truth or any of the model's lists. It does not use the catalog table.
    """
    means = (
        compute_customer_metrics(lists, truth, cutoffs)
        .groupBy("model_name", "k")
        .agg(
            count("*").alias("users"),
            avg("precision_at_k").alias("mean_precision"),
            avg("recall").alias("mean_recall"),
            avg("ap").alias("mean_ap"),
            avg("ndcg").alias("mean_ndcg"),
            avg("hit").alias("hit_rate"),
        )
    )
    is_evaluated = col("truth_size").isNotNull()
    article_rows = (
        lists.table.join(count_truth_items(truth), "customer_id", "left")
        .select(
            "model_name",
            is_evaluated.alias("evaluated"),
            posexplode("article_ids").alias("pos", "article_id"),
        )
        .unionByName(
            lists.for_each_model(truth.select("article_id").distinct()),
            allowMissingColumns=True,
        )
    )
    is_first_evaluated_entry = col("evaluated") & (col("pos") == 0)
    coverage = (
        article_rows.groupBy("model_name", "article_id")
        .agg(
            bool_or("evaluated").alias("evaluated"),
            count_if(is_first_evaluated_entry).alias("opened"),
        )
        .groupBy("model_name")
        .agg(
            F.sum("opened").alias("evaluated_users"),
            ratio(
                count(when(col("evaluated"), col("article_id"))), count("article_id")
            ).alias("coverage"),
        )
    )
    return lists.per_model(
        means, coverage.withColumn("k", explode(lit(list(cutoffs)))), k=cutoffs
    ).select(
        "model_name",
        "k",
        "users",
        "evaluated_users",
        *means.columns[3:],
        col("coverage").alias("catalog_coverage"),
    )


def compare_models(
    summary: DataFrame, baseline: str, metric: str = "mean_ap"
) -> DataFrame:
    """Add each model's ``model_rank`` by the ``metric`` column and its ``lift`` over ``baseline``, per cutoff."""
    cutoff_window = Window.partitionBy("k")
    baseline_value = F.max(when(col("model_name") == baseline, col(metric))).over(
        cutoff_window
    )
    return summary.select(
        "model_name",
        row_number()
        .over(cutoff_window.orderBy(desc(metric), "model_name"))
        .alias("model_rank"),
        *summary.columns[1:],
        try_divide(metric, baseline_value).alias("lift"),
    )


def compute_list_diversity(
    lists: ModelLists, articles: DataFrame, unknown_category: str = "unk"
) -> DataFrame:
    """Compute each model's mean number of distinct product types per non-empty list, alongside the catalog total."""
    per_list = (
        with_category(lists.entries(), articles, unknown_category)
        .groupBy(*LIST_KEYS, "length")
        .agg(count_distinct("category").alias("categories"))
    )
    metrics = per_list.groupBy("model_name").agg(
        count("*").alias("n_lists"),
        avg(col("categories") / col("length")).alias("mean_diversity"),
        avg("categories").alias("mean_categories"),
    )
    catalog_categories = articles.agg(count_distinct(category(unknown_category)))
    return lists.per_model(metrics).withColumn(
        "catalog_categories", null_to_zero(catalog_categories.scalar())
    )


def compute_source_recall(fused: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute hits, single-source hits and recall for each source of fused candidates, and overall as ``any``."""
    is_hit = col("bought")
    return (
        with_purchase_flag(fused, truth, "bought")
        .withColumn(
            "source_name", explode(array_append(split("source_list", ","), "any"))
        )
        .groupBy("source_name")
        .agg(
            count("*").alias("candidates"),
            count_if(is_hit).alias("hits"),
            count_if(is_hit & (col("n_sources") == 1)).alias("single_source_hits"),
        )
        .withColumn("recall", ratio("hits", truth.agg(count("*")).scalar()))
    )


def compute_search_recall(
    queries: DataFrame, exact: DataFrame, approximate: DataFrame
) -> DataFrame:
    """Return each query's exact and approximate matches, and the recall of the approximate search."""
    for name, matches in {"exact_ids": exact, "found_ids": approximate}.items():
        ids = matches.groupBy("query_id").agg(
            collect_sorted_list("rank", "target_id").alias(name)
        )
        queries = queries.join(ids, "query_id", "left").withColumn(
            name, coalesce(name, array())
        )
    recall = ratio(size(array_intersect("exact_ids", "found_ids")), size("exact_ids"))
    return queries.select("query_id", "exact_ids", "found_ids", recall.alias("recall"))
