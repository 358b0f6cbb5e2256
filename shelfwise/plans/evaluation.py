"""Offline evaluation of served lists and individual retrievers on the test split."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cold_start, content, embeddings, evaluation, recency
from shelfwise.operators.bootstrap import bootstrap_mean
from shelfwise.operators.evaluation import HEADLINE_CUTOFF, INTERVAL_METRICS, ModelLists
from shelfwise.operators.history import BOUGHT_COLUMNS, PurchaseHistory
from shelfwise.operators.link_pruning import HubGraph
from shelfwise.operators.popularity import PopularLists
from shelfwise.plans.data import RetailData
from shelfwise.plans.model import Trainer
from shelfwise.plans.tables import CONTENT_STAGES, RECENCY_STAGES, DerivedTables
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.workspace import materialize


class Baselines:
    """Single-retriever recommendations for ``customers``, as rows (customer_id, rank, article_id, score)."""

    def __init__(self, customers: DataFrame, settings: Settings):
        self.customers = customers
        self.settings = settings
        self.n = settings.lists.size

    def popularity(self, scores: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the best sellers in each customer's age group, including articles already purchased."""
        return PopularLists(scores, self.n).for_audience(
            cold_start.with_profile_age_group(self.customers, profiles)
        )

    def learned(
        self, vectors: DataFrame, pairs: DataFrame, indexed: bool = False
    ) -> DataFrame:
        """Return the top unpurchased articles, scored by ALS factors or two-tower embeddings."""
        return embeddings.best_articles(vectors, self._own(pairs), self.n, indexed)

    def content(self, neighbors: DataFrame, history: PurchaseHistory) -> DataFrame:
        """Return the unpurchased articles most similar to each customer's latest purchases."""
        return content.content_candidates(
            self._own(history.latest), self._own(history.bought), neighbors, self.n
        )

    def recency(self, graph: HubGraph, pairs: DataFrame) -> DataFrame:
        """Return the unpurchased articles recently co-purchased with those in each customer's history."""
        return recency.recency_candidates(
            self._own(pairs), graph, replace(self.settings.recency, candidates=self.n)
        )

    def _own(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to ``customers`` and materialize the result, because a search reads it several times."""
        projected = df.select(*[name for name in BOUGHT_COLUMNS if name in df.columns])
        return materialize(projected.join(self.customers, "customer_id", "left_semi"))


def summarize_ranked(ranked: DataFrame, truth: DataFrame) -> DataFrame:
    """Summarize ranking metrics for one model's rows (customer_id, rank, article_id), with one row per cutoff."""
    lists = ModelLists.from_ranked({"only": ranked})
    return evaluation.summarize_metrics(
        replace(lists, table=materialize(lists.table)), truth
    ).drop("model_name")


def user_ranking_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall, AP, NDCG and hit for each model's latest list, per test customer and cutoff."""
    data = RetailData(spark, data_dir, settings)
    return evaluation.compute_customer_metrics(data.served_lists, data.truth())


def evaluation_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the served models by their mean ranking metrics and coverage at 5, 12 and 20."""
    data = RetailData(spark, data_dir, settings)
    return evaluation.summarize_metrics(data.served_lists, data.truth())


def diversity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many distinct product types each model's served lists contain."""
    data = RetailData(spark, data_dir)
    return evaluation.compute_list_diversity(data.served_lists, data.articles)


def bootstrap_ci(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each served model's mean metrics at 12, with 95% confidence intervals from 1,000 bootstrap resamples."""
    data = RetailData(spark, data_dir, settings)
    metrics = evaluation.compute_customer_metrics(
        data.served_lists, data.truth(), [HEADLINE_CUTOFF]
    )
    intervals = bootstrap_mean(
        evaluation.unpivot_metrics(metrics, ["model_name"]), ["model_name", "metric"]
    )
    return data.served_lists.per_model(intervals, metric=INTERVAL_METRICS)


def baseline_popularity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the top 12 best sellers per age group, the baseline that other models are measured against."""
    tables = DerivedTables(spark, data_dir, settings)
    ranked = Baselines(tables.buyers("test"), settings).popularity(
        tables.popularity, tables.profiles
    )
    return summarize_ranked(ranked, tables.truth())


def baseline_als(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the ALS model's top 12 in isolation. Customers unseen in training score 0."""
    trainer = Trainer(spark, data_dir, settings, model_dir)
    ranked = Baselines(trainer.buyers("test"), settings).learned(
        trainer.als_fit, trainer.pairs
    )
    return summarize_ranked(ranked, trainer.truth())


def baseline_two_tower(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the two-tower retriever's top 12 in isolation. Customers unseen in training score 0."""
    trainer = Trainer(spark, data_dir, settings, model_dir)
    baselines = Baselines(trainer.buyers("test"), settings)
    ranked = baselines.learned(
        trainer.tower_fit, trainer.pairs, settings.towers.indexed
    )
    return summarize_ranked(ranked, trainer.truth())


def baseline_content(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the content-based retriever's top 12 in isolation. Customers without history score 0."""
    tables = DerivedTables(spark, data_dir, settings, CONTENT_STAGES)
    ranked = Baselines(tables.buyers("test"), settings).content(
        *tables.together("content_neighbors", "history")
    )
    return summarize_ranked(ranked, tables.truth())


def baseline_recency(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the recent co-purchase retriever's top 12 in isolation. Customers without history score 0."""
    tables = DerivedTables(spark, data_dir, settings, RECENCY_STAGES)
    ranked = Baselines(tables.buyers("test"), settings).recency(
        *tables.together("recency_graph", "pairs")
    )
    return summarize_ranked(ranked, tables.truth())


def candidate_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each retriever's recall of test purchases in the fused candidates, which bound the ranker's recall."""
    trainer = Trainer(spark, data_dir, settings, model_dir)
    fused_candidates = trainer.retrieval().candidates(
        materialize(trainer.buyers("test"))
    )
    return evaluation.compute_source_recall(fused_candidates, trainer.truth())
