"""Prepare the purchase log for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import interactions
from shelfwise.operators.interactions import (
    CUSTOMER_ARTICLE_KEYS,
    INCOMPLETE_SPLIT,
    PURCHASE_COLUMNS,
    SPLITS,
)
from shelfwise.plans.data import RetailData
from shelfwise.plans.tables import DerivedTables
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.outputs import OutputFolder


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Label complete purchases as train, val or test by date, to prevent temporal leakage."""
    purchases_df = RetailData(spark, data_dir).purchases
    split_col = interactions.split_label(settings.periods)
    row_counts = dict(purchases_df.groupBy(split_col).count().collect())
    split_counts = {split: row_counts.get(split, 0) for split in SPLITS}
    OutputFolder(spark, "temporal_split", output).report(
        **split_counts, left_out=row_counts.get(INCOMPLETE_SPLIT, 0)
    )
    return interactions.complete(purchases_df).select(split_col, *PURCHASE_COLUMNS)


def id_index(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign contiguous zero-based indices to training customers and articles, for the factor and embedding models."""
    return DerivedTables(spark, data_dir, settings).id_index


def interaction_confidence(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the implicit feedback matrix: ln(1 + purchases) for each customer-article pair in the training set."""
    return DerivedTables(spark, data_dir, settings).feedback


def dataset_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the size, sparsity and unknown ids of each split, to validate the input before training."""
    data = RetailData(spark, data_dir)
    return interactions.compute_split_statistics(
        data.purchases, data.articles, data.profiles, settings.periods
    )


def user_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's ordered training purchases with time-decayed weights."""
    return DerivedTables(spark, data_dir, settings).user_history


def ground_truth(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct articles that each customer bought in each of the validation and test periods."""
    data = RetailData(spark, data_dir, settings)
    holdout_df = interactions.complete(data.purchases).filter(data.after_training())
    return holdout_df.select(
        interactions.split_label(settings.periods), *CUSTOMER_ARTICLE_KEYS
    ).distinct()
