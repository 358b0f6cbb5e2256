"""The ranker's training set: candidates with features and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_distinct

from shelfwise.operators.features import (
    RANKER_FEATURES,
    FeatureTables,
    assemble_features,
)
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS
from shelfwise.operators.lookup import with_purchase_flag
from shelfwise.operators.ordering import with_row_numbers


class EmptyRankingSetError(ValueError):
    """Raised when the ranker's training set has no rows."""

    def __str__(self) -> str:
        return "the ranking set is empty: no customer with candidates bought in both training and validation"


def label_candidates(
    candidates: DataFrame,
    feature_tables: FeatureTables,
    purchases: DataFrame,
    features: Sequence[str] = RANKER_FEATURES,
) -> DataFrame:
    """Add features and a label to fused candidates: 1 if they are among the distinct ``purchases`` pairs, else 0.

    Labels are joined first, while the rows are narrow. The feature joins leave the rows partitioned by customer,
    as the group size window requires.
    """
    with_features = feature_tables.attach(
        with_purchase_flag(candidates, purchases, "label")
    )
    return with_features.select(
        *CUSTOMER_ARTICLE_KEYS,
        "fusion_rank",
        assemble_features(with_features.drop("label"), features).alias("features"),
        col("label").cast("int").alias("label"),
        count("*")
        .over(Window.partitionBy("customer_id"))
        .cast("int")
        .alias("group_size"),
    )


def describe_labels(labelled: DataFrame) -> dict:
    """Return the row count, customer count and share of positive labels. Raises if the set is empty."""
    n_rows, n_customers, positive_share = labelled.agg(
        count("*"), count_distinct("customer_id"), avg("label")
    ).first()
    if not n_rows:
        raise EmptyRankingSetError
    return {"rows": n_rows, "customers": n_customers, "positive_share": positive_share}


def with_holdout_flag(labelled: DataFrame, every_nth: int = 5) -> DataFrame:
    """Add ``held_out``: true for every nth customer in id order, starting with the first."""
    numbered = with_row_numbers(
        labelled.select("customer_id").distinct(), [], ["customer_id"], "place"
    )
    return labelled.join(
        numbered.select(
            "customer_id", (col("place") % every_nth == 1).alias("held_out")
        ),
        "customer_id",
    )
