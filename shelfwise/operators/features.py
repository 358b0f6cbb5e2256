"""Customer, article and affinity features, and their assembly into ranker inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from shelfwise.functions.age import fit_group
from shelfwise.functions.numeric import null_to_zero
from shelfwise.operators.ordering import exact_median, position
from shelfwise.session import wide_partitions
from shelfwise.settings import RankerSettings
from shelfwise.sources.workspace import materialize

log = logging.getLogger("shelfwise")

ATTRIBUTES = ["product_type_name", "colour_group_name", "section_name"]
AFFINITY_ATTRIBUTES = {
    "section": "section_name",
    "color": "colour_group_name",
    "product_type": "product_type_name",
}

# Feature names, in model input order.
BEHAVIOUR_FEATURES = [
    "purchase_count",
    "unique_items",
    "purchase_recency_days",
    "purchase_frequency",
    "color_diversity",
]
SALES_FEATURES = [
    "total_purchases",
    "unique_buyers",
    "repurchase_rate",
    "days_since_first_purchase",
]
ARTICLE_FEATURES = [*SALES_FEATURES, "section_popularity_rank"]
AFFINITY_FEATURES = [
    "user_section_affinity",
    "user_color_affinity",
    "user_product_type_affinity",
]
RETRIEVAL_FEATURES = [
    "als_score",
    "content_score",
    "popularity_score",
    "two_tower_score",
    "fused_score",
    "n_sources",
]
RANKER_FEATURES = [
    *BEHAVIOUR_FEATURES,
    "age",
    *ARTICLE_FEATURES,
    *AFFINITY_FEATURES,
    *RETRIEVAL_FEATURES,
]


def attribute_totals(pair_totals: DataFrame, articles: DataFrame) -> DataFrame:
    """Aggregate pair totals by customer, ``attribute`` and ``attribute_value``. Unknown values are null."""
    stack_args = [
        arg
        for name, column in AFFINITY_ATTRIBUTES.items()
        for arg in (lit(name), col(column))
    ]
    return (
        pair_totals.join(articles, "article_id", "left")
        .select(
            "*",
            stack(lit(len(AFFINITY_ATTRIBUTES)), *stack_args).alias(
                "attribute", "attribute_value"
            ),
        )
        .groupBy("customer_id", "attribute", "attribute_value")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            count("*").alias("n_articles"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def activity_rates() -> dict[str, Column]:
    """Return expressions for purchases per day over the active period and distinct colours per purchase."""
    return {
        "purchase_frequency": col("purchase_count")
        / (datediff("last_date", "first_date") + 1),
        "color_diversity": col("unique_colors") / col("purchase_count"),
    }


def compute_customer_behaviour(
    totals_by_attribute: DataFrame, as_of: Column
) -> DataFrame:
    """Compute each customer's purchase volume, recency, diversity and favourite section from attribute totals."""
    is_colour = col("attribute") == "color"
    has_value = col("attribute_value").isNotNull()
    favorite_sort_key = struct(-col("n_purchases"), "attribute_value")
    customer_totals = (
        totals_by_attribute.filter(col("attribute").isin("color", "section"))
        .groupBy("customer_id")
        .agg(
            F.sum(when(is_colour, col("n_purchases"))).alias("purchase_count"),
            F.sum(when(is_colour, col("n_articles"))).alias("unique_items"),
            count_if(~is_colour & has_value).alias("unique_sections"),
            count_if(is_colour & has_value).alias("unique_colors"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min(when(~is_colour & has_value, favorite_sort_key)).alias("favorite"),
        )
    )
    derived_columns = {
        "purchase_recency_days": datediff(as_of, "last_date"),
        **activity_rates(),
        "favorite_section": col("favorite.attribute_value"),
    }
    return customer_totals.withColumns(derived_columns).drop(
        "first_date", "last_date", "favorite"
    )


def median_buyer_age(purchases: DataFrame, profiles: DataFrame) -> float | None:
    """Return the median age of customers with at least one purchase, ignoring missing ages."""
    buyers = profiles.join(purchases.select("customer_id").distinct(), "customer_id")
    return exact_median(buyers, "age", "customer_id")


def with_age(
    customers: DataFrame, profiles: DataFrame, default_age: float | None
) -> DataFrame:
    """Add ``age`` and ``age_group``, imputing missing ages with ``default_age``."""
    age = coalesce("age", lit(default_age).cast("double"))
    return customers.join(profiles, "customer_id", "left").withColumns(
        {"age": age, "age_group": fit_group(age)}
    )


def article_sales(
    pair_totals: DataFrame, articles: DataFrame, as_of: Column
) -> DataFrame:
    """Return attributes, sales, repurchase rate and lifecycle features for each catalog article with sales."""
    sales = pair_totals.groupBy("article_id").agg(
        F.sum("n_purchases").alias("total_purchases"),
        count("*").alias("unique_buyers"),
        ((F.sum("n_purchases") - count("*")) / F.sum("n_purchases")).alias(
            "repurchase_rate"
        ),
        datediff(as_of, F.min("first_date")).alias("days_since_first_purchase"),
        datediff(as_of, F.max("last_date")).alias("days_since_last_purchase"),
    )
    return articles.join(sales, "article_id")


def with_section_rank(sales: DataFrame) -> DataFrame:
    """Add ``section_popularity_rank``: the dense rank of an article's sales in its section.

    Only distinct sales counts are ranked. N purchases yield at most sqrt(2N) distinct counts, regardless of
    the number of articles in a section.
    """
    sales = materialize(sales)
    join_keys = ["section_name", "total_purchases"]
    rank = position(["section_name"], [desc("total_purchases")])
    sales_ranks = (
        sales.select(*join_keys).distinct().withColumn("section_popularity_rank", rank)
    )
    return sales.join(sales_ranks, join_keys, "left").select(
        *sales.columns, "section_popularity_rank"
    )


def build_catalog_features(articles: DataFrame, item_features: DataFrame) -> DataFrame:
    """Left join the ranker's article features onto the catalog. Articles without sales get null features."""
    return articles.join(
        item_features.select("article_id", *ARTICLE_FEATURES), "article_id", "left"
    )


def compute_customer_affinities(totals_by_attribute: DataFrame) -> DataFrame:
    """Compute each customer's share of purchases per section, colour and product type from attribute totals."""
    total_purchases = F.sum("n_purchases").over(
        Window.partitionBy("customer_id", "attribute")
    )
    affinity = (col("n_purchases") / total_purchases).alias("affinity")
    affinities = totals_by_attribute.select(
        "customer_id", "attribute", "attribute_value", "n_purchases", affinity
    )
    return affinities.filter(col("attribute_value").isNotNull())


def feature_vector(feature_names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles, replacing nulls with 0."""
    return expr(
        f"array({', '.join(f'coalesce(double({name}), 0D)' for name in feature_names)})"
    )


def get_ranker_feature_names(settings: RankerSettings) -> tuple[str, ...]:
    """Return the configured ranker features, or the defaults, in model input order."""
    return settings.features or tuple(RANKER_FEATURES)


def assemble_features(df: DataFrame, feature_names: Sequence[str]) -> Column:
    """Build the :func:`feature_vector` for ``df``. Missing or non-numeric columns default to 0, with a warning."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if missing := [name for name in feature_names if name not in numeric_columns]:
        log.warning("the ranker features %s do not exist and count as 0", missing)
    return feature_vector(
        [name if name in numeric_columns else "NULL" for name in feature_names]
    )


@dataclass(frozen=True)
class FeatureTables:
    """Customer, affinity and article feature tables used by the ranker.

    ``catalog`` should be the materialized output of :func:`build_catalog_features`. Best sellers are in every
    candidate list, and Spark splits such a skewed join only if nothing else runs in its stage.
    """

    customers: DataFrame
    affinities: DataFrame
    catalog: DataFrame

    def attach(self, candidates: DataFrame) -> DataFrame:
        """Join article attributes and all ``RANKER_FEATURES`` onto fused candidates. Missing features default to 0.

        Candidates are the largest table, so they are shuffled at most twice: by article, then by customer.
        """
        df = candidates.join(self.catalog, "article_id", "left")
        df = df.repartition(wide_partitions(df.sparkSession), "customer_id")
        for attribute, column in AFFINITY_ATTRIBUTES.items():
            affinities = self.affinities.filter(col("attribute") == attribute)
            affinities = affinities.select("customer_id", "attribute_value", "affinity")
            affinities = affinities.toDF("buyer", "value", f"user_{attribute}_affinity")
            # An equality on the value would become a join key and add a shuffle. Each customer has few values.
            condition = (col("customer_id") == col("buyer")) & col(column).between(
                col("value"), col("value")
            )
            df = df.join(affinities, condition, "left").drop("buyer", "value")
        df = df.join(
            self.customers.select("customer_id", *BEHAVIOUR_FEATURES, "age"),
            "customer_id",
            "left",
        )
        available = set(df.columns)
        return df.select(
            *[name for name in candidates.columns if name not in RANKER_FEATURES],
            *ATTRIBUTES,
            *[
                (null_to_zero(name) if name in available else lit(0))
                .cast("double")
                .alias(name)
                for name in RANKER_FEATURES
            ],
        )
