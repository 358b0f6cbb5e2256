"""Rule-based tables derived from the training purchases, defined once and shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.functions.numeric import null_to_zero, time_decay
from shelfwise.operators import (
    baskets,
    content,
    features,
    interactions,
    popularity,
    recency,
)
from shelfwise.operators.history import PurchaseHistory
from shelfwise.operators.link_pruning import HubGraph
from shelfwise.operators.recommender import Recommender
from shelfwise.operators.scaling import FeatureScaler
from shelfwise.operators.segments import standardize
from shelfwise.plans.data import RetailData, once
from shelfwise.session import run_concurrently
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.inputs import Snapshot
from shelfwise.sources.workspace import materialize

# Stages that each workload reads more than once.
CONTENT_STAGES = ("pairs", "latest_purchases", "content_neighbors")
RECENCY_STAGES = ("pairs", "recency_cooccurrence")
RULE_STAGES = (*CONTENT_STAGES, *RECENCY_STAGES, "popularity", "age_groups")
FEATURE_STAGES = ("pairs", "catalog")


class stage(once):
    """A cached property for a named model table. The owning instance decides whether to materialize it."""

    def compute(self, instance: DerivedTables) -> DataFrame:
        return instance.keep(self.name, partial(self.build, instance))


class DerivedTables(RetailData):
    """The input tables and all derived tables that require no model training.

    Stages are lazy by default, so Spark prunes whatever a job does not use. Stages listed in ``reused`` are
    materialized once, on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | Snapshot,
        settings: Settings = DEFAULTS,
        reused: Iterable[str] = (),
    ):
        super().__init__(spark, data_dir, settings)
        self.reused = frozenset(reused)

    def stores(self, name: str) -> bool:
        """Return whether the stage ``name`` is materialized, and so cheaper to read than the source purchases."""
        return name in self.reused

    def keep(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build the stage ``name``, materializing it if it is reused."""
        return materialize(build_fn()) if self.stores(name) else build_fn()

    def together(self, *names: str) -> list:
        """Return the named attributes, running the Spark jobs that build them concurrently."""
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in names]
        )

    @once
    def buyer_activity(self) -> DataFrame:
        """Buyer activity, materialized so that one scan finds both the last training date and the heavy buyers."""
        return materialize(interactions.buyer_activity(self.training))

    @once
    def as_of(self) -> Column:
        """The date of the latest training purchase."""
        return interactions.latest_date(
            self.buyer_activity if self.stores("pairs") else self.training
        )

    @stage
    def pairs(self) -> DataFrame:
        """Totals per customer and article, with time-decayed ``sales`` for popularity and ``weight`` for recency."""
        aggregate_pairs = interactions.pair_totals
        if self.stores("pairs"):
            aggregate_pairs = partial(
                interactions.pair_totals_by_customer, activity=self.buyer_activity
            )
        return aggregate_pairs(
            self.training,
            sales=time_decay(self.as_of, self.settings.popularity.decay_days),
            weight=time_decay(self.as_of, self.settings.recency.decay_days),
            **recency.recent_weights(self.as_of, self.settings.recency),
        )

    @once
    def sold(self) -> DataFrame:
        """``customer_id``, ``article_id`` and time-decayed ``sales``, from pairs if materialized, else purchases."""
        if self.stores("pairs"):
            return self.pairs
        return self.training.withColumn(
            "sales", time_decay(self.as_of, self.settings.popularity.decay_days)
        )

    @stage
    def latest_purchases(self) -> DataFrame:
        return content.latest_purchases(
            self.training, self.settings.content.recent_purchases
        )

    @once
    def history(self) -> PurchaseHistory:
        return PurchaseHistory(*self.together("pairs", "latest_purchases"))

    @stage
    def id_index(self) -> DataFrame:
        return interactions.id_index(self.training)

    @once
    def feedback(self) -> DataFrame:
        """The implicit feedback matrix used to train ALS and the two-tower model."""
        return interactions.interaction_confidence(*self.together("pairs", "id_index"))

    @stage
    def user_history(self) -> DataFrame:
        return interactions.user_history(
            self.training, self.as_of, self.settings.recency.decay_days
        )

    @stage
    def attribute_totals(self) -> DataFrame:
        return features.attribute_totals(*self.together("pairs", "articles"))

    @stage
    def behaviour(self) -> DataFrame:
        """Customer features that do not depend on profile data."""
        return features.compute_customer_behaviour(self.attribute_totals, self.as_of)

    @once
    def median_age(self) -> float | None:
        return features.median_buyer_age(self.sold, self.profiles)

    @stage
    def user_features(self) -> DataFrame:
        behaviour_df, median_age = self.together("behaviour", "median_age")
        return features.with_age(behaviour_df, self.profiles, median_age)

    @stage
    def age_groups(self) -> DataFrame:
        """The same age groups as in ``user_features``, without computing the other features."""
        return features.with_age(
            self.sold.select("customer_id").distinct(), self.profiles, self.median_age
        ).drop("age")

    @stage
    def article_sales(self) -> DataFrame:
        """Article features that do not depend on other articles."""
        return features.article_sales(*self.together("pairs", "articles", "as_of"))

    @stage
    def item_features(self) -> DataFrame:
        return features.with_section_rank(self.article_sales)

    @stage
    def catalog(self) -> DataFrame:
        """All articles with their attributes, plus features for those with sales."""
        return features.build_catalog_features(self.articles, self.item_features)

    @stage
    def user_affinities(self) -> DataFrame:
        return features.compute_customer_affinities(self.attribute_totals)

    @stage
    def covisitation(self) -> DataFrame:
        return baskets.add_covisitation_scores(
            baskets.count_shared_baskets(self.training)
        )

    @once
    def overall_popularity(self) -> DataFrame:
        return popularity.compute_overall_scores(self.sold)

    @once
    def age_group_popularity(self) -> DataFrame:
        return popularity.compute_age_group_scores(
            *self.together("pairs", "profiles"), self.settings.popularity
        )

    @stage
    def popularity(self) -> DataFrame:
        """Unranked popularity scores for each age group and for the overall group ``all``."""
        return self.age_group_popularity.unionByName(self.overall_popularity)

    @stage
    def popularity_global(self) -> DataFrame:
        """Overall popularity of every sold or catalogued article. Unsold articles get score 0 and a null rank."""
        ranked_df = popularity.with_popularity_rank(self.overall_popularity)
        all_articles_df = ranked_df.join(
            self.articles.select("article_id"), "article_id", "full"
        )
        return all_articles_df.select(
            "article_id", null_to_zero("score").alias("score"), "rank"
        )

    @stage
    def popularity_by_segment(self) -> DataFrame:
        return popularity.with_popularity_rank(self.age_group_popularity)

    @stage
    def recency_cooccurrence(self) -> DataFrame:
        if self.stores("pairs"):
            return recency.cooccurrence(self.pairs)
        window_args = self.as_of, self.settings.recency
        recent_df = self.training.filter(recency.is_recent(*window_args))
        return recency.cooccurrence(
            materialize(
                interactions.pair_totals(
                    recent_df, **recency.recent_weights(*window_args)
                )
            )
        )

    @once
    def recency_graph(self) -> HubGraph:
        return recency.build_search_graph(self.recency_cooccurrence)

    @stage
    def tfidf_vectors(self) -> DataFrame:
        return content.tfidf_vectors(self.articles, self.settings.content.vocabulary)

    @stage
    def content_neighbors(self) -> DataFrame:
        return content.find_similar_articles(
            self.tfidf_vectors, self.settings.content.neighbors
        )

    @once
    def standardized(self) -> tuple[DataFrame, FeatureScaler]:
        """The behavioural features with their z-scores, and the fitted scaler."""
        behaviour_df = materialize(
            self.behaviour.select("customer_id", *features.BEHAVIOUR_FEATURES)
        )
        scaler = FeatureScaler.fit(behaviour_df, features.BEHAVIOUR_FEATURES)
        return standardize(behaviour_df, scaler), scaler

    def features_of(self, customers: DataFrame) -> features.FeatureTables:
        """Build the ranker's feature tables, computing customer features only for ``customers``."""

        def compute_customer_totals() -> DataFrame:
            customer_pairs_df = self.pairs.join(
                customers.select("customer_id").distinct(), "customer_id"
            )
            return materialize(
                features.attribute_totals(customer_pairs_df, self.articles)
            )

        totals_df, (median_age, catalog_df) = run_concurrently(
            self.spark,
            compute_customer_totals,
            partial(self.together, "median_age", "catalog"),
        )
        user_features_df = features.with_age(
            features.compute_customer_behaviour(totals_df, self.as_of),
            self.profiles,
            median_age,
        )
        return features.FeatureTables(
            user_features_df,
            features.compute_customer_affinities(totals_df),
            catalog_df,
        )

    def flagged_customers(self) -> DataFrame:
        """Return all customers with their training purchase count ``n_train`` and cold-start flag ``is_cold``."""
        counts_df = interactions.with_purchase_count(
            self.customers, self.training, "customer_id"
        )
        return counts_df.withColumn(
            "is_cold", col("n_train") < self.settings.lists.warm_from
        )

    def rule_recommender(self) -> Recommender:
        """Build the rule-based recommender: content, popularity and recency retrievers, ranked by fusion score."""
        self.check_columns()
        retriever_inputs = self.together(
            "history", "popularity", "content_neighbors", "age_groups", "recency_graph"
        )
        return Recommender(
            self.settings, self.articles, self.profiles, *retriever_inputs
        )
