"""Lazily loaded input tables for a retailer."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.functions.numeric import nan_to_null
from shelfwise.functions.vectors import is_valid_embedding
from shelfwise.operators import interactions
from shelfwise.operators.evaluation import ModelLists
from shelfwise.session import enable_skew_join_optimization
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.inputs import DataFolder, Snapshot, conform_to_schema


class once:
    """A thread-safe cached property, computed once on first access."""

    def __init__(self, func: Callable):
        self.build = func
        self.name = func.__name__
        self.__doc__ = func.__doc__

    def __get__(self, instance, _owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.name}_lock", threading.Lock()):
            if self.name not in vars(instance):
                vars(instance)[self.name] = self.compute(instance)
        return vars(instance)[self.name]

    def compute(self, instance):
        return self.build(instance)


class RetailData:
    """The input tables of a data folder or snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | Snapshot,
        settings: Settings = DEFAULTS,
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.inputs = (
            data_dir
            if isinstance(data_dir, Snapshot)
            else DataFolder(spark, str(data_dir))
        )
        self.settings = settings

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read an input table, validated against and cast to its schema."""
        return conform_to_schema(self.inputs.table(name), name, columns)

    def check_columns(self) -> None:
        """Fail fast if purchases, articles or profiles lack a required column."""
        for name in ("purchases", "articles", "profiles"):
            getattr(self, name)

    def signature(self) -> dict:
        """Return a fingerprint of purchases, articles and profiles for change detection."""
        return self.inputs.signature()

    @once
    def purchases(self) -> DataFrame:
        return self.table("purchases", interactions.PURCHASE_COLUMNS)

    @once
    def arrivals(self) -> DataFrame:
        """The customer and ingestion time of each purchase."""
        return self.table("purchases", ["customer_id", "received_at"])

    @once
    def articles(self) -> DataFrame:
        return self.table("articles")

    @once
    def profiles(self) -> DataFrame:
        """Customer profiles, with NaN ages converted to null."""
        return self.table("customer_profiles").withColumn("age", nan_to_null("age"))

    @once
    def customers(self) -> DataFrame:
        """The distinct customers with a profile or a purchase in any period."""
        return (
            self.profiles.select("customer_id")
            .union(self.purchases.select("customer_id"))
            .dropna()
            .distinct()
        )

    @once
    def served_lists(self) -> ModelLists:
        """The latest served list for each model and customer."""
        return ModelLists.latest_served(self.table("served_lists"))

    @once
    def training(self) -> DataFrame:
        """The training split. Models are fitted on these purchases only."""
        return self.split("train")

    @once
    def as_of(self) -> Column:
        """The date of the latest training purchase."""
        return interactions.latest_date(self.training)

    def split(self, name: str) -> DataFrame:
        """Return the complete purchase records in the ``train``, ``val`` or ``test`` split."""
        return interactions.complete(self.purchases).filter(
            interactions.in_split(name, self.settings.periods)
        )

    def after_training(self) -> Column:
        """Return a predicate matching the validation and test periods."""
        return ~interactions.in_split("train", self.settings.periods)

    def truth(self, split: str = "test") -> DataFrame:
        """The distinct (customer_id, article_id) bought in a held-out period."""
        return self.split(split).select(*interactions.CUSTOMER_ARTICLE_KEYS).distinct()

    def buyers(self, split: str) -> DataFrame:
        """Return the distinct customers with a purchase in ``split``."""
        return self.split(split).select("customer_id").distinct()

    def vectors(self, entity: str) -> DataFrame:
        """Return the valid precomputed embeddings for ``customer`` or ``article``."""
        return self.table(f"{entity}_vectors").filter(
            is_valid_embedding(col("embedding"))
        )
