"""Customer purchase history used for candidate retrieval."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfwise.functions.numeric import time_decay
from shelfwise.operators.content import latest_purchases
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS, PURCHASE_COLUMNS
from shelfwise.operators.lookup import salted_join
from shelfwise.settings import Settings
from shelfwise.sources.workspace import materialize

BOUGHT_COLUMNS = [*CUSTOMER_ARTICLE_KEYS, "n_purchases", "weight"]
LATEST_COLUMNS = [*PURCHASE_COLUMNS, "weight"]
STACKED_SCHEMA = (
    "customer_id string, article_id string, n_purchases long, weight double, t_dat date"
)


@dataclass(frozen=True)
class PurchaseHistory:
    """Aggregated and most recent views of customer purchases.

    ``bought`` has one row (customer_id, article_id, n_purchases, weight) per pair, weighted by recency.
    ``latest`` has rows (t_dat, customer_id, article_id, weight) for the last few purchases, weighted by position.
    """

    bought: DataFrame
    latest: DataFrame

    def of(self, customers: DataFrame) -> PurchaseHistory:
        """Filter the history to ``customers``."""
        customer_ids = customers.select("customer_id")
        return PurchaseHistory(
            *[
                df.join(customer_ids, "customer_id", "left_semi")
                for df in (self.bought, self.latest)
            ]
        )

    def extended(
        self, new_purchases: DataFrame, as_of: Column, settings: Settings
    ) -> PurchaseHistory:
        """Return the updated history of the customers in ``new_purchases``.

        The purchases must be later than this history's ``as_of`` date. Weights decay from each customer's own
        latest purchase, so their recommendations do not depend on when other customers buy.
        """
        last_dates = new_purchases.groupBy("customer_id").agg(
            F.max("t_dat").alias("last_day")
        )
        existing = self.of(last_dates)
        old_totals = existing.bought.select(
            as_of.alias("t_dat"), *CUSTOMER_ARTICLE_KEYS, "n_purchases", "weight"
        )
        new_totals = new_purchases.groupBy(*PURCHASE_COLUMNS).agg(
            count("*").alias("n_purchases"), count("*").alias("weight")
        )
        weight = col("weight") * time_decay(
            col("last_day"), settings.recency.decay_days
        )
        bought = (
            salted_join(
                old_totals.unionByName(new_totals),
                last_dates,
                ["customer_id"],
                "article_id",
                counted=new_purchases,
            )
            .groupBy(*CUSTOMER_ARTICLE_KEYS)
            .agg(
                F.sum("n_purchases").alias("n_purchases"), F.sum(weight).alias("weight")
            )
        )
        recent_purchases = existing.latest.select(*PURCHASE_COLUMNS).unionByName(
            new_purchases
        )
        return PurchaseHistory(
            bought,
            latest_purchases(recent_purchases, settings.content.recent_purchases),
        )

    def materialized(self) -> PurchaseHistory:
        """Materialize the history so that multiple retrievers can read it without recomputing it."""
        return unstack_history(materialize(self.stacked()))

    def split(
        self, customers: DataFrame, flag_col: str
    ) -> tuple[PurchaseHistory, PurchaseHistory]:
        """Return the histories of ``customers`` where ``flag_col`` is true and false, materialized in one write."""
        # Join before the union to avoid shuffling tables that are bucketed by customer.
        flags = customers.select("customer_id", flag_col).distinct()
        flagged = PurchaseHistory(
            *[df.join(flags, "customer_id") for df in (self.bought, self.latest)]
        )
        stacked_df = materialize(flagged.stacked(flag_col))
        return unstack_history(stacked_df.filter(col(flag_col))), unstack_history(
            stacked_df.filter(~col(flag_col))
        )

    def stacked(self, *extra_cols: str) -> DataFrame:
        """Union both views into one table with ``STACKED_SCHEMA`` plus ``extra_cols``. Every row has a weight."""
        bought = self.bought.select(*BOUGHT_COLUMNS, *extra_cols)
        latest = self.latest.select(*LATEST_COLUMNS, *extra_cols)
        return bought.unionByName(latest, allowMissingColumns=True)


def unstack_history(stacked_df: DataFrame) -> PurchaseHistory:
    """Rebuild a history from the output of :meth:`PurchaseHistory.stacked`."""
    is_total = col("t_dat").isNull()
    return PurchaseHistory(
        stacked_df.filter(is_total).select(*BOUGHT_COLUMNS),
        stacked_df.filter(~is_total).select(*LATEST_COLUMNS),
    )
