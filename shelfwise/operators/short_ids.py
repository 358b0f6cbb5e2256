"""Numeric surrogate keys that replace customer ids while rows are shuffled on another key.

Customer ids are cheap to shuffle while each customer's rows are adjacent and compress well. Once the data is
partitioned by article, every row carries the full id, both in that shuffle and in the one back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfwise.sources.workspace import materialize


class SurrogateKeys:
    """A surrogate key for each customer in ``rows``, materialized so that recomputed tasks see the same keys."""

    def __init__(self, rows: DataFrame):
        customer_ids = rows.select("customer_id").distinct()
        self._numbers = materialize(
            customer_ids.withColumn("_number", monotonically_increasing_id())
        )

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Replace ``customer_id`` with its surrogate key, dropping the rows of customers that have none."""
        keyed_df = rows.join(self._numbers, "customer_id")
        return keyed_df.withColumn("customer_id", col("_number")).select(*rows.columns)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Replace surrogate keys with the original ``customer_id``."""
        return (
            rows.withColumnRenamed("customer_id", "_number")
            .join(self._numbers, "_number")
            .select(*rows.columns)
        )
