"""Many-to-one joins on skewed data, where a few hot keys, such as a best seller or a kiosk account, hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from shelfwise.operators.tiles import hash_block
from shelfwise.session import wide_partitions

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 200


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    A hot key's rows are salted by hashing the ``salt_by`` column, and its ``lookup_df`` row is replicated
    for each salt. Finding hot keys takes an extra pass over ``df``, or over ``counted`` if provided.
    Set ``shuffled`` to hint a sort-merge join, so neither side is broadcast regardless of its estimated size.
    """
    key_counts = (df if counted is None else counted).groupBy(*join_keys).count()
    return salted_join_with_counts(
        df, lookup_df, join_keys, salt_by, key_counts, how, shuffled
    )


def with_purchase_flag(
    candidates: DataFrame, purchased: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if a candidate is among the distinct ``purchased`` pairs.

    Fused candidates are already partitioned by customer. An equality on the article would become a join key and
    reshuffle them all, whereas the range predicate compares each purchase with its customer's short candidate list.
    """
    purchased = purchased.select(
        col("customer_id").alias("_buyer"), col("article_id").alias("_article")
    )
    same_article = col("article_id").between(col("_article"), col("_article"))
    joined = candidates.join(
        purchased, (col("customer_id") == col("_buyer")) & same_article, "left"
    )
    return joined.select(*candidates.columns, col("_buyer").isNotNull().alias(flag_col))


def salted_join_with_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    key_counts: DataFrame,
    how: str = "inner",
    shuffled: bool = False,
) -> DataFrame:
    """Run :func:`salted_join` with precomputed row counts per key, from the ``count`` column of ``key_counts``."""
    salts_per_key = least(
        ceil(col("count") / ROWS_PER_SALT), lit(4 * wide_partitions(df.sparkSession))
    )
    skewed_keys = key_counts.filter(col("count") > ROWS_PER_SALT)
    hot_keys = broadcast(
        skewed_keys.orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, salts_per_key.alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", hash_block(salt_by, n_salts)
    )
    replicated = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    replicated = replicated.hint("merge") if shuffled else replicated
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
