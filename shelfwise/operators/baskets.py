"""Co-purchase counts for articles bought in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfwise.session import wide_partitions
from shelfwise.sources.workspace import materialize

BASKET_KEYS = ["customer_id", "t_dat"]
PAIR_KEYS = ["article_a", "article_b"]
ARTICLES_PER_BLOCK = 256


def generate_article_pairs(
    items: DataFrame, basket_keys: list[str], needs: str | None = None
) -> DataFrame:
    """Return each unordered article pair per basket, as structs ``a`` and ``b`` of the item columns, lower id first.

    Duplicate rows in ``items`` are ignored. Every pair is part of the output, so none can be pruned; to limit skew,
    large baskets are split into blocks and each pair of blocks is processed separately. ``needs`` names an optional
    boolean column: only pairs where it is true for at least one item are generated.
    """
    item = struct(
        "article_id",
        *[name for name in items.columns if name not in (*basket_keys, "article_id")],
    )
    item_set = collect_set(item).alias("items")
    approx_size = approx_count_distinct("article_id", 0.2)
    large_baskets = (
        items.groupBy(*basket_keys)
        .agg(ceil(approx_size / ARTICLES_PER_BLOCK).alias("blocks"))
        .filter("blocks > 1")
    )
    if large_baskets.isEmpty():
        pairs = _pair_within_blocks(items.groupBy(*basket_keys).agg(item_set), needs)
    else:
        block = pmod(xxhash64("article_id"), coalesce("blocks", lit(1))).alias("block")
        blocks = (
            items.join(materialize(large_baskets), basket_keys, "left")
            .groupBy(*basket_keys, "blocks", block)
            .agg(item_set)
        )
        blocks = materialize(
            blocks.repartition(
                wide_partitions(items.sparkSession), *basket_keys, "block"
            )
        )
        pairs = _pair_within_blocks(blocks, needs).unionByName(
            _pair_across_blocks(blocks.filter(col("blocks") > 1), basket_keys, needs)
        )
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _pair_within_blocks(blocks: DataFrame, needs: str | None) -> DataFrame:
    """Pair each item with its predecessors. Items flagged by ``needs`` are moved last, so only they need expanding."""
    if needs:
        unflagged = F.filter("items", lambda item: ~item[needs])
        flagged = F.filter("items", lambda item: item[needs])
        blocks = blocks.withColumn("items", concat(unflagged, flagged))
    exploded = blocks.filter(size("items") > 1).select(
        "items", posexplode("items").alias("place", "a")
    )
    anchors = exploded.filter(col("a")[needs]) if needs else exploded
    return anchors.select("a", explode(F.slice("items", 1, col("place"))).alias("b"))


def _pair_across_blocks(
    blocks: DataFrame, basket_keys: list[str], needs: str | None
) -> DataFrame:
    paired_items = col("later_items")
    if needs:
        paired_items = when(col("a")[needs], paired_items).otherwise(
            col("needed_items")
        )
    flagged_items = (
        F.filter("later_items", lambda item: item[needs])
        if needs
        else col("later_items")
    )
    later_blocks = blocks.filter(col("block") > 0).select(
        *basket_keys,
        col("block").alias("later_block"),
        col("items").alias("later_items"),
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
    )
    return (
        later_blocks.join(blocks, [*basket_keys, "block"])
        .repartition(
            wide_partitions(blocks.sparkSession), *basket_keys, "block", "later_block"
        )
        .withColumn("needed_items", flagged_items)
        .select("later_items", "needed_items", explode("items").alias("a"))
        .select("a", explode(paired_items).alias("b"))
    )


def group_by_pair(pairs: DataFrame):
    """Group the output of :func:`generate_article_pairs` by ``article_a`` and ``article_b``."""
    return pairs.groupBy(
        col("a.article_id").alias("article_a"), col("b.article_id").alias("article_b")
    )


def count_shared_baskets(purchases: DataFrame) -> DataFrame:
    """For each article pair, count the ``baskets`` (one customer, one day) that contain both."""
    items = purchases.select(*BASKET_KEYS, "article_id")
    return group_by_pair(generate_article_pairs(items, BASKET_KEYS)).agg(
        count("*").alias("baskets")
    )


def add_covisitation_scores(counts: DataFrame) -> DataFrame:
    """Add ``score``: each pair's basket count divided by the maximum count."""
    return counts.withColumn(
        "score", col("baskets") / counts.agg(F.max("baskets")).scalar()
    )
