"""Build dataset splits, histories, id indexes and the implicit-feedback matrix from the purchase log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log1p,
    monotonically_increasing_id,
    stack,
    try_divide,
    when,
)

from shelfwise.functions.numeric import null_to_zero, time_decay
from shelfwise.operators.ordering import with_row_numbers, get_value_range
from shelfwise.settings import SplitPeriods

PURCHASE_COLUMNS = ["t_dat", "customer_id", "article_id"]
CUSTOMER_ARTICLE_KEYS = ["customer_id", "article_id"]
CANDIDATE_COLUMNS = ["customer_id", "rank", "article_id", "score"]
SPLITS = ("train", "val", "test")
INCOMPLETE_SPLIT = "none"
HEAVY_BUYER_THRESHOLD = 5000
MAX_HEAVY_BUYERS = 1000


def complete(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null date, customer or article. Duplicate rows are real purchases and are kept."""
    return purchases.select(*PURCHASE_COLUMNS).filter(_is_complete())


def _is_complete() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PURCHASE_COLUMNS))


def in_split(split: str, periods: SplitPeriods) -> Column:
    """Return a ``t_dat`` predicate for ``split`` that can be pushed down to the scan."""
    day = col("t_dat")
    train_end = lit(periods.train_end).cast("date")
    val_end = lit(periods.val_end).cast("date")
    return {
        "train": day < train_end,
        "val": (day >= train_end) & (day < val_end),
        "test": day >= val_end,
    }[split]


def split_label(periods: SplitPeriods) -> Column:
    """Label each purchase with its split, or ``none`` if a required column is null."""
    label = when(~_is_complete(), INCOMPLETE_SPLIT)
    for split in SPLITS:
        label = label.when(in_split(split, periods), split)
    return label.alias("split")


def latest_date(purchases: DataFrame) -> Column:
    """Return the latest ``t_dat`` as a constant. Models use it as the reference date, never the system clock."""
    return get_value_range(purchases, "t_dat")[1]


def pair_totals(purchases: DataFrame, **weights: Column) -> DataFrame:
    """Aggregate ``n_purchases``, ``first_date``, ``last_date`` and each named weight's sum per customer and article.

    Most tables derive from this one. Map-side aggregation collapses duplicate rows before any shuffle,
    and the result has at most one row per article for each customer.
    """
    return purchases.groupBy(*CUSTOMER_ARTICLE_KEYS).agg(
        count("*").alias("n_purchases"),
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
        *[F.sum(weight).alias(name) for name, weight in weights.items()],
    )


def buyer_activity(purchases: DataFrame) -> DataFrame:
    """Return the purchase ``count`` and latest ``t_dat`` per ``buyer``, the hash of ``customer_id``."""
    by_buyer = purchases.groupBy(F.hash("customer_id").alias("buyer"))
    return by_buyer.agg(count("*").alias("count"), F.max("t_dat").alias("t_dat"))


def pair_totals_by_customer(
    purchases: DataFrame, activity: DataFrame | None = None, **weights: Column
) -> DataFrame:
    """Compute :func:`pair_totals` clustered by customer, so the long id compresses well on disk and in shuffles.

    One shuffle by customer covers both the aggregation and the clustering. To avoid skew, the heaviest buyers,
    identified by id hash, are instead aggregated map-side and partitioned by customer and article. Passing a
    materialized :func:`buyer_activity` as ``activity`` saves a scan.
    """
    buyer_hash = F.hash("customer_id")
    heavy_counts = (buyer_activity(purchases) if activity is None else activity).filter(
        col("count") > HEAVY_BUYER_THRESHOLD
    )
    heavy_buyers = [
        row.buyer
        for row in heavy_counts.orderBy(desc("count"), "buyer").head(MAX_HEAVY_BUYERS)
    ]
    regular_purchases = purchases.filter(~buyer_hash.isin(heavy_buyers)).repartition(
        "customer_id"
    )
    totals = pair_totals(regular_purchases, **weights).union(
        pair_totals(purchases.filter(buyer_hash.isin(heavy_buyers)), **weights)
    )
    return totals.sortWithinPartitions("customer_id")


def with_purchase_count(
    entities: DataFrame, purchases: DataFrame, join_key: str
) -> DataFrame:
    """Add ``n_train``: the number of purchases matching on ``join_key``, or 0 if there are none."""
    counts = purchases.groupBy(join_key).agg(count("*").alias("n_train"))
    return entities.join(counts, join_key, "left").withColumn(
        "n_train", null_to_zero("n_train")
    )


def id_index(purchases: DataFrame) -> DataFrame:
    """Return (entity, entity_id, idx) rows, indexing customers and articles each from 0 by first purchase, then id."""
    entity_ids = stack(
        lit(2), lit("customer"), "customer_id", lit("article"), "article_id"
    )
    first_seen = (
        purchases.select(entity_ids.alias("entity", "entity_id"), "t_dat")
        .groupBy("entity", "entity_id")
        .agg(F.min("t_dat").alias("first_date"))
    )
    numbered = with_row_numbers(
        first_seen, ["entity"], ["first_date", "entity_id"], "idx"
    )
    return numbered.select("entity", "entity_id", (col("idx") - 1).alias("idx"))


def filter_by_entity(df: DataFrame, entity: str) -> DataFrame:
    """Filter to ``customer`` or ``article`` rows and rename ``entity_id`` to ``customer_id`` or ``article_id``."""
    return (
        df.filter(col("entity") == entity)
        .drop("entity")
        .withColumnRenamed("entity_id", f"{entity}_id")
    )


def get_entity_index(index: DataFrame, entity: str) -> DataFrame:
    """Return the (customer_id, customer_idx) or (article_id, article_idx) mapping from an id index."""
    return filter_by_entity(index, entity).withColumnRenamed("idx", f"{entity}_idx")


def interaction_confidence(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Build the sparse implicit-feedback matrix, with ``log1p(n_purchases)`` as the confidence."""
    return (
        pairs.join(get_entity_index(index, "article"), "article_id")
        .join(get_entity_index(index, "customer"), "customer_id")
        .select(*CUSTOMER_ARTICLE_KEYS, "customer_idx", "article_idx", "n_purchases")
        .withColumn("confidence", log1p("n_purchases"))
    )


def user_history(purchases: DataFrame, as_of: Column, decay_days: float) -> DataFrame:
    """Return each purchase with its position in the customer's history, oldest first, and its recency weight."""
    # A unique tiebreaker lets a large group of duplicate rows be split across tasks.
    with_row_ids = purchases.withColumn("copy", monotonically_increasing_id())
    return with_row_numbers(
        with_row_ids, ["customer_id"], ["t_dat", "article_id", "copy"], "pos"
    ).select(
        "customer_id",
        col("pos").cast("int"),
        "article_id",
        "t_dat",
        time_decay(as_of, decay_days).alias("weight"),
    )


def compute_split_statistics(
    purchases: DataFrame,
    articles: DataFrame,
    profiles: DataFrame,
    periods: SplitPeriods,
) -> DataFrame:
    """Compute size, density and unknown-id row counts for each split, including ``none`` for incomplete purchases."""
    pair_counts = purchases.groupBy(split_label(periods), *CUSTOMER_ARTICLE_KEYS).agg(
        count("*").alias("n")
    )
    unpivoted_ids = stack(
        lit(2), lit(True), "customer_id", lit(False), "article_id"
    ).alias("is_customer", "id")
    is_pair = col("customer_id").isNotNull() & col("article_id").isNotNull()
    known_ids = profiles.select(
        lit(True).alias("is_customer"), col("customer_id").alias("id")
    ).union(articles.select(lit(False), "article_id"))
    id_counts = (
        pair_counts.select("split", "n", is_pair.alias("is_pair"), unpivoted_ids)
        .groupBy("split", "is_customer", "id")
        .agg(F.sum("n").alias("n"), count_if("is_pair").alias("pairs"))
        .join(known_ids.withColumn("known", lit(True)), ["is_customer", "id"], "left")
    )
    is_customer = col("is_customer")
    has_id = col("id").isNotNull()
    is_unknown = has_id & col("known").isNull()

    def sum_if(condition: Column, column: str) -> Column:
        return null_to_zero(F.sum(when(condition, col(column))))

    all_splits = purchases.sparkSession.range(1).select(
        explode(lit([*SPLITS, INCOMPLETE_SPLIT])).alias("split")
    )
    stats = (
        id_counts.unionByName(all_splits, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            sum_if(is_customer, "n").alias("n_rows"),
            count_if(is_customer & has_id).alias("n_customers"),
            count_if(~is_customer & has_id).alias("n_articles"),
            sum_if(is_customer, "pairs").alias("n_pairs"),
            sum_if(~is_customer & is_unknown, "n").alias("uncatalogued_rows"),
            sum_if(is_customer & is_unknown, "n").alias("unprofiled_rows"),
        )
    )
    return stats.select(
        "split",
        "n_rows",
        "n_customers",
        "n_articles",
        "n_pairs",
        try_divide(
            "n_pairs", col("n_customers").cast("double") * col("n_articles")
        ).alias("density"),
        "uncatalogued_rows",
        "unprofiled_rows",
        articles.agg(count("*")).scalar().alias("catalog_rows"),
        profiles.agg(count("*")).scalar().alias("profile_rows"),
    )
