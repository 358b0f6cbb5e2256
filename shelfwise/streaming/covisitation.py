"""Co-purchase counts, maintained incrementally in Spark's state store. A basket may span several micro-batches.

Spark cannot chain two aggregations in update mode, so this uses two queries, which may run concurrently. The first
maintains basket state and writes each batch's new pairs to a staging directory. The second streams that directory
into the pair counts. Both read and write state only for the keys in the current batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    concat,
    count,
    current_timestamp,
    posexplode,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators import baskets
from shelfwise.operators.baskets import BASKET_KEYS, PAIR_KEYS
from shelfwise.operators.interactions import complete
from shelfwise.sources.feeds import TableFeed
from shelfwise.sources.files import FileStore
from shelfwise.sources.outputs import KeyedTable, OutputFolder
from shelfwise.sources.workspace import materialize
from shelfwise.streaming.backfill import backfill, catch_up, each_batch
from shelfwise.streaming.stateful import upsert_changes

NEW_PAIRS_DIR = "new_pairs"


def pair_table(folder: OutputFolder) -> KeyedTable:
    """Return the pair count table, with columns (article_a, article_b, baskets)."""
    return folder.keyed_table("pair_counts", PAIR_KEYS)


def track_baskets(purchases: DataFrame, folder: OutputFolder) -> DataStreamWriter:
    """Return a stream writer that merges each micro-batch into the basket state and writes pair count increments.

    A basket's state stores distinct (article, batch timestamp) entries rather than raw rows. Its size is roughly
    the square root of the basket's pair count; the pairs themselves are generated in blocks across many tasks.
    """
    timestamped_df = complete(purchases).withColumn("batch_time", current_timestamp())
    baskets_df = timestamped_df.groupBy(*BASKET_KEYS).agg(
        collect_set(struct("article_id", "batch_time")).alias("items")
    )
    previous_articles = F.filter(
        "items", lambda item: item["batch_time"] != col("this_batch")
    )["article_id"]
    updated_baskets_df = (
        baskets_df.withColumn("this_batch", current_timestamp())
        .withColumns(
            {
                "known": array_distinct(previous_articles),
                "new": array_except("items.article_id", previous_articles),
            }
        )
        .filter(size("new") > 0)
        .select(
            *BASKET_KEYS, size("new").alias("n_new"), posexplode(concat("new", "known"))
        )
        .select(
            *BASKET_KEYS,
            col("col").alias("article_id"),
            (col("pos") < col("n_new")).alias("is_new"),
        )
    )
    file_store = FileStore(folder.spark)
    staging_dir = f"{folder.path}/{NEW_PAIRS_DIR}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be computed, or the state store would not advance.
        batch_df = materialize(batch_df)
        target_path = f"{staging_dir}/batch-{batch_id:08d}"
        if not file_store.exists(target_path):
            pairs_df = baskets.generate_article_pairs(
                batch_df, BASKET_KEYS, needs="is_new"
            )
            temp_path = f"{staging_dir}/_{uuid.uuid4().hex}"
            baskets.group_by_pair(pairs_df).agg(
                count("*").alias("baskets")
            ).write.parquet(temp_path)
            file_store.commit(temp_path, target_path)

    return each_batch(updated_baskets_df, folder, process_batch).outputMode("update")


def count_pairs(folder: OutputFolder) -> DataStreamWriter:
    """Return a stream writer that sums the increments from :func:`track_baskets` and upserts the changed counts."""
    reader = folder.spark.readStream.schema(
        "article_a string, article_b string, baskets long"
    )
    increments_df = reader.parquet(f"{folder.path}/{NEW_PAIRS_DIR}/batch-*")
    counts_df = increments_df.groupBy(*PAIR_KEYS).agg(F.sum("baskets").alias("baskets"))
    return upsert_changes(counts_df, pair_table(folder), folder, "pair_checkpoint")


def stream_covisitation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the number of baskets containing each article pair as purchases arrive."""
    purchase_feed = TableFeed(spark, data_dir, "purchases", "received_at")
    folder = backfill(
        OutputFolder(spark, "stream_covisitation", output), track_baskets, purchase_feed
    )
    catch_up(spark, count_pairs(folder))
    return baskets.add_covisitation_scores(pair_table(folder).current())
