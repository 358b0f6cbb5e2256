"""Helpers for stateful streaming queries, which run without adaptive query execution and must handle skew manually."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators.tiles import hash_block
from shelfwise.sources.bucketed import BucketedTable
from shelfwise.sources.outputs import KeyedTable, OutputFolder
from shelfwise.sources.workspace import new_scratch_path
from shelfwise.streaming.backfill import each_batch

# Kept small because the table is rebroadcast through the driver in every micro-batch.
MAX_BROADCAST_BYTES = 4 << 20
# Larger tables are replicated once per salt. The salt count is the number of copies that fit this size, clamped below.
SALTED_BUCKET_BYTES = 128 << 20
MIN_SALTS, MAX_SALTS = 8, 32


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch and add a ``copies`` count, since no salt or key can spread identical rows."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns(
                [*batch.schema.names, "copies"]
            ).to_batches()

    return df.mapInArrow(
        count_duplicates, f"{df.schema.toNullable().toDDL()}, copies long"
    )


def join_static_table(
    stream_df: DataFrame, static_df: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join a stream to a static table, broadcasting it if small enough and otherwise salting by ``salt_by``.

    The salted table is written once as a bucketed table, so each micro-batch shuffles only its own rows.
    """
    size_bytes = (
        static_df.agg(
            F.sum(octet_length(concat_ws("", *static_df.columns)) + 32)
        ).first()[0]
        or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return stream_df.join(broadcast(static_df), join_key, "left")
    num_salts = min(max(SALTED_BUCKET_BYTES // size_bytes, MIN_SALTS), MAX_SALTS)

    def add_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        salted_key = concat(col("address").cast("string"), lit(":"), join_key)
        return df.withColumn("address", salt).withColumn("address", salted_key)

    spark = static_df.sparkSession
    replicated_df = add_salted_key(
        static_df, explode(sequence(lit(0), lit(num_salts - 1)))
    ).drop(join_key)
    bucketed_df = BucketedTable(spark, new_scratch_path(spark), "address").publish(
        replicated_df
    )
    joined_df = add_salted_key(stream_df, hash_block(salt_by, num_salts)).join(
        bucketed_df.hint("merge"), "address", "left"
    )
    return joined_df.select(join_key, *joined_df.drop(join_key, "address").columns)


def upsert_changes(
    aggregated_df: DataFrame,
    table: KeyedTable,
    folder: OutputFolder,
    checkpoint_name: str = "checkpoint",
) -> DataStreamWriter:
    """Return a stream writer that upserts the rows of a streaming aggregation updated by each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # A replayed batch must still be computed, or the state store would not advance.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    return each_batch(aggregated_df, folder, upsert_batch, checkpoint_name).outputMode(
        "update"
    )
