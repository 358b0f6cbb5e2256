"""Streaming cache hit/miss decisions for requests, corrected when late requests or purchases arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators import requests
from shelfwise.operators.lookup import salted_join
from shelfwise.operators.ordering import get_value_range
from shelfwise.operators.reuse import CACHE_KEY, MICROS, micros, serving_requests
from shelfwise.session import enable_skew_join_optimization
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.feeds import TableFeed
from shelfwise.sources.outputs import KeyedTable, OutputFolder
from shelfwise.sources.workspace import materialize
from shelfwise.streaming.backfill import backfill, each_batch

REQUEST_COLUMNS = ["request_id", *CACHE_KEY, "requested_at"]
REQUEST_LOG_COLUMNS = [
    "request_id",
    "requested_at",
    "endpoint",
    "customer_id",
    "customer_ids",
    "article_id",
    "list_size",
]
ARRIVAL_COLUMNS = ["customer_id", "received_at"]


def decision_table(folder: OutputFolder) -> KeyedTable:
    """Return the cache decision table: one row per valid request, with ``cache_hit`` and ``computed_by``."""
    return folder.keyed_table("decisions", REQUEST_COLUMNS)


def decide_reuse(
    logged: DataFrame,
    purchases: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Classify requests as cache hits or misses from the ``logged`` and ``purchases`` streams, under one checkpoint.

    Either stream may lag the other arbitrarily. Each micro-batch evaluates its own requests, the stored hits that its
    purchases may invalidate, and all later requests with the same cache key. Among earlier stored requests, only
    misses within the preceding TTL can affect the result. Only new and changed decisions are written.
    """
    decisions = decision_table(folder)
    arrivals = folder.table("arrivals")
    ttl_seconds = settings.lists.ttl_seconds
    ttl = make_dt_interval(secs=lit(ttl_seconds))
    requested_at = col("requested_at")

    def ttl_bucket(timestamp_col: str) -> Column:
        return floor(micros(timestamp_col) / (ttl_seconds * MICROS))

    def find_hits_to_recheck(purchases_df: DataFrame) -> DataFrame:
        """Return possibly stale hits. The first decision a purchase invalidates is a hit less than one TTL after it."""
        min_received_at, max_received_at = get_value_range(purchases_df, "received_at")
        hits_df = decisions.current(
            lambda df: df.filter(
                requested_at.between(min_received_at, max_received_at + ttl)
            )
        ).filter("cache_hit")
        affected_bucket = explode(
            sequence(ttl_bucket("received_at"), ttl_bucket("received_at") + 1)
        )
        buckets_df = purchases_df.select(
            "customer_id", affected_bucket.alias("period")
        ).distinct()
        return (
            hits_df.withColumn("period", ttl_bucket("requested_at"))
            .join(buckets_df, buckets_df.columns)
            .select(*REQUEST_COLUMNS)
        )

    def find_affected_requests(requests_df: DataFrame) -> DataFrame:
        start_times_df = requests_df.groupBy(*CACHE_KEY).agg(
            F.min("requested_at").alias("since")
        )
        min_requested_at, _ = get_value_range(requests_df, "requested_at")
        recent_df = decisions.current(
            lambda df: df.filter(requested_at > min_requested_at - ttl)
        )
        recent_df = salted_join(
            recent_df, start_times_df, CACHE_KEY, "request_id", counted=requests_df
        )
        is_unexpired_miss = ~col("cache_hit") & (requested_at > col("since") - ttl)
        return recent_df.filter(
            (requested_at >= col("since")) | is_unexpired_miss
        ).select(*REQUEST_COLUMNS, "computed_by")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if decisions.has_version(batch_id):
            return
        # Sort by time so later batches can use file statistics to skip data outside their requests' time range.
        arrival_times_df = (
            batch_df.select(*ARRIVAL_COLUMNS)
            .dropna()
            .distinct()
            .sortWithinPartitions("received_at")
        )
        purchases_df = arrivals.write_once(batch_id, lambda: arrival_times_df)
        validated_df = requests.validated(
            batch_df, ["recommend"], ["customer_id", "requested_at"]
        )
        requests_df = validated_df.filter(requests.is_valid()).select(*REQUEST_COLUMNS)
        if decisions.exists():
            requests_df = materialize(
                requests_df.unionByName(find_hits_to_recheck(purchases_df))
            )
            pending_df = find_affected_requests(requests_df).unionByName(
                requests_df, allowMissingColumns=True
            )
        else:
            pending_df = requests_df.withColumn("computed_by", lit(None).cast("long"))
        pending_df = materialize(
            pending_df.groupBy(*REQUEST_COLUMNS).agg(
                F.max("computed_by").alias("previously")
            )
        )
        resolved_df = serving_requests(pending_df, arrivals.appended(), ttl_seconds)
        changed_df = resolved_df.filter(
            ~col("computed_by").eqNullSafe(col("previously"))
        )
        is_hit = col("computed_by") != col("request_id")
        decisions.upsert(
            changed_df.select(
                *REQUEST_COLUMNS, is_hit.alias("cache_hit"), "computed_by"
            ),
            batch_id,
        )

    events_df = logged.select(*REQUEST_LOG_COLUMNS).unionByName(
        purchases.select(*ARRIVAL_COLUMNS), allowMissingColumns=True
    )
    return each_batch(events_df, folder, process_batch)


def stream_request_reuse(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Determine whether each incoming request can be served from an earlier request's cached recommendations."""
    enable_skew_join_optimization(spark)
    folder = backfill(
        OutputFolder(spark, "stream_request_reuse", output),
        partial(decide_reuse, settings=settings),
        TableFeed(spark, data_dir, "api_requests", "request_id", REQUEST_LOG_COLUMNS),
        TableFeed(spark, data_dir, "purchases", "received_at", ARRIVAL_COLUMNS),
    )
    decisions_df = decision_table(folder).current().drop("requested_at")
    hits, misses = decisions_df.agg(
        count_if("cache_hit"), count_if(~col("cache_hit"))
    ).first()
    folder.report(hits=hits, misses=misses, hit_rate=hits / max(hits + misses, 1))
    return decisions_df
