"""Trending article lists, maintained incrementally from time-decayed sales in Spark's state store.

Each decayed sum is stored with its reference day and can be decayed to any later day with one multiplication. State
therefore needs no updates as time passes, and no weight ever exceeds 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, struct, unix_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions.numeric import ranking_order, time_decay
from shelfwise.operators import popularity
from shelfwise.operators.interactions import complete, latest_date
from shelfwise.operators.ordering import top_k
from shelfwise.plans.data import RetailData
from shelfwise.settings import DEFAULTS, PopularitySettings, Settings
from shelfwise.sources.feeds import TableFeed
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import materialize
from shelfwise.streaming.backfill import backfill, each_batch
from shelfwise.streaming.stateful import deduplicate_with_counts, join_static_table

LIST_DEPTH = 100
# Track more articles than a list holds, so rounding error cannot evict one that is nearly tied at the list cutoff.
MAX_TRACKED_ARTICLES = 10 * LIST_DEPTH
GROUP_ARTICLE_KEYS = ["age_group", "article_id"]
SUMS_SCHEMA = "age_group string, article_id string, day int, sales double"
ARTICLE_STATE_SCHEMA = "age_groups array<string>, days array<int>, sales array<double>"


def decayed_sales(
    purchases: DataFrame, profiles: DataFrame, settings: PopularitySettings
) -> DataFrame:
    """Stream (age_group, article_id, sales, t_dat) updates with each sold article's decayed sales as of ``t_dat``.

    An article's state holds one sum per age group. Sales are pre-aggregated before the shuffle to limit skew, so the
    task for a best-selling article receives only a few rows per thousand purchases.
    """
    enriched_df = join_static_table(
        deduplicate_with_counts(complete(purchases)),
        profiles.dropna(),
        "customer_id",
        struct("article_id", "t_dat"),
    )
    sales_df = enriched_df.select(
        popularity.explode_buyer_groups(settings),
        "article_id",
        unix_date("t_dat"),
        "copies",
    )
    partial_sums_df = sales_df.toDF(*GROUP_ARTICLE_KEYS, "day", "sales").mapInPandas(
        partial(_compute_partial_sums, settings.decay_days), SUMS_SCHEMA
    )
    updates_df = partial_sums_df.groupBy("article_id").applyInPandasWithState(
        partial(_update_state, settings.decay_days),
        SUMS_SCHEMA,
        ARTICLE_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.select(
        *GROUP_ARTICLE_KEYS, "sales", date_from_unix_date("day").alias("t_dat")
    )


def _compute_partial_sums(
    decay_days: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        last_day = pdf.groupby(GROUP_ARTICLE_KEYS, sort=False)["day"].transform("max")
        decayed_pdf = pdf.assign(
            day=last_day,
            sales=pdf["sales"] * np.exp((pdf["day"] - last_day) / decay_days),
        )
        yield decayed_pdf.groupby(
            [*GROUP_ARTICLE_KEYS, "day"], sort=False, as_index=False
        )["sales"].sum()


def _update_state(
    decay_days: float,
    key: tuple[str],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    totals = (
        {age_group: (day, sales) for age_group, day, sales in zip(*state.get)}
        if state.exists
        else {}
    )
    for pdf in batches:
        for age_group, day, sales in zip(
            *[pdf[name].tolist() for name in ("age_group", "day", "sales")]
        ):
            (earlier_day, earlier_sales), (later_day, later_sales) = sorted(
                [totals.get(age_group, (day, 0.0)), (day, sales)]
            )
            totals[age_group] = later_day, later_sales + earlier_sales * math.exp(
                (earlier_day - later_day) / decay_days
            )
    days, sums = map(list, zip(*totals.values()))
    state.update((list(totals), days, sums))
    yield pd.DataFrame(
        {"age_group": list(totals), "article_id": key[0], "day": days, "sales": sums}
    )


def track_trending(
    purchases: DataFrame,
    profiles: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a stream writer that publishes the top 100 articles, overall and per age group, after each micro-batch.

    All sums decay at the same rate, so the only candidates are the previous top articles and those sold in the batch.
    """
    leaders_table = folder.table("leaders")
    lists_table = folder.table("lists")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_leader_dfs = [
            leaders_table.read([path])
            for path in list(leaders_table.versions(before=batch_id).values())[-1:]
        ]
        candidates_df = reduce(
            DataFrame.unionByName, previous_leader_dfs, materialize(batch_df)
        )
        as_of_date = latest_date(candidates_df)
        current_sales = col("sales") * time_decay(
            as_of_date, settings.popularity.decay_days
        )
        current_df = candidates_df.groupBy(*GROUP_ARTICLE_KEYS).agg(
            F.max(current_sales).alias("sales"), as_of_date.alias("t_dat")
        )
        leaders_df = top_k(
            current_df,
            ["age_group"],
            ranking_order("sales", "article_id"),
            MAX_TRACKED_ARTICLES,
        ).drop("rank")
        scores_df = popularity.normalize_sales(
            leaders_table.write_once(batch_id, lambda: leaders_df)
        )
        lists_table.write_once(
            batch_id, partial(popularity.top_lists, scores_df, LIST_DEPTH)
        )

    return each_batch(
        decayed_sales(purchases, profiles, settings.popularity), folder, process_batch
    ).outputMode("update")


def stream_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update the top 100 trending articles, overall and per age group, as purchases arrive."""
    build_writer = partial(
        track_trending, profiles=RetailData(spark, data_dir).profiles, settings=settings
    )
    purchase_feed = TableFeed(spark, data_dir, "purchases", "received_at")
    return (
        backfill(
            OutputFolder(spark, "stream_popularity", output),
            build_writer,
            purchase_feed,
        )
        .table("lists")
        .latest()
    )
