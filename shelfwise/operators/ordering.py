"""Ranking and order statistics that are robust to data skew."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from shelfwise.functions.numeric import null_to_zero
from shelfwise.session import wide_partitions
from shelfwise.sources.workspace import materialize

# Up to this k, Spark limits every group to k rows before the shuffle.
MAP_SIDE_LIMIT = 1000
MAX_COLLECTED_VALUES = 20_000


def position(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return the 1-based row number within each group. For small groups only; see :func:`with_row_numbers`."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_k(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``rank_col``. Groups may have any size."""
    if k <= MAP_SIDE_LIMIT:
        return df.withColumn(rank_col, position(keys, order_by)).filter(
            col(rank_col) <= k
        )
    return (
        with_row_numbers(df, keys, order_by, rank_col)
        .filter(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("int"))
    )


def with_row_numbers(
    df: DataFrame, keys: list[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting a whole group in a single task.

    Rows are range-partitioned and numbered within their partition. A group that spans several partitions
    is then offset by its row count in the preceding ones. Keys must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, F.sum("count").over(preceding_window).alias("_offset"))
        .dropna()
    )
    # Send each range to its own task. Hash partitioning could colocate several ranges of one large group.
    return (
        partitioned.repartitionById(wide_partitions(df.sparkSession), "_range")
        .withColumn(output_col, position(range_keys, order_by))
        .join(broadcast(offsets), range_keys, "left")
        .select(
            *df.columns, (col(output_col) + null_to_zero("_offset")).alias(output_col)
        )
    )


def collect_sorted_list(order_by: Column | str, value: Column | str) -> Column:
    """Aggregate a group into an array of ``value`` sorted by ``order_by``. For small groups only."""
    order_by, value = (
        col(column) if isinstance(column, str) else column
        for column in (order_by, value)
    )
    return sort_array(
        collect_list(struct(order_by.alias("place"), value.alias("entry")))
    )["entry"]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as model parameters, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def get_value_range(df: DataFrame, column: str) -> list[Column]:
    """Return a column's minimum and maximum as literals, which allow predicate pushdown on other tables."""
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    return [lit(bound).cast(df.schema[column].dataType) for bound in bounds]


def exact_median(df: DataFrame, value_col: str, key_col: str) -> float | None:
    """Return the interpolated median of the non-null values in a table with one row per ``key_col``.

    Low-cardinality columns use value counts on the driver; others use distributed row numbering.
    """
    non_null = df.filter(col(value_col).isNotNull()).select(value_col, key_col)
    counts = sorted(
        non_null.groupBy(value_col).count().limit(MAX_COLLECTED_VALUES + 1).collect()
    )
    if not counts:
        return None
    if len(counts) <= MAX_COLLECTED_VALUES:
        cumulative_counts = np.cumsum([row["count"] for row in counts])
        low, high = np.searchsorted(
            cumulative_counts, _median_positions(cumulative_counts[-1])
        )
        return (counts[low][value_col] + counts[high][value_col]) / 2
    numbered = with_row_numbers(non_null, [], [value_col, key_col], "place")
    return (
        numbered.filter(col("place").isin(_median_positions(numbered.count())))
        .agg(avg(value_col))
        .first()[0]
    )


def _median_positions(n: int) -> list[int]:
    return [(n + 1) // 2, n // 2 + 1]
