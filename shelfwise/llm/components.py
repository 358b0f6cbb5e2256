"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019), within partitions and then across them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from shelfwise.llm.staging import stage
from shelfwise.operators.lookup import salted_join_with_counts

LINKS_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the smallest id in its component, for every node except that root.

    ``input_edges`` has two id columns. Each bounded-size partition first reduces its edges to star graphs, which are
    then merged by iterative joins. Every iteration halves the depth of all trees, and high-degree nodes are salted.
    """
    input_edges = stage(_orient_edges(input_edges))
    num_partitions = max(1, math.ceil(input_edges.count() / LINKS_PER_TASK))
    star_edges = input_edges.repartition(num_partitions).mapInArrow(
        _find_local_components, "child long, parent long"
    )
    if num_partitions == 1:
        return stage(star_edges).toDF("doc_id", "component_id")
    edges = stage(star_edges.distinct())
    while True:
        node_stats = stage(_aggregate_node_stats(edges))
        # Converged once every tree is a star: no node has two parents, or both a parent and a child.
        if node_stats.filter((col("parents") > 0) & (col("count") > 1)).isEmpty():
            return edges.toDF("doc_id", "component_id")
        for join_key, other_endpoint in (("child", "parent"), ("parent", "child")):
            min_parents = node_stats.select(
                col("id").alias(join_key),
                col("lowest").alias(f"below_{join_key}"),
                "count",
            )
            edges = salted_join_with_counts(
                edges,
                min_parents.drop("count"),
                [join_key],
                other_endpoint,
                min_parents,
            )
        # An edge to the minimum parent skips one level. Any other edge links its endpoints' minimum parents instead.
        source = when(col("parent") == col("below_child"), col("child")).otherwise(
            col("below_child")
        )
        edges = stage(_orient_edges(edges.select(source, "below_parent")).distinct())


def with_component(
    rows: DataFrame, components: DataFrame, name: str = "component_id"
) -> DataFrame:
    """Add each row's component id as column ``name``, defaulting to its ``doc_id`` if absent from ``components``."""
    joined = rows.join(components.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, coalesce(name, "doc_id"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the smallest id it can reach within the partition."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    ids, endpoints = np.unique_inverse(endpoints)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = ids[roots] < ids
    yield pa.record_batch({"child": ids[has_parent], "parent": ids[roots][has_parent]})


def _aggregate_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's degree, its parent count and the minimum id among itself and its parents."""
    endpoints = edges.select(explode(array("child", "parent")).alias("id"), "parent")
    parent_count = count_if(col("parent") < col("id")).alias("parents")
    return endpoints.groupBy("id").agg(
        count("*").alias("count"), parent_count, F.min("parent").alias("lowest")
    )
