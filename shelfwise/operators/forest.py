"""A tree ensemble that scores candidates, stored as a table with one row per node."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shelfwise.functions.arrays import to_matrix
from shelfwise.functions.leaf_masks import LeafMasks
from shelfwise.functions.numeric import ranking_order
from shelfwise.operators.features import RANKER_FEATURES, feature_vector
from shelfwise.operators.ordering import collect_bounded
from shelfwise.sources.inputs import SCHEMAS
from shelfwise.sources.workspace import create_local_dataframe

MAX_NODES = 1_000_000
PATH_BATCH_SIZE = 30_000


class Node(NamedTuple):
    """A tree node. Splits route a row left if its feature is <= the threshold; leaves add their value to the score."""

    node_id: int
    tree_id: int
    node_depth: int
    is_leaf: bool
    feature_name: str
    threshold: float
    left_id: int
    right_id: int
    node_value: float


@dataclass(frozen=True)
class Forest:
    """The ranking model and its input features. Its settings bound its size, so it is serialized with the tasks."""

    nodes: list[Node]
    features: tuple[str, ...] = tuple(RANKER_FEATURES)

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, features: Sequence[str] = RANKER_FEATURES
    ) -> Forest:
        """Load a forest from a table with the columns of :class:`Node`."""
        rows = collect_bounded(nodes_df.select(*Node._fields), MAX_NODES, "tree nodes")
        return cls(sorted(Node(*row) for row in rows), tuple(features))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame that :meth:`from_table` can load."""
        return create_local_dataframe(spark, self.nodes, SCHEMAS["ranker_nodes"])

    def split_features(self) -> list[list[str]]:
        """Return the sorted split features of each tree, ordered by tree id."""
        features_by_tree = {
            tree_id: set() for tree_id in sorted({node.tree_id for node in self.nodes})
        }
        for node in self.nodes:
            if not node.is_leaf:
                features_by_tree[node.tree_id].add(node.feature_name)
        return list(map(sorted, features_by_tree.values()))

    def score(self, features: Column | str | None = None) -> Column:
        """Score a feature array by summing its leaf values. The array defaults to the forest's feature columns.

        Splits on unknown features use the value 0. Trees are traversed only if too large for :class:`LeafMasks`.
        """
        node_index = {node.node_id: i for i, node in enumerate(self.nodes)}
        feature_index = {name: i for i, name in enumerate(self.features)}
        roots = np.flatnonzero([node.node_depth == 0 for node in self.nodes])
        columns = np.array(
            [
                feature_index.get(node.feature_name, len(feature_index))
                for node in self.nodes
            ],
            np.intp,
        )
        thresholds = np.array([node.threshold for node in self.nodes])
        values = np.array([node.node_value for node in self.nodes])
        # Each node's (right, left) children. Leaves point to themselves, so all paths take the same number of steps.
        child_ids = [
            (n.node_id, n.node_id) if n.is_leaf else (n.right_id, n.left_id)
            for n in self.nodes
        ]
        children = np.array(
            [node_index[child] for pair in child_ids for child in pair], np.intp
        )
        max_depth = self._longest_path(roots, children)
        masks = LeafMasks.of(roots, children.reshape(-1, 2), columns, thresholds)

        @arrow_udf("double")
        def forest_score(vectors: pa.Array) -> pa.Array:
            padded = np.pad(to_matrix(vectors), ((0, 0), (0, 1)))
            scores = []
            if masks:
                return pa.array(
                    masks.sums(padded, values, PATH_BATCH_SIZE // len(roots) + 1)
                )
            for batch in np.array_split(
                padded, len(padded) * len(roots) // PATH_BATCH_SIZE + 1
            ):
                offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
                current = np.tile(roots, (len(batch), 1))
                for _ in range(max_depth):
                    current = children.take(
                        2 * current
                        + (
                            batch.take(offsets + columns.take(current))
                            <= thresholds.take(current)
                        )
                    )
                scores.append(values.take(current).sum(axis=1))
            return pa.array(np.concatenate(scores))

        return forest_score(
            feature_vector(self.features) if features is None else features
        )

    def _longest_path(self, roots: np.ndarray, children: np.ndarray) -> int:
        is_split = np.array([not node.is_leaf for node in self.nodes], bool)
        frontier = roots
        for depth in range(len(self.nodes) + 1):
            frontier = frontier[is_split[frontier]]
            if not len(frontier):
                return depth
            frontier = np.unique(children.reshape(-1, 2)[frontier])
        raise ValueError("a path through the ranker never reaches a leaf")


def ranker_order() -> list[Column]:
    """Return the sort order: ``rank_score`` descending, with ties broken by ``fusion_rank``."""
    return ranking_order("rank_score", "fusion_rank")


def compute_feature_importance(
    nodes: DataFrame, features: Sequence[str] = RANKER_FEATURES
) -> DataFrame:
    """Return (feature_name, importance, rank) rows, where importance is the number of splits on the feature."""
    split_counts = [
        struct(
            (-count_if(~col("is_leaf") & (col("feature_name") == name))).alias(
                "negated"
            ),
            lit(name).alias("feature_name"),
        )
        for name in features
    ]
    sorted_counts = nodes.agg(sort_array(array(*split_counts)).alias("tallies")).select(
        posexplode("tallies")
    )
    return sorted_counts.select(
        "col.feature_name",
        (-col("col.negated")).alias("importance"),
        (col("pos") + 1).alias("rank"),
    )
