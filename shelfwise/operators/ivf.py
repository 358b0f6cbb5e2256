"""An inverted-file (IVF) index that clusters vectors into cells and probes only those nearest to each query."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exists,
    percentile,
    size,
)

from shelfwise.functions.arrays import from_matrix, to_matrix
from shelfwise.functions.vectors import EMBEDDING_WIDTH
from shelfwise.operators.ordering import collect_bounded
from shelfwise.operators.tiles import sample_queries
from shelfwise.operators.vector_search import exact_top_k, search_cells
from shelfwise.session import wide_partitions
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import materialize, create_local_dataframe

MAX_CELLS = 256
MAX_PROBES = 32
CLUSTERING_ITERATIONS = 10
VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index. ``centroids`` has one row per cell; ``members`` has rows (target_id, vector, cell_id)."""

    centroids: np.ndarray
    members: DataFrame

    @classmethod
    def fit(cls, targets: DataFrame, seed: int = 42) -> IvfIndex:
        """Cluster N rows (target_id, vector) into ``min(sqrt(N), 256)`` cells.

        Spherical k-means produces unit-length centroids, so the cell with the largest inner product
        matches the cluster assignment.
        """
        is_nonzero = exists("vector", lambda value: value != 0)
        n_vectors, n_nonzero, dim = targets.agg(
            count("*"), count_if(is_nonzero), F.max(size("vector"))
        ).first()
        n_cells = max(1, min(math.isqrt(n_vectors), MAX_CELLS))
        cluster_centers = np.zeros((1, dim or EMBEDDING_WIDTH))
        if n_cells > 1 and n_nonzero:
            training_df = (
                targets.filter(is_nonzero)
                .repartition(wide_partitions(targets.sparkSession), "target_id")
                .sortWithinPartitions("target_id")
                .select(array_to_vector("vector").alias("features"))
            )
            kmeans = KMeans(
                k=n_cells,
                seed=seed,
                distanceMeasure="cosine",
                maxIter=CLUSTERING_ITERATIONS,
            )
            # Persist the input: MLlib reads it after its query has ended, when the shuffle files may be cleaned up.
            try:
                cluster_centers = np.array(
                    kmeans.fit(training_df.persist()).clusterCenters()
                )
            finally:
                training_df.unpersist()
        # With too few distinct vectors, the remaining cells repeat the last centroid and stay empty.
        centroids = cluster_centers[
            np.minimum(np.arange(n_cells), len(cluster_centers) - 1)
        ]
        return cls(
            centroids,
            targets.withColumn("cell_id", _nearest_cells(cluster_centers, 1)[0]),
        )

    def save(self, output: OutputFolder) -> None:
        """Write the centroids and the vectors, partitioning the vectors by ``cell_id``."""
        output.table("cells").publish(
            self.members.repartitionByRange("cell_id", "target_id"),
            partition_by=["cell_id"],
        )
        output.table("centroids").publish(self.centroid_table())

    @classmethod
    def load(cls, output: OutputFolder) -> IvfIndex:
        """Load an index written by :meth:`save`."""
        rows = sorted(
            collect_bounded(output.table("centroids").latest(), MAX_CELLS, "centroids")
        )
        return cls(
            np.array([row.centroid for row in rows]), output.table("cells").latest()
        )

    def centroid_table(self) -> DataFrame:
        """Return the centroids as a DataFrame of at most 256 rows (cell_id, centroid)."""
        rows = list(enumerate(self.centroids.tolist()))
        return create_local_dataframe(
            self.members.sparkSession, rows, "cell_id int, centroid array<double>"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        probes: int | None = None,
    ) -> DataFrame:
        """Approximate :func:`exact_top_k` by searching each query's ``probes`` nearest cells.

        ``probes`` defaults to a quarter of the cells, capped at 32.
        """
        n_cells = len(self.centroids)
        probes = probes or max(1, min(n_cells // 4, MAX_PROBES))
        size_by_cell = dict(
            collect_bounded(self.members.groupBy("cell_id").count(), MAX_CELLS, "cells")
        )
        queries_with_cells = queries.withColumn(
            "cells", _nearest_cells(self.centroids, probes)
        )
        cell_sizes = [size_by_cell.get(cell, 0) for cell in range(n_cells)]
        return search_cells(
            queries_with_cells, self.members, cell_sizes, queries.count(), k, excluded
        )

    def probes_for_recall(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        excluded: DataFrame | None = None,
    ) -> int:
        """Estimate from a query sample the fewest probes that reach ``target_recall`` against the exact top ``k``."""
        # The sample has a fixed size, so it can be broadcast.
        sample = materialize(sample_queries(queries))
        if excluded is not None:
            excluded = excluded.join(
                broadcast(sample.select("query_id")), "query_id", "left_semi"
            )
        probe_order = sample.select(
            "query_id",
            _nearest_cells(self.centroids, len(self.centroids)).alias("cells"),
        )
        required_probes = (
            exact_top_k(sample, self.members.drop("cell_id"), k, excluded)
            .join(self.members.select("target_id", "cell_id"), "target_id")
            .join(broadcast(probe_order), "query_id")
            .agg(percentile(array_position("cells", col("cell_id")), target_recall))
        )
        return math.ceil(required_probes.first()[0] or 1)


def _nearest_cells(centroids: np.ndarray, n: int) -> Column:
    """Return the ``n`` cells with the largest inner product with ``vector``, breaking ties by lowest cell id."""

    @arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        return from_matrix(_nearest_cells_batched(vectors, centroids, n))

    return nearest("vector")


def _nearest_cells_batched(
    vectors: pa.Array, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Find the nearest cells in small batches, so that worker memory does not scale with the Arrow batch size."""
    cell_ids = np.empty((len(vectors), min(n, len(centroids))), np.int32)
    for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
        similarities = to_matrix(vectors.slice(start, VECTOR_BATCH_SIZE)) @ centroids.T
        cell_ids[start : start + VECTOR_BATCH_SIZE] = np.argsort(
            -similarities, axis=1, kind="stable"
        )[:, :n]
    return cell_ids
