"""K-means over integer-quantized embeddings, so results never depend on partitioning or floating-point rounding.

Points are materialized once with their distances to a few fixed pivots. Each iteration scans that table, uses the
pivot distances to prune candidate centroids, and shuffles only each task's partial sums per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    count,
    floor,
    greatest,
    lit,
    posexplode,
    raise_error,
    sha2,
    transform,
    when,
)

from shelfwise.functions.arrays import (
    from_matrix,
    from_row_bytes,
    to_matrix,
    to_row_bytes,
)
from shelfwise.functions.vectors import is_valid_embedding
from shelfwise.llm.pivot_table import (
    NearestCentroids,
    CentroidPivotIndex,
    pivot_distances,
    select_farthest_pivots,
)
from shelfwise.llm.staging import fits_broadcast, stage
from shelfwise.sources.workspace import create_local_dataframe

MAX_BOUNDS_PER_CHUNK = 2_000_000

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for fitting ``clusters`` centroids in ``rounds`` iterations to ``width``-dimensional embeddings.

    Embeddings are quantized as ``floor(scale * x)``. The initial centroids are the points with the lowest SHA-256 of
    ``<seed>:<vec_id>``. The ``pivots`` are selected from the first ``pivot_candidates`` points in that order; they
    affect performance only, never the result.
    """

    clusters: int = 16
    rounds: int = 3
    width: int = 64
    scale: int = 64
    seed: int = 1
    pivots: int = 8
    pivot_candidates: int = 256

    def __post_init__(self):
        if min(self.clusters, self.width, self.pivots) < 1:
            raise ValueError("clusters, width and pivots must be positive")
        if not fits_broadcast(
            8 * (self.width + self.pivots) * max(self.clusters, self.pivot_candidates)
        ):
            raise ValueError(
                "that many centroids of that width are too large to send to every task"
            )

    @property
    def largest_component(self) -> int:
        """The maximum absolute component value for which squared distances fit in int64."""
        return math.isqrt((2**63 - 1) // self.width) // 2


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output: ``members`` (vec_id, cluster, distance, measured), ``clusters`` (cluster, centroid, size, inertia).

    Distances are squared, and ``measured`` is the number of centroids that remained after pivot pruning.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_embeddings(
    embeddings: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and ``embedding``.

    Each iteration assigns every point to its nearest centroid, breaking ties by lowest index, and updates each centroid
    to the floored mean of its points. Empty clusters keep their centroid. A final assignment follows the last update.

    Embeddings that are null, have the wrong dimension or contain a null or non-finite value are dropped. Duplicate rows
    are kept. Rows with a null id are chosen last as initial centroids. With fewer points than clusters there is one
    centroid per point, and empty input returns no rows. A component too large for exact int64 distances raises an error.
    """
    spark = embeddings.sparkSession
    points = _quantize_embeddings(embeddings, settings)
    sort_key = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    ).asc_nulls_last()
    sample = stage(
        points.orderBy(sort_key, "point").limit(
            max(settings.clusters, settings.pivot_candidates)
        )
    )
    sample = np.array(
        [row.point for row in sample.orderBy(sort_key, "point").collect()], np.int64
    )
    centroids = sample[: settings.clusters].reshape(-1, settings.width)
    pivots = (
        select_farthest_pivots(sample, settings.pivots)
        if len(sample)
        else np.zeros((1, settings.width), np.int64)
    )

    indexed_points = stage(
        points.mapInArrow(
            partial(_add_pivot_distances, pivots=pivots),
            "vec_id long, point binary, to_pivots binary",
        )
    )
    for _ in range(settings.rounds):
        centroids = _update_centroids(
            indexed_points,
            CentroidPivotIndex(centroids, pivot_distances(centroids, pivots)),
        )
    assign = partial(
        _emit_assignments,
        search=CentroidPivotIndex(centroids, pivot_distances(centroids, pivots)),
    )
    members = stage(
        indexed_points.mapInArrow(
            assign, "vec_id long, cluster int, distance long, measured int"
        )
    )

    cluster_stats = {
        row[0]: row[1:]
        for row in members.groupBy("cluster")
        .agg(count("*"), F.sum("distance"))
        .collect()
    }
    rows = [
        (cluster, centroid, *cluster_stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    clusters = create_local_dataframe(
        spark, rows, "cluster int, centroid array<long>, size long, inertia long"
    )
    return ClusteringResult(
        members, clusters, sum(inertia for _, inertia in cluster_stats.values())
    )


def _quantize_embeddings(embeddings: DataFrame, settings: ClusterSettings) -> DataFrame:
    quantized = transform(
        "embedding", lambda x: floor(settings.scale * x.cast("double"))
    )
    max_abs = (
        greatest(array_max("embedding"), -array_min("embedding")).cast("double")
        * settings.scale
    )
    overflow_error = raise_error(
        "an embedding is too large for exact distances; choose a smaller scale"
    )
    point = when(max_abs <= settings.largest_component, quantized).otherwise(
        overflow_error
    )
    valid_embeddings = embeddings.filter(
        is_valid_embedding("embedding", settings.width)
    )
    return valid_embeddings.select(col("vec_id").cast("long"), point.alias("point"))


def _add_pivot_distances(
    batches: Batches, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = to_matrix(batch["point"], np.int64)
        packed = to_row_bytes(points.astype(np.int32)), to_row_bytes(
            pivot_distances(points, pivots)
        )
        yield pa.record_batch(
            [batch["vec_id"], *packed], ["vec_id", "point", "to_pivots"]
        )


def _assign_to_centroids(
    batches: Batches, search: CentroidPivotIndex
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    """Yield ids, points and their nearest centroids, in chunks that cap the memory used by distance bounds."""
    for batch in batches:
        chunk_size = max(1, MAX_BOUNDS_PER_CHUNK // len(search.centroids))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = from_row_bytes(chunk["point"], np.int32).astype(np.int64)
            yield chunk["vec_id"], points, search.nearest(
                points, from_row_bytes(chunk["to_pivots"], np.float64)
            )


def _emit_assignments(
    batches: Batches, search: CentroidPivotIndex
) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest in _assign_to_centroids(batches, search):
        yield pa.record_batch({"vec_id": ids, **nearest._asdict()})


def _partial_cluster_sums(
    batches: Batches, search: CentroidPivotIndex
) -> Iterator[pa.RecordBatch]:
    """Yield one row per non-empty cluster in the partition: per-dimension sums followed by the point count."""
    sums = np.zeros((len(search.centroids), search.centroids.shape[1] + 1), np.int64)
    for _, points, nearest in _assign_to_centroids(batches, search):
        np.add.at(
            sums, nearest.cluster, np.pad(points, ((0, 0), (0, 1)), constant_values=1)
        )
    non_empty = np.flatnonzero(sums[:, -1])
    yield pa.record_batch({"cluster": non_empty, "sums": from_matrix(sums[non_empty])})


def _update_centroids(
    indexed_points: DataFrame, search: CentroidPivotIndex
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    partial_sums = indexed_points.mapInArrow(
        partial(_partial_cluster_sums, search=search), "cluster long, sums array<long>"
    )
    merged_sums = (
        partial_sums.select("cluster", posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    cluster, dimension, total = (column.to_numpy() for column in merged_sums.columns)
    totals = np.zeros((len(search.centroids), search.centroids.shape[1] + 1), np.int64)
    totals[cluster, dimension] = total
    sizes = totals[:, -1:]
    return np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), search.centroids)
