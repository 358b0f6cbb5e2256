"""Cluster vectors by direction. Axes are fitted on a sample; they affect search pruning, never search results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor

from shelfwise.functions.angles import ConeAxes, ConeBounds
from shelfwise.functions.arrays import to_matrix, normalize_rows
from shelfwise.operators.ordering import collect_bounded
from shelfwise.operators.tiles import hash_block
from shelfwise.sources.workspace import materialize, create_local_dataframe

TARGETS_PER_AXIS = 2048
MAX_AXES = 1024
SAMPLE_PER_AXIS = 16
KMEANS_ITERATIONS = 5
# Splitting each cluster into angle bands stops a few outliers from loosening the bounds for all its vectors.
BANDS = 8


def fit_axes(targets: DataFrame, n_targets: int, cosine: bool) -> ConeAxes:
    """Fit spherical k-means on a bounded sample, with farthest-point initialization so that no cluster is missed."""
    n_axes = min(math.ceil(n_targets / TARGETS_PER_AXIS), MAX_AXES)
    sample_size = SAMPLE_PER_AXIS * n_axes
    sample = (
        targets.filter(hash_block("target_id", max(1, n_targets // sample_size)) == 0)
        .limit(2 * sample_size)
        .toArrow()
    )
    points = normalize_rows(to_matrix((sample or targets.limit(1).toArrow())["vector"]))
    seed_indices = []
    max_similarity = np.where(points.any(axis=1), -1.0, np.inf)
    for _ in range(n_axes):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_indices[-1]])
    centroids = points[np.unique(seed_indices)]
    for _ in range(KMEANS_ITERATIONS):
        np.add.at(centroids, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_rows(centroids)
    return ConeAxes(centroids[_nearest_neighbor_order(centroids)], cosine)


def _nearest_neighbor_order(centroids: np.ndarray) -> list[int]:
    """Return a greedy nearest-neighbour ordering of the centroids, so that neighbouring cells share blocks."""
    order, similarity = [0], centroids @ centroids.T
    while len(order) < len(centroids):
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return order


def with_nearest_axis(rows: DataFrame, axes: ConeAxes) -> DataFrame:
    """Add each ``vector``'s nearest ``axis``, its ``angle`` to that axis and its ``length``, then materialize."""

    def assign_axes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            norms, angles = axes.measure(batch["vector"])
            new_columns = {
                "axis": angles.argmin(axis=1).astype(np.int32),
                "angle": angles.min(axis=1),
                "length": norms,
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | new_columns
            )

    schema = (
        f"{rows.schema.toNullable().toDDL()}, axis int, angle double, length double"
    )
    return materialize(rows.mapInArrow(assign_axes, schema))


def divide_into_cones(
    targets: DataFrame, axes: ConeAxes
) -> tuple[ConeBounds, DataFrame]:
    """Assign rows (target_id, vector) to cells. Return the cell bounds and the rows with their ``cell_id``."""
    assigned = with_nearest_axis(targets, axes).withColumn(
        "band", floor(col("angle") * (BANDS / math.pi))
    )
    bound_aggs = [
        agg_fn(name) for name in ("angle", "length") for agg_fn in (F.min, F.max)
    ]
    cell_stats = assigned.groupBy("axis", "band").agg(count("*"), *bound_aggs)
    cells = sorted(collect_bounded(cell_stats, MAX_AXES * (BANDS + 1), "cells"))
    cell_id_rows = [
        (cell.axis, cell.band, cell_id) for cell_id, cell in enumerate(cells)
    ]
    cell_id_lookup = broadcast(
        create_local_dataframe(
            targets.sparkSession, cell_id_rows, "axis int, band long, cell_id int"
        )
    )
    columns = np.array(list(map(tuple, cells))).T
    bounds = ConeBounds(
        axes,
        columns[0].astype(np.intp),
        columns[2].astype(np.int64),
        columns[3:5],
        columns[5:7],
    )
    return bounds, assigned.join(cell_id_lookup, ["axis", "band"]).select(
        *targets.columns, "cell_id"
    )
