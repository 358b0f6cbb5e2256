import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, lit

from shelfwise.llm import jobs
from shelfwise.llm.clustering import ClusterSettings, cluster_embeddings
from shelfwise.llm.pivot_table import CentroidPivotIndex, pivot_distances
from shelfwise.sources.workspace import create_local_dataframe
from tests.llm.corpus import rows_equal


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(rows, options):
    """Return (vec_id, cluster, distance) rows and the centroids, computing every distance with exact Python integers."""
    points = [
        (vec_id, [math.floor(options.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == options.width
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        points,
        key=lambda row: (row[0] is None, sha256(f"{options.seed}:{row[0]}"), row[1]),
    )
    centroids = [point for _, point in sorted_by_hash[: options.clusters]]
    for _ in range(options.rounds):
        assignments = [nearest(point, centroids)[0] for _, point in points]
        for cluster in set(assignments):
            cluster_points = [
                point
                for (_, point), assignment in zip(points, assignments)
                if assignment == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(cluster_points) for values in zip(*cluster_points)
            ]
    return [(vec_id, *nearest(point, centroids)) for vec_id, point in points], centroids


def table(spark, rows):
    extra_columns = {
        name: lit("extra") for name in ("point", "cluster", "distance", "to_pivots")
    }
    return (
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
        .withColumns(extra_columns)
        .repartition(3)
    )


def assert_matches_reference(spark, rows, options):
    result = cluster_embeddings(table(spark, rows), options)
    members, centroids = reference_k_means(rows, options)
    assert rows_equal(result.members.drop("measured").collect(), members)
    assert [row.centroid for row in result.clusters.collect()] == centroids
    assert result.inertia == sum(distance for *_, distance in members)
    return result


POINTS_STRATEGY = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=9
)


@settings(max_examples=300, deadline=None)
@given(
    POINTS_STRATEGY,
    POINTS_STRATEGY,
    POINTS_STRATEGY,
    st.sampled_from([1, 7, 300_000_001]),
)
def test_bounds_never_prune_nearest_or_tied_centroids(points, centroids, pivots, scale):
    points, centroids, pivots = (
        np.array(rows) * scale for rows in (points, centroids, pivots)
    )
    index = CentroidPivotIndex(centroids, pivot_distances(centroids, pivots))
    result = index.nearest(points, pivot_distances(points, pivots))
    assert list(zip(result.cluster, result.distance)) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_pivots_prune_most_centroids_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 64))[rng.integers(12, size=600)] + rng.normal(
        0, 0.03, (600, 64)
    )
    result = assert_matches_reference(
        spark, list(enumerate(vectors.tolist())), ClusterSettings(clusters=32)
    )
    assert result.members.agg(avg("measured")).first()[0] < 8


@pytest.mark.parametrize("clusters", [3, 50])
def test_handles_edge_case_rows_ties_and_empty_clusters(spark, clusters):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    valid_vectors = [[0.0, 0.0]] * 9 + [
        [-0.001, 0.001],
        [1.0, 0.0],
        [-1.0, 0.0],
        [0.5, 0.0],
        [1e6, -1e6],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (9, [0.0, 0.0]),
        (9, [3.0, 3.0]),
        (None, [2.0, 2.0]),
        (-(2**63), [0.1, 0.2]),
    ]
    assert_matches_reference(spark, rows, ClusterSettings(clusters=clusters, width=2))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    assert assert_matches_reference(spark, rows, ClusterSettings()).clusters.isEmpty()


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(PySparkException, match="too large"):
        cluster_embeddings(table(spark, [(1, [1e30, 0.0])]), ClusterSettings(width=2))


def test_sample_data_matches_reference(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir('sf0.01')}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    members, centroids = reference_k_means(rows, ClusterSettings())
    inertias = [
        sum(distance for _, assignment, distance in members if assignment == cluster)
        for cluster in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert rows_equal(
        jobs.embedding_clusters(spark, sample_dir("sf0.01")).collect(), expected
    )
