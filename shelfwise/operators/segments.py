"""Behavioural customer segmentation with k-means."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    format_string,
    inline,
    lit,
    stddev,
    struct,
)

from shelfwise.functions.numeric import nine_digit_key, ratio
from shelfwise.operators.features import BEHAVIOUR_FEATURES
from shelfwise.operators.ordering import collect_bounded
from shelfwise.operators.scaling import FeatureScaler
from shelfwise.session import run_concurrently
from shelfwise.settings import SegmentSettings
from shelfwise.sources.inputs import SCHEMAS
from shelfwise.sources.workspace import create_local_dataframe

Z_SCORE_COLUMNS = [f"z_{name}" for name in BEHAVIOUR_FEATURES]
NO_SEGMENT = -1
MAX_SEGMENTS = 1000
CUSTOMERS_PER_TASK = 200_000


def standardize(behaviour: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Add the z-score of each behavioural feature."""
    return behaviour.withColumns(
        {
            z_col: scaler.z_score(name)
            for z_col, name in zip(Z_SCORE_COLUMNS, BEHAVIOUR_FEATURES)
        }
    )


@dataclass(frozen=True)
class Centroids:
    """Each segment's centroid in standardized feature space."""

    points: dict[int, list[float]]

    @classmethod
    def from_table(cls, df: DataFrame) -> Centroids:
        """Load centroids from rows of ``segment_id`` and the five z-scores."""
        rows = collect_bounded(
            df.select("segment_id", *Z_SCORE_COLUMNS), MAX_SEGMENTS, "segment centres"
        )
        return cls({segment_id: centroid for segment_id, *centroid in sorted(rows)})

    @classmethod
    def fit(cls, standardized: DataFrame, settings: SegmentSettings) -> Centroids:
        """Run k-means concurrently with several seeds on the same cached points, and keep the lowest-cost result."""
        distinct_points = (
            standardized.select(*Z_SCORE_COLUMNS)
            .distinct()
            .limit(settings.segments + 1)
            .collect()
        )
        if len(distinct_points) <= settings.segments:
            return cls(dict(enumerate(sorted(map(list, distinct_points)))))
        points = (
            standardized.repartition(
                max(2, math.ceil(standardized.count() / CUSTOMERS_PER_TASK)),
                "customer_id",
            )
            .sortWithinPartitions("customer_id")
            .select(array_to_vector(array(*Z_SCORE_COLUMNS)).alias("features"))
            .persist()
        )

        def fit_kmeans(seed: int) -> tuple[float, list]:
            # The default block solver fails if initialization finds fewer than k distinct centroids.
            model = KMeans(
                k=settings.segments, seed=seed, maxIter=300, tol=0.005, solver="row"
            ).fit(points)
            return model.summary.trainingCost, sorted(
                centroid.tolist() for centroid in model.clusterCenters()
            )

        try:
            runs = [
                partial(fit_kmeans, settings.seed + run_index)
                for run_index in range(settings.starts)
            ]
            _, centroids = min(run_concurrently(points.sparkSession, *runs))
        finally:
            points.unpersist()
        return cls(dict(enumerate(centroids)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame that :meth:`from_table` can load."""
        rows = [(segment_id, *centroid) for segment_id, centroid in self.points.items()]
        return create_local_dataframe(spark, rows, SCHEMAS["segment_centres"])

    def assign(self, standardized: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``segment_id``, ``centre`` and ``squared_distance``; ties go to the lowest id."""

        def build_distance_struct(segment_id: int, centroid: list[float]) -> Column:
            squared_distance = reduce(
                add,
                [
                    F.pow(col(z_col) - value, 2)
                    for z_col, value in zip(Z_SCORE_COLUMNS, centroid)
                ],
            )
            return struct(
                nine_digit_key(squared_distance),
                lit(segment_id),
                lit(centroid),
                squared_distance,
            ).cast(schema)

        schema = "struct<key: double, segment_id: bigint, centre: array<double>, squared_distance: double>"
        distance_structs = [
            build_distance_struct(*segment) for segment in self.points.items()
        ] or [lit(None).cast(schema)]
        nearest = standardized.withColumn(
            "nearest", array_min(array(*distance_structs))
        )
        return nearest.select(*standardized.columns, "nearest.*").drop("key")


def with_segment(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Left join segment ``assignments`` to customers; unmatched customers get ``segment_id`` -1."""
    return customers.join(assignments, "customer_id", "left").fillna(
        {"segment_id": NO_SEGMENT}
    )


def compute_segment_profiles(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute each segment's size and share, and the mean and sample standard deviation of each behavioural feature."""
    all_segments = centroids.to_table(assignments.sparkSession).select("segment_id")
    feature_stats = [
        struct(
            lit(name).alias("feature_name"),
            avg(name).alias("mean_value"),
            stddev(name).alias("sd_value"),
        )
        for name in BEHAVIOUR_FEATURES
    ]
    return (
        assignments.select("segment_id", "customer_id", *BEHAVIOUR_FEATURES)
        .unionByName(all_segments, allowMissingColumns=True)
        .groupBy("segment_id")
        .agg(
            count("customer_id").alias("users"), array(*feature_stats).alias("features")
        )
        .select("segment_id", "users", inline("features"))
        .select(
            "segment_id",
            "feature_name",
            format_string("Segment_%d", "segment_id").alias("segment_name"),
            "users",
            ratio("users", assignments.agg(count("*")).scalar()).alias("share"),
            "mean_value",
            "sd_value",
        )
    )
