"""Z-score standardization with statistics that can be saved and applied to new data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop

from shelfwise.operators.ordering import collect_bounded
from shelfwise.sources.workspace import create_local_dataframe

MAX_FEATURES = 1000


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes each feature using its (mean, population standard deviation)."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str]) -> FeatureScaler:
        """Compute the mean and standard deviation of the given columns in one pass."""
        agg_exprs = [
            array(avg(name), stddev_pop(name), F.min(name), F.max(name))
            for name in features
        ]
        # Detect constant features by min == max, since their computed mean can have floating-point error.
        return cls(
            {
                name: (
                    (mean, stddev)
                    if min_value != max_value
                    else (min_value or 0.0, 0.0)
                )
                for name, (mean, stddev, min_value, max_value) in zip(
                    features, df.agg(*agg_exprs).first()
                )
            }
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureScaler:
        """Load a scaler from rows (feature_name, mean, deviation)."""
        rows = collect_bounded(df, MAX_FEATURES, "scaled features")
        return cls({row.feature_name: (row.mean, row.deviation) for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame that :meth:`from_table` can load."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        return create_local_dataframe(
            spark, rows, "feature_name string, mean double, deviation double"
        )

    def z_score(self, feature: str) -> Column:
        """Return the feature's z-score, treating a standard deviation of 0 as 1."""
        mean, stddev = self.moments[feature]
        return (col(feature) - mean) / (stddev or 1.0)
