import pytest

from shelfwise.operators.scaling import FeatureScaler
from shelfwise.operators.segments import Z_SCORE_COLUMNS, Centroids
from shelfwise.settings import SegmentSettings
from shelfwise.sources.workspace import create_local_dataframe


@pytest.mark.parametrize("n_distinct", [0, 1, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, n_distinct):
    rows = [
        (f"c{point}-{copy}", 3.0**point, 0.0, 0.0, 0.0, 0.0)
        for point in range(n_distinct)
        for copy in range(20)
    ]
    customers_df = create_local_dataframe(
        spark,
        rows,
        ", ".join(
            ["customer_id string", *[f"{name} double" for name in Z_SCORE_COLUMNS]]
        ),
    )
    assignments = (
        Centroids.fit(customers_df, SegmentSettings()).assign(customers_df).collect()
    )
    assert len({row.segment_id for row in assignments}) == min(n_distinct, 5)


def test_scaler_round_trips_and_scales_constant_feature_to_zero(spark):
    df = create_local_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 6.0)], "constant double, varied double"
    )
    scaler = FeatureScaler.from_table(FeatureScaler.fit(df, df.columns).to_table(spark))
    constant, varied = zip(*df.select(*map(scaler.z_score, df.columns)).collect())
    assert constant == (0, 0, 0)
    assert sum(varied) == pytest.approx(0) and sum(
        z * z for z in varied
    ) == pytest.approx(3)
