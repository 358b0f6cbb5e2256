"""Tests for selecting the largest-norm vectors, which dense search scores first."""

from shelfwise.operators import vector_search
from shelfwise.sources.workspace import materialize


def test_targets_are_prefiltered_by_norm_before_global_limit(spark, monkeypatch):
    for name, value in {"MAX_BROADCAST_BYTES": 0, "SCOUT_TARGETS": 100}.items():
        monkeypatch.setattr(vector_search, name, value)
    targets_df = materialize(
        spark.range(2000).selectExpr(
            "string(id) AS target_id", "array(double(id)) AS vector"
        )
    )
    queries_df = materialize(
        spark.range(1).selectExpr("'q' AS query_id", "array(2D) AS vector")
    )
    input_counts = []
    original_limit = type(targets_df).limit
    monkeypatch.setattr(
        type(targets_df),
        "limit",
        lambda df, n: input_counts.append(df.count()) or original_limit(df, n),
    )
    assert vector_search.exact_top_k(queries_df, targets_df, 1).collect() == [
        ("q", 1, "1999", 3998.0)
    ]
    assert 100 <= max(input_counts) <= 210
