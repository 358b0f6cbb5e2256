"""Tests for the broadcast size threshold in dense vector search."""

import pytest

from shelfwise.operators import vector_search


@pytest.mark.parametrize(
    ("one", "path"), [("1F", "_search_broadcast"), ("1D", "_search_by_angle")]
)
def test_targets_are_broadcast_only_when_byte_size_is_within_threshold(
    spark, monkeypatch, one, path
):
    for name in ("_search_broadcast", "_search_by_angle"):
        monkeypatch.setattr(vector_search, name, lambda *_, name=name: name)
    targets_df = spark.range(50_000).selectExpr(
        "string(id) AS target_id", f"array_repeat({one}, 128) AS vector"
    )
    assert (
        vector_search.exact_top_k(
            targets_df.toDF("query_id", "vector"), targets_df, 1, cosine=True
        )
        == path
    )
