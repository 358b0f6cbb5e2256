"""Tests for the intermediate tables materialized by angular search."""

import numpy as np

from shelfwise.operators import cones, vector_search
from shelfwise.sources.workspace import materialize, create_local_dataframe
from tests.support import assert_same_rows, brute_force_top_k


def test_angular_search_does_not_materialize_vector_copies_per_block(
    spark, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(vector_search, "materialize", spy_materialize)
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vector_search, "BLOCK_TARGETS", 50)
    monkeypatch.setattr(cones, "TARGETS_PER_AXIS", 20)
    vectors = np.random.default_rng(0).normal(size=(230, 16))
    rows = [
        (f"v{i}", (vector / np.linalg.norm(vector)).tolist())
        for i, vector in enumerate(vectors)
    ]
    queries_df = create_local_dataframe(
        spark, rows[:30], "query_id string, vector array<double>"
    )
    targets_df = create_local_dataframe(
        spark, rows[30:], "target_id string, vector array<double>"
    )
    actual = vector_search.exact_top_k(queries_df, targets_df, 5).collect()
    scores = {
        (query, target): np.dot(a, b)
        for query, a in rows[:30]
        for target, b in rows[30:]
    }
    assert_same_rows(list(map(tuple, actual)), brute_force_top_k(scores, 5))
    assert materialized_dfs and all(
        df.count() <= 30 for df in materialized_dfs if "vector" in df.columns
    )
