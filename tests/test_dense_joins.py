"""Tests that dense vector search never broadcasts tables that scale with customer count, even if their files are small."""

import pytest

from shelfwise.operators import embeddings, vector_search
from shelfwise.sources.workspace import materialize


@pytest.fixture(scope="module")
def vectors(spark):
    factors_expr = "array(float(id % 7 + 1), float(id % 5)) AS factors"
    entity_expr = "if(id < 30, 'customer', 'article') AS entity"
    return materialize(
        spark.range(90).selectExpr(entity_expr, "string(id) AS entity_id", factors_expr)
    )


@pytest.fixture(scope="module")
def pairs(spark):
    id_exprs = "string(id % 30) AS customer_id", "string(30 + id % 59) AS article_id"
    return materialize(
        spark.range(120).selectExpr(*id_exprs, "id % 3 + 1 AS n_purchases")
    )


def test_tiled_search_does_not_broadcast_customers_or_purchases(
    vectors, pairs, monkeypatch, capsys
):
    expected = sorted(embeddings.best_articles(vectors, pairs, 3).collect())
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", 0)
    result_df = embeddings.best_articles(vectors, pairs, 3)
    assert sorted(result_df.collect()) == expected
    result_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_repurchase_stats_use_one_shuffle_and_no_broadcast(spark, pairs, capsys):
    recommendations_df = spark.range(4).selectExpr(
        "'0' AS customer_id",
        "int(id + 1) AS rank",
        "string(array(40, 31, 41, 30)[id]) AS article_id",
        "1D AS score",
    )
    result_df = embeddings.with_repurchase_stats(recommendations_df, pairs)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Broadcast" not in plan
    assert [row[4:] for row in sorted(result_df.collect())] == [
        (0, None),
        (1, 1),
        (0, None),
        (1, 2),
    ]


def test_exclusions_are_passed_to_tiles_without_null_arrays(
    vectors, pairs, monkeypatch
):
    captured_dfs = []
    original_apply = vector_search.apply_to_blocks
    monkeypatch.setattr(
        vector_search,
        "apply_to_blocks",
        lambda df, *args: captured_dfs.append(df) or original_apply(df, *args),
    )
    actual = {
        (row.customer_id, row.article_id)
        for row in embeddings.best_articles(vectors, pairs, 60).collect()
    }
    assert len(actual) == 30 * 60 - 120 and not actual & {
        pair[:2] for pair in pairs.collect()
    }
    assert captured_dfs[0].filter("vector IS NULL OR cells IS NULL").isEmpty()
