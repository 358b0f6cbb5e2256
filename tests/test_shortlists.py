"""Tests for the shortlist rows that are joined to the catalog for category lookup."""

import pytest

from shelfwise.operators import recommender
from shelfwise.operators.features import FeatureTables
from shelfwise.operators.short_ids import SurrogateKeys
from shelfwise.plans.tables import RULE_STAGES, DerivedTables
from shelfwise.sources.workspace import create_local_dataframe


@pytest.fixture(scope="module")
def looked_up(spark, awkward_dir):
    """Capture the category lookup input when one warm customer requests 40 articles and the rest request 2."""
    tables = DerivedTables(spark, awkward_dir, reused=RULE_STAGES)
    captured_dfs = []
    original_with_category = recommender.with_category
    counts_df = (
        tables.training.groupBy("customer_id")
        .count()
        .orderBy("count", "customer_id")
        .filter("count >= 3")
    )
    requests = [
        (row.customer_id, 2 if i else 40) for i, row in enumerate(counts_df.collect())
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            recommender,
            "with_category",
            lambda df, *args: captured_dfs.append(df)
            or original_with_category(df, *args),
        )
        tables.rule_recommender().recommend(
            create_local_dataframe(spark, requests, "customer_id string, n int")
        )
    return captured_dfs[0]


def test_shortlist_is_materialized_with_surrogate_customer_keys(looked_up):
    assert dict(looked_up.dtypes)["customer_id"] == "bigint"
    assert len({path.rpartition("/")[0] for path in looked_up.inputFiles()}) == 1


def test_large_request_does_not_increase_other_shortlist_sizes(looked_up):
    *other_sizes, max_size = sorted(
        row["count"] for row in looked_up.groupBy("customer_id").count().collect()
    )
    assert max_size > 4 and max(other_sizes) == 4


def test_surrogate_key_round_trip_preserves_all_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (3, "a "), (4, "")]
    df = create_local_dataframe(spark, rows, "value int, customer_id string")
    surrogate_keys = SurrogateKeys(df)
    assert (
        sorted(map(tuple, surrogate_keys.restore(surrogate_keys.shorten(df)).collect()))
        == rows
    )
