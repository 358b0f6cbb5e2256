import pytest
from pyspark.sql.functions import col, count_if

from shelfwise.llm import key_filter
from shelfwise.llm.key_filter import prefilter_by_join_key


@pytest.mark.parametrize(
    ("words", "most_strays"),
    [(key_filter.WORDS, 0.001), (1024, 0.01), (100, 0.25), (1, 1.0)],
)
def test_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr(key_filter, "WORDS", words)
    filtered_df = prefilter_by_join_key(
        spark.range(100_000), spark.range(0, 100_000, 50), col("id").cast("string")
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") % 50 == 0), count_if(col("id") % 50 != 0)
    ).first()
    assert true_positives == 2000 and false_positives <= most_strays * 98_000


def test_preserves_duplicates_and_drops_all_rows_for_empty_build_side(
    spark, uses_python
):
    df = spark.range(6).select((col("id") % 2).alias("id"))
    filtered_df = prefilter_by_join_key(df, df.filter("id = 1"), "id")
    assert filtered_df.collect() == [(1,)] * 3 and not uses_python(filtered_df)
    assert prefilter_by_join_key(df, spark.range(0), "id").isEmpty()
