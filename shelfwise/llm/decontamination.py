"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shelfwise.llm.expressions import text_or_empty
from shelfwise.llm.positional_index import PositionalIndex, extract_terms
from shelfwise.llm.staging import stage
from shelfwise.operators.lookup import salted_join


def find_contamination(
    documents: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Flag the words in ``documents`` (doc_id, text) that match a sliding window over ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter. A match may
    contain up to ``slop`` inserted words, which are also flagged. ``documents`` may be a prebuilt index.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (merged ranges of flagged word
    positions, end exclusive) and sorted ``item_ids``. Null and empty texts have no words, and long texts are not
    truncated. Duplicate documents and those with a null id each get their own row. Benchmark rows with the same
    ``item_id`` count as one item; items with a null id flag words but are omitted from ``item_ids``. An empty benchmark
    produces no matches, and empty ``documents`` produce no rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    index = (
        documents
        if isinstance(documents, PositionalIndex)
        else PositionalIndex.build(documents)
    )
    windows = stage(_extract_benchmark_windows(benchmark, window))
    # Benchmark items often share instructions, so deduplicate the windows to search for each only once.
    phrases = stage(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = salted_join(windows, phrases, ["terms"], "item_id").select(
        "phrase_id", "item_id"
    )
    matches = stage(index.search(phrases, slop))

    matched_phrases = matches.select("phrase_id", "row").distinct()
    matched_items = salted_join(
        matched_phrases, phrase_items, ["phrase_id"], "row", counted=matches
    )
    matched_items = matched_items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        index.documents.join(_merge_spans(matches), "row", "left")
        .join(matched_items, "row", "left")
        .select(
            "doc_id",
            col("n_words").cast("long"),
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
        )
    )


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of each benchmark item as (item_id, terms)."""
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    return (
        benchmark.select("item_id", extract_terms(text_or_empty()).alias("terms"))
        .filter(size("terms") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("terms", col("start"), window).alias("terms"))
        .distinct()
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent matches into (row, n_hit, spans).

    Keeping only the maximum end per start first limits each document's window partition to one row per word.
    """
    window_spec = Window.partitionBy("row").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("row", "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
        )
        .withColumn("start", F.max("opens").over(window_spec))
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
