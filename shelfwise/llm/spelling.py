"""Group spelling variants in a corpus: a rare word is a variant of a much more frequent word at edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract_all,
    stack,
    struct,
    when,
)

from shelfwise.llm.expressions import ascii_lower
from shelfwise.llm.gram_index import GramSettings, find_near_pairs
from shelfwise.llm.staging import stage
from shelfwise.operators.lookup import salted_join


def extract_letter_runs(text: Column, min_length: int = 1) -> Column:
    """Extract maximal runs of ASCII letters and U+00C0 to U+00FF, lowercasing only ASCII. Null gives an empty array."""
    pattern = rf"[a-zÀ-ÿ]{{{min_length},}}"
    return coalesce(regexp_extract_all(ascii_lower(text), lit(pattern), 0), array())


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    grams: GramSettings = GramSettings(),
) -> DataFrame:
    """Find the canonical spelling of every word, given one row per occurrence with a ``word`` column.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most frequent
    neighbour, with ties broken by code point order, provided that neighbour is at least ``ratio`` times as frequent.
    Its ``root`` is the last word in the chain of forms.

    Returns one row per word with ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. If a word has no form,
    ``form`` and ``form_n`` are null and the root is the word itself. Null words and other columns are ignored, long
    words are compared without truncation, and empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            f"ratio must exceed 1 or forms could run in circles, but is {ratio}"
        )
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    vocabulary = stage(
        word_counts.filter((col("n") >= min_count) & (length("word") >= min_length))
    )

    symmetric_pairs = stack(
        lit(2), "word", "other", "other_n", "other", "word", "n"
    ).alias("word", "form", "form_n")
    most_frequent = F.min(struct((-col("form_n")).alias("order"), "form", "form_n"))
    neighbours = (
        find_near_pairs(vocabulary, grams).select(symmetric_pairs).groupBy("word")
    )
    # Force a sort-merge join: the vocabulary is many times smaller on disk than in memory, so its file size must not
    # trigger a broadcast.
    neighbours = neighbours.agg(
        count("*").alias("n_near"), most_frequent.alias("best")
    ).hint("merge")
    with_neighbours = vocabulary.join(neighbours, "word", "left")
    best_form = when(col("best.form_n") >= ratio * col("n"), col("best"))
    forms = with_neighbours.select(
        "word",
        "n",
        "n_near",
        best_form["form"].alias("form"),
        best_form["form_n"].alias("form_n"),
    )
    forms = stage(forms.fillna({"n_near": 0}))
    with_roots = forms.join(_resolve_roots(forms).hint("merge"), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) rows for the words that have a form, using pointer jumping.

    Each join doubles the distance covered, and chains are short.
    """
    pointers = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = stage(
            salted_join(
                pointers,
                pointers.toDF("root", "further"),
                ["root"],
                "word",
                "left",
                shuffled=True,
            )
        )
        pointers = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return pointers
