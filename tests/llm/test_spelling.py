"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import pickle
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, explode_outer, lit, sequence

from shelfwise.llm import gram_index
from shelfwise.llm.gram_index import GramSettings, fit_dictionary, find_near_pairs
from shelfwise.llm.spelling import group_spellings, extract_letter_runs
from shelfwise.llm.variable_grams import (
    GramDictionary,
    InvertedIndex,
    to_padded_code_points,
    substring_keys,
)
from shelfwise.sources.workspace import create_local_dataframe
from tests.llm.corpus import rows_equal


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_corrections(counts, ratio=5):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbor.items()
        if counts[candidate] >= ratio * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def occurrences(spark, counts):
    counts_df = create_local_dataframe(
        spark, list(counts.items()), "word string, n int"
    )
    return counts_df.select(
        "word", "n", explode(sequence(lit(1), "n")).alias("form"), lit(0).alias("id")
    )


def create_words_df(spark, words):
    return create_local_dataframe(
        spark,
        [(word_id, word, 1) for word_id, word in enumerate(words)],
        "id long, word string, n long",
    )


def test_corrections_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "aaaaaa": 3125,
        "aaaaab": 625,
        "aaaabb": 125,
        "aaabbb": 25,
        "aaabbbb": 5,
        "aaaaa": 9000,
        "aaaaac": 4,
    }
    counts |= {
        "colour": 5,
        "colouré": 25,
        "colours": 25,
        "minute": 5,
        "minuet": 99,
        "minutes": 24,
    }
    actual = {
        row.word: tuple(row)[1:]
        for row in group_spellings(occurrences(spark, counts)).collect()
    }
    assert actual.keys() == counts.keys() - {"aaaaa", "aaaaac"}
    assert actual["aaabbbb"] == ("aaabbb", "aaaaaa", 5, 1, 25)
    assert actual["colour"] == ("colours", "colours", 5, 2, 25)
    assert actual["minute"] == (None, "minute", 5, 1, None)


@pytest.mark.parametrize(
    ("grams", "tiny_limits"),
    [
        (GramSettings(), False),
        (GramSettings(1, 3, 2), True),
        (GramSettings(3, 9, 1, most_grams=5000), True),
    ],
)
def test_dense_random_words_with_frequent_prefix_match_reference(
    spark, monkeypatch, grams, tiny_limits
):
    if tiny_limits:
        limits = {
            "BLOCK_LETTERS": 300,
            "GROUP_LETTERS": 20_000,
            "STRIP_WORDS": 70,
            "STRIP_LETTERS": 600,
        }
        for name, value in limits.items():
            monkeypatch.setattr(gram_index, name, value)
    rng = random.Random(grams.longest)
    words = [
        "".join(rng.choices("abé😀", [5, 4, 1, 1], k=rng.randrange(11)))
        for _ in range(900)
    ]
    counts = {
        "stem" * (i % 3 == 0) + word: rng.choice([1, 2, 4, 9, 30])
        for i, word in enumerate(words)
    }
    result_df = group_spellings(
        occurrences(spark, counts), min_length=0, min_count=1, ratio=2, grams=grams
    )
    assert rows_equal(result_df.collect(), reference_spelling_corrections(counts, 2))


def test_pairs_are_emitted_once_and_broadcasts_do_not_require_package_on_executors(
    spark, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab", repeat=length)
    ]
    pairs = find_near_pairs(
        create_words_df(spark, words), GramSettings(frequent=4)
    ).collect()
    expected = [
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(sorted((row.word, row.other)) for row in pairs) == sorted(expected)
    assert broadcast_values and b"shelfwise" not in pickle.dumps(broadcast_values)


def test_frequent_substrings_get_longer_grams_and_dictionary_size_is_bounded(spark):
    words = [f"inter{a}{b}{c}{c}{b}{a}z" for a, b, c in product("bcdfghjk", repeat=3)]
    words_df = create_words_df(spark, words)
    num_letters = 14 * len(words)
    grams = fit_dictionary(words_df, num_letters, GramSettings(frequent=70)).decompose(
        to_padded_code_points(words[83:84]), 12
    )
    lengths = grams.ends[0, grams.lead :] - np.arange(14)
    assert lengths[0] == 7 and lengths[7] == 2
    assert (
        0
        < len(
            fit_dictionary(
                words_df, num_letters, GramSettings(frequent=1, most_grams=300)
            ).keys
        )
        <= 300
    )


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=14), st.randoms(use_true_random=False))
def test_edit_only_changes_grams_in_affected_range(word, rng):
    code_points = to_padded_code_points([word])
    substrings = np.unique(np.hstack(list(substring_keys(code_points, len(word), 5))))
    frequent_keys = substrings[[rng.random() < 0.7 for _ in substrings]]
    dictionary = GramDictionary(
        frequent_keys, np.ones(len(frequent_keys), np.int64), 1, 5
    )
    grams = dictionary.decompose(code_points, len(word))
    for position, (start, end) in enumerate(
        zip(*[bounds[0] for bounds in grams.affected()])
    ):
        for replacement in ("", "a", "z"):
            edited = to_padded_code_points(
                [word[:position] + replacement + word[position + 1 :]]
            )
            edited_grams = dictionary.decompose(edited, len(word))
            assert {*grams.keys[0, :start], *grams.keys[0, end:]} <= set(
                edited_grams.keys[0]
            )


def test_posting_list_merge_prunes_candidates():
    words = [
        "stem" + "".join(letters) for letters in product("abcd", "efgh", "ijkl", "nopq")
    ]
    grams = GramDictionary(np.array([]), np.array([]), 3, 3).decompose(
        to_padded_code_points(words), 8
    )
    query_indices, _ = InvertedIndex(grams.keys).merge(grams.keys, *grams.affected())
    assert len(query_indices) == len(words) * (1 + 4 * 3)


def test_letter_runs_preserve_accented_capitals_and_are_empty_for_null(spark):
    texts_df = create_local_dataframe(
        spark, [("ÉTÉ naïve3×x 漢Ab-c",), (None,), ("",)], "text string"
    )
    assert texts_df.select(extract_letter_runs(col("text"), 2)).collect() == [
        (["ÉtÉ", "naïve", "×x", "ab"],),
        ([],),
        ([],),
    ]


def test_edge_case_rows_match_reference(odd):
    words_df = odd.select(
        "*", explode_outer(extract_letter_runs(col("text"))).alias("word")
    )
    counts = Counter(word for (word,) in words_df.select("word").collect() if word)
    expected = reference_spelling_corrections(
        {word: n for word, n in counts.items() if n >= 3 and len(word) >= 2}
    )
    assert rows_equal(
        group_spellings(words_df, min_length=2, min_count=3).collect(), expected
    )


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(0).choices("acgt", k=40_000))
    counts = {
        word: 25,
        word[:-1] + "x": 5,
        word[1:]: 5,
        word[:-2] + "xx": 5,
        "x" * 40_000: 5,
    }
    assert rows_equal(
        group_spellings(occurrences(spark, counts)).collect(),
        reference_spelling_corrections(counts),
    )


def test_handles_empty_table_and_rejects_ratio_that_allows_cycles(spark):
    assert group_spellings(occurrences(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(occurrences(spark, {}), ratio=1)


def test_posting_lists_are_not_broadcast_for_small_vocabulary(
    spark, monkeypatch, capsys
):
    original_stage = gram_index.stage
    monkeypatch.setattr(
        gram_index, "stage", lambda df: df.explain() or original_stage(df)
    )
    assert (
        find_near_pairs(create_words_df(spark, ["colour", "color", "collar"])).count()
        == 1
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "BroadcastExchange" not in plans
