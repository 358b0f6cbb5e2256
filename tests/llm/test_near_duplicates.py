import random

import numpy as np
import pytest

from shelfwise.llm import components, crowded_buckets, jobs, near_duplicates, staging
from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfwise.llm.sketches import EMPTY_BIN, fast_similarity_sketches
from shelfwise.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import create_corpus_df, replace_words, generate_text, rows_equal


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    unions = rng.integers(2**63, size=(100, 5 * size), dtype=np.uint64)
    first, second = (
        fast_similarity_sketches(list(sets), 128) for sets in (unions, unions[:, size:])
    )
    estimates = (first == second).mean(axis=1)
    assert EMPTY_BIN not in first and estimates.mean() == pytest.approx(0.8, abs=0.012)
    assert estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / 128)


@pytest.mark.parametrize("links_per_task", [1000, 250])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, i) for i in range(500, 900)), (7, 7)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert rows_equal(
        result_df.collect(), [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_groups_include_threshold_and_transitive_matches(spark):
    words = generate_text(0, 104).split()
    base_text = generate_text(1, 200)
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    rows += [
        (20 - step, replace_words(base_text, range(5, 5 + 30 * step, 10)))
        for step in range(6)
    ]
    actual = find_near_duplicate_groups(create_corpus_df(spark, rows)).collect()
    assert rows_equal(actual, brute_force.reference_near_duplicate_groups(rows, 5))
    assert {row.doc_id for row in actual if row.kept} == {1, 3, 15}


def test_skewed_buckets_recover_edges_missed_by_leader_comparisons(spark, monkeypatch):
    """Mix variants of one text, mostly just below the similarity threshold, with documents that only share a passage."""
    monkeypatch.setattr(crowded_buckets, "BLOCK_CHARACTERS", 50_000)
    monkeypatch.setattr(crowded_buckets, "MATRIX_COLUMNS", 64)
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    original_pairs = near_duplicates._candidate_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_candidate_pairs",
        lambda members: original_pairs(members).filter("doc_id < 50"),
    )
    rng = random.Random(0)
    base_text = generate_text(0, 120)
    passage = generate_text(1, 90)
    variants = [
        replace_words(base_text, rng.sample(range(120), 4), f"v{i}x")
        for i in range(100)
    ]
    texts = variants + [f"{text} and so on" for text in variants[:40]]
    texts += [f"{passage} {generate_text(i, 40)}" for i in range(10, 70)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    recovered_edge_dfs = []

    def spy_remaining_links(*args):
        recovered_edge_dfs.append(crowded_buckets.remaining_links(*args))
        return recovered_edge_dfs[0]

    monkeypatch.setattr(near_duplicates, "remaining_links", spy_remaining_links)
    assert rows_equal(
        find_near_duplicate_groups(create_corpus_df(spark, rows)).collect(),
        brute_force.reference_near_duplicate_groups(rows, 5),
    )
    assert recovered_edge_dfs[0].count() >= 20


def test_large_group_needs_few_comparisons_per_member(spark, monkeypatch):
    base_text = generate_text(0, 150)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed
    rows = [(i, base_text if i % 2 else f"{base_text} reply{i}") for i in range(1200)]

    def spy_confirmed(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    assert {
        row.component_id
        for row in find_near_duplicate_groups(create_corpus_df(spark, rows)).collect()
    } == {0}
    assert pair_counts[0] <= 2 * 600


def test_edge_case_rows_match_reference(odd, odd_texts):
    assert rows_equal(
        find_near_duplicate_groups(odd).collect(),
        brute_force.reference_near_duplicate_groups(odd_texts, 5),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd):
    deduplicated_df = drop_near_duplicates(odd)
    expected_ids = [1, 3, 4, 5, 6, 8, 10, 11, 12, 13, -(2**63), None, None]
    assert deduplicated_df.columns == odd.columns and rows_equal(
        deduplicated_df.select("doc_id").collect(), [(i,) for i in expected_ids]
    )
    assert deduplicated_df.filter("doc_id = 13").first().source == "books"


def test_empty_table(empty):
    assert drop_near_duplicates(empty).isEmpty()


def test_sample_data(spark, sample_dir, sample_texts):
    actual = jobs.duplicate_groups(spark, sample_dir("sf0.01")).collect()
    assert rows_equal(
        actual, brute_force.reference_near_duplicate_groups(sample_texts, 4)
    )
