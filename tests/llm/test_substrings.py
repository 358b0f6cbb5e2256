import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import jobs, shared_windows, staging, substrings
from shelfwise.llm.substrings import remove_repeated_spans
from shelfwise.llm.suffix_automaton import (
    MAX_BYTES_PER_WORD,
    SuffixAutomaton,
    build_automaton,
)
from shelfwise.statements import build_statement
from tests.llm.brute_force import reference_remove_repeated_spans
from tests.llm.corpus import create_corpus_df, generate_text, rows_equal


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=25)),
        min_size=1,
        max_size=5,
    ),
    st.text("abcd", max_size=30),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, doc_id):
    serialized = build_automaton(
        (source_id, " ".join(letters).encode()) for source_id, letters in passages
    )
    earlier_text = "|".join(
        letters for source_id, letters in passages if source_id < doc_id
    )
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton(**serialized)
        .matching_statistics(" ".join(text).encode(), doc_id)
        .tolist()
        == expected
    )
    assert sum(map(len, serialized.values())) <= MAX_BYTES_PER_WORD * sum(
        len(letters) for _, letters in passages
    )


def test_removes_maximal_spans_and_keeps_first_occurrence(spark):
    passage = generate_text(0, 60)
    words = passage.split()
    rows = [
        (1, f"{passage} between {passage}"),
        (2, f"before {passage} after"),
        (3, " ".join(["too", "short", *words[:49]])),
        (4, "\n".join([*words[:50], *words[5:55], "end"])),
    ]
    actual = {
        row.doc_id: (row.spans, row.text)
        for row in remove_repeated_spans(create_corpus_df(spark, rows)).collect()
    }
    assert actual == {
        1: ([], rows[0][1]),
        2: ([(1, 61)], "before after"),
        3: ([], rows[2][1]),
        4: ([(0, 100)], "end"),
    }


@pytest.mark.parametrize(
    "tiny_limits",
    [False, True],
    ids=["broadcast automata", "many shards, batches and segments"],
)
def test_random_texts_with_frequent_passage_match_reference(
    spark, monkeypatch, tiny_limits
):
    if tiny_limits:
        limits = {
            "SEGMENT": 16,
            "CHUNK_BYTES": 2000,
            "TEXT_BYTES_PER_PART": 2000,
            "PENDING_RECORDS": 50,
        }
        for name, value in limits.items():
            monkeypatch.setattr(shared_windows, name, value)
        monkeypatch.setattr(shared_windows, "FAN_OUT", 3)
        monkeypatch.setattr(substrings, "SHARD_WORDS", 500)
        monkeypatch.setattr(substrings, "BATCH_WORDS", 500)
        monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    rng = random.Random(0)
    frequent_passage = generate_text(0, 30)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(150)] + [
        "a " * 100,
        "a b " * 60,
    ] * 2
    rows = [
        (rng.randrange(1000), f"{text} {frequent_passage}" if i % 3 == 0 else text)
        for i, text in enumerate(texts)
    ]
    result_df = remove_repeated_spans(create_corpus_df(spark, rows), min_words=9).drop(
        "spans"
    )
    assert rows_equal(result_df.collect(), reference_remove_repeated_spans(rows, 9))


@pytest.mark.parametrize("terabytes", [0.0005, 0.06, 1, 100, 10_000])
def test_shuffle_rows_per_chunk_are_bounded_for_any_corpus_size(terabytes):
    chunk = pa.record_batch(
        {"doc_id": [1], "text": [" ".join(map(str, range(200_000)))]}
    )
    num_partitions = round(terabytes * 1e12 / shared_windows.TEXT_BYTES_PER_PART)
    (partitioned,) = shared_windows._partition_windows(
        [chunk],
        13,
        num_partitions,
        shared_windows._shuffle_level_spans(num_partitions)[0],
    )
    assert (
        len(partitioned) <= shared_windows.FAN_OUT
        and max(partitioned["part"].to_pylist()) < num_partitions
    )
    assert (
        sum(map(len, partitioned["packed"].to_pylist()))
        == (200_000 - 12) * shared_windows.WINDOW_DTYPE.itemsize
    )


def test_edge_case_rows_match_reference(odd, odd_texts):
    assert rows_equal(
        remove_repeated_spans(odd, 13).drop("spans").collect(),
        reference_remove_repeated_spans(odd_texts, 13),
    )


def test_empty_table_and_no_repeated_spans(spark, empty):
    assert remove_repeated_spans(empty).isEmpty()
    assert remove_repeated_spans(create_corpus_df(spark, [(1, "a  b")])).collect() == [
        (1, 2, 0, [], "a b")
    ]


def test_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.execute(build_statement("repeated_span_report")).fetchall()
    assert rows_equal(
        jobs.repeated_span_report(spark, sample_dir("sf0.01")).collect(), expected
    )
