"""Tests for benchmark decontamination. All documents and benchmark items defined here are synthetic."""

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import lit

from shelfwise.llm import jobs, key_filter, positional_index, staging
from shelfwise.llm.decontamination import find_contamination
from shelfwise.llm.positional_index import PositionalIndex
from shelfwise.session import configured
from shelfwise.sources.workspace import create_local_dataframe
from shelfwise.statements import build_statement
from tests.llm.corpus import create_corpus_df, generate_text, rows_equal
from tests.support import get_query_executions


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def occurrences(words, phrase, slop):
    """Yield the shortest matching (start, end) span for each start position by trying every length."""
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            remaining_words = iter(words[start:end])
            if all(term in remaining_words for term in phrase):
                yield start, end
                break


def reference_contamination(documents, items, window, slop=0):
    windows = [
        (item_id, words[start : start + window])
        for item_id, text in items
        if (words := terms(text))
        for start in range(max(len(words) - window, 0) + 1)
    ]
    for doc_id, text in documents:
        words = terms(text)
        matches = [
            (item_id, span)
            for item_id, phrase in windows
            for span in occurrences(words, phrase, slop)
        ]
        hit_positions = {position for _, span in matches for position in range(*span)}
        spans = zip(
            sorted(p for p in hit_positions if p - 1 not in hit_positions),
            sorted(p + 1 for p in hit_positions if p + 1 not in hit_positions),
        )
        yield doc_id, len(words), len(hit_positions), list(spans), sorted(
            {item_id for item_id, _ in matches} - {None}
        )


def create_items_df(spark, items):
    return create_local_dataframe(
        spark, items, "item_id long, text string"
    ).withColumns({"terms": lit(1), "row": lit(2)})


def collect_as_tuples(df):
    return [
        (*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in df.collect()
    ]


def test_matching_ignores_ascii_case_and_punctuation(spark):
    items = [
        (10, "One two three four"),
        (9, "three, four, five"),
        (8, "Élan"),
        (7, "never seen anywhere"),
    ]
    rows = [
        (1, "zero ONE-two_three\nfour five; six élan"),
        (2, "one two four three"),
        (3, "Élan x Élan Élan"),
    ]
    result_df = find_contamination(
        create_corpus_df(spark, rows), create_items_df(spark, items), window=3
    )
    assert sorted(collect_as_tuples(result_df)) == [
        (1, 8, 5, [(1, 6)], [9, 10]),
        (2, 4, 0, [], []),
        (3, 4, 3, [(0, 1), (2, 4)], [8]),
    ]


@pytest.mark.parametrize(
    ("slop", "broadcast"), [(0, True), (0, False), (1, True), (3, False)]
)
def test_skewed_random_texts_match_reference(spark, monkeypatch, slop, broadcast):
    if not broadcast:
        monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    if slop == 3:
        # A Bloom filter this small saturates, so nearly every key passes.
        monkeypatch.setattr(key_filter, "WORDS", 1)
    rng = random.Random(slop)
    hot_passage = generate_text(0, 12)

    def random_text(word_limit):
        return " ".join(
            rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(word_limit))
        )

    rows = [
        (
            rng.randrange(500),
            f"{random_text(60)} {hot_passage}" if i % 3 == 0 else random_text(60),
        )
        for i in range(240)
    ]
    items = [(i % 25, random_text(9)) for i in range(30)] + [
        (100, hot_passage),
        (101, hot_passage),
    ]
    result_df = find_contamination(
        create_corpus_df(spark, rows),
        create_items_df(spark, items),
        window=5,
        slop=slop,
    )
    assert rows_equal(
        collect_as_tuples(result_df), reference_contamination(rows, items, 5, slop)
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    PositionalIndex.build(
        create_corpus_df(spark, [(1, "to be or not to, well, be"), (2, "be to")]),
        str(tmp_path / "index"),
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases_df = create_local_dataframe(
        spark,
        [(1, ["to", "be"]), (2, []), (3, None)],
        "phrase_id long, terms array<string>",
    )

    def find_matches(slop):
        matches_df = index.search(phrases_df, slop).join(index.documents, "row")
        return sorted(matches_df.select("doc_id", "start", "end").collect())

    assert index.postings.count() == 9
    assert find_matches(0) == [(1, 0, 2)] and find_matches(1) == find_matches(5) == [
        (1, 0, 2),
        (1, 4, 7),
    ]


def test_candidates_come_from_the_rarest_term(spark):
    index = PositionalIndex.build(
        create_corpus_df(
            spark, [(i, "the of " * 50 + "rare" * (i < 3)) for i in range(40)]
        )
    )
    rows = [(1, ["the", "of", "rare"]), (2, ["the", "none"])]
    phrases_df = create_local_dataframe(
        spark, rows, "phrase_id int, terms array<string>"
    )
    assert (
        positional_index._PhraseSearch(index.postings, phrases_df, 0)
        .anchors()
        .select("origin")
        .collect()
        == [(98,)] * 3
    )


def run_and_count_shuffled_rows(spark, action):
    """Call ``action`` and return its result and the total number of shuffle records its queries wrote."""
    last_execution_id = max(
        (execution.executionId() for execution in get_query_executions(spark)),
        default=-1,
    )
    result = action()
    status_store = spark._jsparkSession.sharedState().statusStore()
    records_written = {}
    for execution in (
        execution
        for execution in get_query_executions(spark)
        if execution.executionId() > last_execution_id
    ):
        metric_values = status_store.executionMetrics(
            execution.executionId()
        ).toString()
        for metric_id in re.findall(
            r"shuffle records written,(\d+)", execution.metrics().toString()
        ):
            records_written[metric_id] = sum(
                int(n.replace(",", ""))
                for n in re.findall(rf"\b{metric_id} -> ([\d,]+)", metric_values)
            )
    return result, sum(records_written.values())


def test_search_shuffles_few_postings_when_phrases_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    texts = [(doc_id, generate_text(doc_id, 5000)) for doc_id in range(12)]
    index = PositionalIndex.build(create_corpus_df(spark, texts))
    phrase_rows = [(doc_id, terms(text)[60:70]) for doc_id, text in texts]
    phrases_df = create_local_dataframe(
        spark, phrase_rows, "phrase_id long, terms array<string>"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches, n_shuffled = run_and_count_shuffled_rows(
            spark, lambda: index.search(phrases_df).drop("row").collect()
        )
    assert sorted(matches) == [(doc_id, 60, 70) for doc_id, _ in texts]
    assert 0 < n_shuffled < 0.05 * index.postings.count()


def test_handles_edge_case_rows(spark, odd, odd_texts):
    items = [
        (1, generate_text(1, 14)),
        (1, generate_text(1, 14)),
        (None, generate_text(5, 11)),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "ONE"),
    ]
    items += [
        (6, "again " * 12),
        (7, "漢字 😀"),
        (8, " ".join(generate_text(2, 30_000).split()[-11:])),
        (9, "x" * 100_000),
    ]
    assert rows_equal(
        collect_as_tuples(find_contamination(odd, create_items_df(spark, items))),
        reference_contamination(odd_texts, items, 10),
    )


def test_handles_empty_tables(spark, empty):
    assert find_contamination(empty, create_items_df(spark, [(1, "a b")])).isEmpty()
    assert find_contamination(
        create_corpus_df(spark, [(1, "a b")]), create_items_df(spark, [])
    ).collect() == [(1, 2, 0, [], [])]


def test_sample_data_matches_duckdb_without_python_workers(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{sample_dir('sf0.01')}/{name}.parquet"
            ).create_view(name)
        expected = connection.execute(
            build_statement("contamination_report")
        ).fetchall()
    last_execution_id = max(
        (execution.executionId() for execution in get_query_executions(spark)),
        default=-1,
    )
    actual = jobs.contamination_report(spark, sample_dir("sf0.01")).collect()
    plans = [
        execution.physicalPlanDescription()
        for execution in get_query_executions(spark)
        if execution.executionId() > last_execution_id
    ]
    assert any(row.contaminated for row in actual) and rows_equal(actual, expected)
    assert plans and not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD", "".join(plans)
    )
