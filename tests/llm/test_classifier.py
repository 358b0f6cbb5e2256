import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfwise.llm import jobs, tables
from shelfwise.llm.classifier import (
    FtrlSettings,
    fit_quality_model,
    extract_hashed_features,
)
from shelfwise.sources.workspace import create_local_dataframe
from tests.llm.corpus import create_corpus_df, generate_text, rows_equal

LABELS_SCHEMA = "doc_id long, label int"


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(0)
    settings = FtrlSettings(l1=0.0, l2=0.0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradients = np.zeros(4)
    for label in (1, 0, 1, 1, 0):
        values = rng.random(4)
        settings.learn(state, np.arange(4), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradients += gradient**2
        weights -= (
            settings.alpha / (settings.beta + np.sqrt(squared_gradients)) * gradient
        )
    np.testing.assert_allclose(settings.weights(*state), weights)


def test_features_are_sqrt_frequencies_of_word_and_shape_ngrams():
    words = "red fox Red fox 42 red fox".split()
    shapes = ["aaa", "aaa", "Aaa", "aaa", "000", "aaa", "aaa"]
    counts = Counter(
        ngram
        for tokens in (words, shapes)
        for ngram in [*tokens, *zip(tokens, tokens[1:])]
    )
    _, _, values = extract_hashed_features(pa.array([" ".join(words)]), 2)
    assert sorted(values) == pytest.approx(
        [*sorted(math.sqrt(n / counts.total()) for n in counts.values()), 1]
    )


def test_sharded_training_and_scores_match_sequential_reference(spark):
    settings = FtrlSettings(shards=3, epochs=2, l1=0.2)
    texts = [
        generate_text(i, 15).upper() if i % 2 else generate_text(i, 15)
        for i in range(40)
    ]
    vectors = [
        dict(
            zip(
                *[
                    array.tolist()
                    for array in extract_hashed_features(pa.array([text]), 2)[1:]
                ]
            )
        )
        for text in texts
    ]
    documents_df = create_corpus_df(spark, list(enumerate(texts)))
    state = defaultdict(lambda: (0.0, 0.0))

    def weight(z, n):
        soft_thresholded = math.copysign(max(abs(z) - settings.l1, 0), -z)
        return soft_thresholded / (
            (settings.beta + math.sqrt(n)) / settings.alpha + settings.l2
        )

    def score(model_state, vector):
        return 1 / (
            1
            + math.exp(
                -sum(
                    weight(*model_state[feature]) * value
                    for feature, value in vector.items()
                )
            )
        )

    for epoch in range(settings.epochs):
        shards = [state.copy() for _ in range(settings.shards)]
        for doc_hash, doc_id in sorted(
            documents_df.select(xxhash64(lit(epoch), "doc_id"), "doc_id").collect()
        ):
            shard_state = shards[doc_hash % settings.shards]
            error = score(shard_state, vectors[doc_id]) - doc_id % 2
            for feature, value in vectors[doc_id].items():
                (z, n), gradient = shard_state[feature], error * value
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / settings.alpha
                shard_state[feature] = (
                    z + gradient - sigma * weight(z, n),
                    n + gradient**2,
                )
        state.update(
            {
                feature: np.mean(
                    [shard_state[feature] for shard_state in shards], axis=0
                )
                for feature in set().union(*shards)
            }
        )
    model = fit_quality_model(
        documents_df,
        create_local_dataframe(spark, [(i, i % 2) for i in range(40)], LABELS_SCHEMA),
        settings,
    )
    assert (
        0
        < np.count_nonzero(model.weights)
        == sum(weight(*sums) != 0 for sums in state.values())
        < len(state) / 2
    )
    assert dict(model.score(documents_df).collect()) == pytest.approx(
        {i: score(state, v) for i, v in enumerate(vectors)}
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 6)} {'dog bites man' if i % 2 else 'man bites dog'} {generate_text(-i, 6)}",
        )
        for i in range(400)
    ]
    labels_df = create_local_dataframe(
        spark, [(i, i % 2) for i in range(300)], LABELS_SCHEMA
    )
    first_model, second_model = (
        fit_quality_model(create_corpus_df(spark, rows, partitions), labels_df)
        for partitions in (1, 5)
    )
    np.testing.assert_allclose(first_model.weights, second_model.weights, atol=1e-9)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in first_model.score(create_corpus_df(spark, rows[300:])).collect()
    )


def test_handles_edge_case_rows_and_labels(spark, odd, odd_texts):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (8, 1),
        (11, 0),
        (13, 1),
        (13, 0),
        (14, None),
        (None, 1),
        (99, 1),
    ]
    scores = (
        fit_quality_model(odd, create_local_dataframe(spark, labels, LABELS_SCHEMA))
        .score(odd)
        .collect()
    )
    assert rows_equal([row[:1] for row in scores], [row[:1] for row in odd_texts])
    score_by_id = dict(scores)
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and score_by_id[3] == score_by_id[4] == score_by_id[5]
        and score_by_id[11] < score_by_id[9]
    )


def test_empty_training_set_scores_every_document_one_half(spark, odd, empty):
    model = fit_quality_model(empty, create_local_dataframe(spark, [], LABELS_SCHEMA))
    assert {row.score for row in model.score(odd).collect()} == {0.5} and model.score(
        empty
    ).isEmpty()


def test_holdout_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.01")
    scores = sorted(jobs.quality_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    labels_df = tables.labels(spark, data_dir)
    held_out = {row.doc_id: row for row in scores if row.held_out}
    is_correct = [
        held_out[row.doc_id].predicted == row.quality
        for row in labels_df.collect()
        if row.doc_id in held_out
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_label = when(col("doc_id").isin(*held_out), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tables.documents(spark, data_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = sorted(jobs.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_scores] == pytest.approx(
        [row.score for row in scores]
    )
