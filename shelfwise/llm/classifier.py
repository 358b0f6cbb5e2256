"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Shards are trained in parallel from the same initial state, and their states are averaged after every epoch. Only the
model, whose size is fixed by the number of hash buckets, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from shelfwise.functions.arrays import flatten_values, list_lengths, to_list_array
from shelfwise.llm.staging import bottom_k_sample, stage
from shelfwise.llm.text_arrays import (
    Words,
    chunks,
    mix64,
    ngram_hashes,
    split_words,
    word_hashes,
)

HASH_BITS = 18
NUM_FEATURES = 1 << HASH_BITS
BIAS_INDEX = 0

# Word shapes map letters, digits and non-ASCII bytes to their character class; all other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
(
    _BYTE_CLASSES[48:58],
    _BYTE_CLASSES[65:91],
    _BYTE_CLASSES[97:123],
    _BYTE_CLASSES[128:],
) = (ord("0"), ord("A"), ord("a"), 128)


@dataclass(frozen=True)
class FtrlSettings:
    """Training settings. At most ``max_examples`` labeled documents are used, sampled by a hash of their ids."""

    max_examples: int = 20_000
    ngram: int = 2
    epochs: int = 3
    shards: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss; the L1 penalty makes most exactly 0."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example. Its two rows are the FTRL accumulators z and n."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    weights: np.ndarray
    ngram: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``doc_id`` and ``text``.

        Each score depends only on the document's full text. Null and empty texts are scored by the intercept alone.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        ngram = self.ngram

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                rows, features, values = extract_hashed_features(chunk["text"], ngram)
                margins = np.bincount(rows, broadcast_weights.value[features] * values)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}
                )

        return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            score_batches, "doc_id long, score double"
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> QualityModel:
    """Train on the texts in ``documents`` using ``labels``, a table of ``doc_id`` and ``label`` (0 or 1).

    Null ids and labels are ignored, multiple labels for a document are averaged, and texts are deduplicated by id.
    With no training examples, every score is 0.5. The model does not depend on how the input is partitioned.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = broadcast(
        bottom_k_sample(mean_labels, xxhash64("doc_id"), settings.max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text"))
    )

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows, features, values = extract_hashed_features(
                chunk["text"], settings.ngram
            )
            counts = np.bincount(rows)
            vectors = {
                "features": to_list_array(features.astype(np.int32), counts),
                "values": to_list_array(values, counts),
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "label": chunk["label"],
                    **vectors,
                }
            )

    schema = "doc_id long, label double, features array<int>, values array<float>"
    examples = stage(
        texts.toDF("doc_id", "label", "text").mapInArrow(featurize, schema)
    )
    state = np.zeros((2, NUM_FEATURES))
    for epoch in range(settings.epochs):
        broadcast_state = documents.sparkSession.sparkContext.broadcast(state)
        deltas = _train_epoch(examples, broadcast_state, epoch, settings).toArrow()
        broadcast_state.destroy()
        state[:, deltas["feature"].to_numpy()] += (
            np.array([deltas["z"], deltas["n"]]) / settings.shards
        )
    return QualityModel(settings.weights(*state), settings.ngram)


def _train_epoch(
    examples: DataFrame, broadcast_state: Broadcast, epoch: int, settings: FtrlSettings
) -> DataFrame:
    """Train one epoch in hash order and return each feature's z and n deltas, summed across shards."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_states: dict[int, np.ndarray] = {}
        for batch in batches:
            features = flatten_values(batch["features"])
            values = flatten_values(batch["values"])
            bounds = pairwise(np.r_[0, np.cumsum(list_lengths(batch["features"]))])
            for shard, label, (start, end) in zip(
                batch["shard"].to_pylist(), batch["label"].to_pylist(), bounds
            ):
                if shard not in shard_states:
                    shard_states[shard] = broadcast_state.value.copy()
                settings.learn(
                    shard_states[shard], features[start:end], values[start:end], label
                )
        for state in shard_states.values():
            delta_z, delta_n = state - broadcast_state.value
            updated = np.flatnonzero((delta_z != 0) | (delta_n != 0))
            yield pa.record_batch(
                {"feature": updated, "z": delta_z[updated], "n": delta_n[updated]}
            )

    shuffle_key = xxhash64(lit(epoch), "doc_id")
    sharded = examples.withColumn(
        "shard", pmod(shuffle_key, lit(settings.shards)).cast("int")
    )
    ordered = sharded.repartitionById(settings.shards, "shard").sortWithinPartitions(
        shuffle_key
    )
    deltas = ordered.mapInArrow(train_partition, "feature long, z double, n double")
    return deltas.groupBy("feature").agg(F.sum("z").alias("z"), F.sum("n").alias("n"))


def extract_hashed_features(
    texts: pa.Array, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (row, feature, value) arrays, sorted by row.

    Features are the intercept, word n-grams and word-shape n-grams, which generalize to unseen words. An n-gram's
    value is the square root of its relative frequency, so n-gram vectors have unit norm regardless of text length.
    """
    words = split_words(texts)
    hashes = word_hashes(words)
    flat_indices = [np.arange(len(texts)) * NUM_FEATURES + BIAS_INDEX]
    for tokens in (hashes, _word_shapes(words, hashes)):
        for n in range(1, ngram + 1):
            ngrams, rows = ngram_hashes(tokens, words.rows, n)
            flat_indices.append(
                rows * NUM_FEATURES
                + np.maximum(
                    (ngrams >> np.uint64(64 - HASH_BITS)).view(np.int64), BIAS_INDEX + 1
                )
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> HASH_BITS
    features = flat_indices & (NUM_FEATURES - 1)
    values = np.sqrt(
        counts / np.maximum(np.bincount(rows, counts) - 1, 1)[rows]
    ).astype(np.float32)
    values[features == BIAS_INDEX] = 1
    return rows, features, values


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: the classes of its first, middle and last bytes, and whether it repeats the previous word."""
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    shapes = is_repeat
    for offsets in (words.starts, (words.starts + words.ends) >> 1, words.ends - 1):
        shapes = (shapes << np.uint64(8)) | _BYTE_CLASSES[words.data[offsets]]
    return mix64(shapes)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
