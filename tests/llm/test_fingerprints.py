from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from shelfwise.llm.expressions import shingle_hashes
from shelfwise.llm.fingerprints import (
    OrderMinHash,
    by_characters,
    fingerprint_documents,
)
from shelfwise.sources.workspace import create_local_dataframe
from tests.llm.brute_force import sliding_windows, words
from tests.llm.corpus import create_corpus_df, replace_words, generate_text, rows_equal


def compute_similarities(spark, pairs, scheme=OrderMinHash()):
    pairs_df = create_local_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "i long, a string, b string",
    )
    similarities_df = pairs_df.select(
        "i", scheme.likeness(scheme.fingerprint(col("a")), scheme.fingerprint(col("b")))
    )
    return [similarity for _, similarity in sorted(similarities_df.collect())]


def collision_probability(first: str, second: str) -> float:
    """Return the probability that a signature coordinate matches for two texts.

    Both must contain the two lowest-ranked occurrence-numbered bigrams of their union, in the same order.
    """

    def kmer_positions(text):
        counts, positions = Counter(), {}
        for position, kmer in enumerate(sliding_windows(words(text), 2)):
            counts[kmer] += 1
            positions[kmer, counts[kmer]] = position
        return positions

    a = kmer_positions(first)
    b = kmer_positions(second)
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    union_size = len(a.keys() | b.keys())
    return n_concordant / (union_size * (union_size - 1) / 2)


def xxhash64_upper_bits(*values: int) -> int:
    """Return the upper 32 bits of Spark's ``xxhash64`` of the given longs."""
    hash_value = 42
    for value in values:
        hash_value = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), hash_value)
    return hash_value >> 32


def signature(kmers: list[int], scheme: OrderMinHash) -> str:
    """Compute the reference fingerprint by sorting all occurrence-numbered k-mers for every coordinate."""
    counts = Counter()
    occurrence_hashes = []
    hex_parts = []
    for kmer in (kmer_hash % 2**64 >> 32 for kmer_hash in kmers):
        occurrence_hashes.append(xxhash64_upper_bits(kmer * 2**31 + counts[kmer]))
        counts[kmer] += 1
    n = scheme.coordinates
    for coordinate in range(n):
        ranked = sorted(
            ((coordinate - h * n // 2**32) * (h | 1) % n, h, i)
            for i, h in enumerate(occurrence_hashes)
        )
        positions = sorted(position for *_, position in ranked[: scheme.tuple_size])
        hex_parts.append(
            f"{xxhash64_upper_bits(*[occurrence_hashes[position] for position in positions]):08x}"
        )
    return "".join(hex_parts)


@pytest.mark.parametrize(
    "scheme",
    [OrderMinHash(), OrderMinHash(3, 4, 8, by_characters)],
    ids=["words", "characters"],
)
def test_fingerprints_match_reference(spark, scheme):
    texts = [
        "two words",
        "again " * 200,
        f"{generate_text(0, 30)} " * 3,
        *[generate_text(n, n) for n in (3, 20, 70, 1500)],
    ]
    kmers = shingle_hashes(col("units"), scheme.k)
    tokenized_df = create_corpus_df(spark, list(enumerate(texts))).withColumn(
        "units", scheme.units(col("text"))
    )
    rows = tokenized_df.select(kmers, scheme.fingerprint(col("text"))).collect()
    assert [fingerprint for _, fingerprint in rows] == [
        signature(hashes, scheme) for hashes, _ in rows
    ]


def swapped_halves(text: str) -> str:
    tokens = words(text)
    return " ".join(tokens[len(tokens) // 2 :] + tokens[: len(tokens) // 2])


@pytest.mark.parametrize("n_words", [12, 300])
@pytest.mark.parametrize(
    "change",
    [
        lambda text: replace_words(text, range(3, 300, 12)),
        swapped_halves,
        lambda text: f"{text} {text}",
    ],
    ids=["words replaced", "halves swapped", "text doubled"],
)
def test_collision_rate_matches_theoretical_probability(spark, n_words, change):
    pairs = [
        (text, change(text))
        for text in (generate_text(seed, n_words) for seed in range(60))
    ]
    expected = np.mean([collision_probability(*pair) for pair in pairs])
    assert (
        np.mean(compute_similarities(spark, pairs)) == pytest.approx(expected, abs=0.04)
        and 0.15 < expected < 0.6
    )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(0, 2000)
    pairs = [(text, replace_words(text, range(0, 2000, step))) for step in (100, 20, 8)]
    similarities = compute_similarities(
        spark,
        [(text, text), *pairs, (text, generate_text(1, 2000))],
        OrderMinHash(coordinates=256),
    )
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.03
    )


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=4, units=by_characters)]
)
def test_handles_text_without_spaces(spark, scheme):
    text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(500))
    assert (
        0.5
        < compute_similarities(spark, [(text, text[:460] + "あ" * 10)], scheme)[0]
        < 1
    )


def test_handles_edge_case_rows_without_python_udfs(odd, odd_texts, uses_python):
    fingerprints_df = fingerprint_documents(odd)
    rows = fingerprints_df.collect()
    assert rows_equal(
        [(row.doc_id, len(row.fingerprint)) for row in rows],
        [(row[0], 256) for row in odd_texts],
    )
    # Document 9 adds only 20 words to the 30,000 of document 8, too few to detect with 32 coordinates.
    distinct_texts = {tuple(words(text)) for doc_id, text in odd_texts if doc_id != 9}
    assert len({row.fingerprint for row in rows if row.doc_id != 9}) == len(
        distinct_texts
    )
    assert not uses_python(fingerprints_df)


def test_handles_empty_table_and_rejects_invalid_settings(empty):
    assert fingerprint_documents(empty).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        OrderMinHash(coordinates=48)
