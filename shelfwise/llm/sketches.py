"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwise.functions.arrays import from_matrix
from shelfwise.llm.text_arrays import (
    GOLDEN_GAMMA,
    chunks,
    mix64,
    ngram_hashes,
    split_words,
    word_hashes,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"
EMPTY_BIN = np.iinfo(np.uint64).max
ROUND_BITS = 14


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near duplicates if their sets of word shingles have a Jaccard similarity of ``percent`` or more.

    A to Z count as lower case, and a text shorter than a shingle is one shingle. With the default bands, a pair at
    exactly 80% shares no band about once in twenty million times, and closer pairs far more rarely.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 4

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """The shingles themselves, on which links are confirmed."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def reached(self, common, first_size, second_size):
        """Whether two sets of these sizes with ``common`` shingles in both are similar enough."""
        return 100 * common >= self.percent * (first_size + second_size - common)

    def links(self, first: set, second: set) -> bool:
        """Whether two non-empty shingle sets are similar enough."""
        return self.reached(len(first & second), len(first), len(second))

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted, distinct 64-bit shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        hashes = word_hashes(words)
        shingles, rows = ngram_hashes(hashes, words.rows, self.shingle_words)
        every_row = np.arange(len(texts) + 1)
        sets = [
            _distinct(own)
            for own in np.split(shingles, np.searchsorted(rows, every_row[1:-1]))
        ]
        bounds = np.searchsorted(words.rows, every_row)
        counts = np.diff(bounds)
        for row in np.flatnonzero((counts > 0) & (counts < self.shingle_words)):
            own = slice(bounds[row], bounds[row + 1])
            sets[row], _ = ngram_hashes(hashes[own], words.rows[own], counts[row])
        return sets

    def sketch_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Turn rows of ``doc_id`` and ``text`` into rows of ``SKETCH_SCHEMA``. Equal sets have equal digests."""
        for chunk in chunks(batches, 2 << 20):
            sets = self.hashed_sets(chunk["text"])
            sketches = fast_similarity_sketches(sets, self.bands * self.rows_per_band)
            coordinates = mix64(
                sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
            )
            bands = coordinates.reshape(len(sets), self.bands, self.rows_per_band).sum(
                axis=2
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(own) for own in sets],
                    "digest": [xxhash.xxh3_128_digest(own) for own in sets],
                    "bands": from_matrix(bands.view(np.int64)),
                }
            )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    repeats = values[1:] == values[:-1]
    return np.delete(values, np.flatnonzero(repeats)) if repeats.any() else values


def fast_similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set. Two rows agree in a coordinate as often as their sets are similar.

    Each round throws every element into a hashed bin, and a bin keeps the smallest hash of the earliest round that
    reached it. After ``size`` such rounds, each further one sends all elements to one bin, so every bin is certain to
    fill. A set is done once its bins are full, usually after a round or two. The number of agreeing coordinates obeys
    the same Chernoff bounds as with ``size`` independent MinHashes.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    sizes = np.array([len(own) for own in sets])
    elements = np.concatenate(sets)
    unfilled = np.flatnonzero(sizes)
    salts = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    for number, salt in enumerate(salts):
        if not len(unfilled):
            break
        hashed = mix64(elements ^ salt)
        bins = (
            (hashed % np.uint64(size)).view(np.int64)
            if number < size
            else number - size
        )
        values = np.uint64(number << (64 - ROUND_BITS)) | (
            hashed >> np.uint64(ROUND_BITS)
        )
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(unfilled * size, sizes[unfilled]) + bins,
            values,
        )
        going_on = sketches[unfilled].max(axis=1) == EMPTY_BIN
        elements = elements[np.repeat(going_on, sizes[unfilled])]
        unfilled = unfilled[going_on]
    return sketches
