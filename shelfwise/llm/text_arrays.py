"""Words and n-grams of many texts at once, as NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of some texts: their byte ranges in ``data``, and the row that each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def chunk_row_ranges(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges that hold about ``size`` bytes, which bounds working memory. No text is cut."""
    filled = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // size
    )
    return pairwise([*np.flatnonzero(np.diff(filled, prepend=-1)).tolist(), len(texts)])


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in column ``text``."""
    for batch in batches:
        for start, end in chunk_row_ranges(batch["text"], size):
            yield batch[start:end]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line feed, and where each begins (with the end as last entry)."""
    lines = pc.binary_join_element_wise(texts.fill_null("").cast(pa.string()), "", "\n")
    offsets = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1).astype(
        np.int64
    )
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


def positions_to_rows(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row of each of some ascending byte positions."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """0 to ``count - 1`` for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def split_words(texts: pa.Array) -> Words:
    """Find the runs between ASCII white space."""
    data, offsets = to_utf8_buffer(texts)
    inside = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, positions_to_rows(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers; the constants are those of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def leading_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Up to the first eight bytes of each range, as one little-endian number."""
    overlapping = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    return overlapping[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of all bytes of each word."""
    data, starts, ends, _ = words
    lengths = ends - starts
    hashes = mix64(
        leading_bytes(data, starts, ends) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    longer = np.flatnonzero(lengths > 8)
    lanes = (lengths[longer] - 1) >> 3
    owners = np.repeat(longer, lanes)
    numbers = indices_within_groups(lanes) + 1
    rest = leading_bytes(data, starts[owners] + 8 * numbers, ends[owners])
    np.add.at(
        hashes, owners, mix64(mix64(rest) + numbers.view(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes


def ngram_hashes(
    hashes: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the row of every ``n`` consecutive words of one row, in order."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for shift in range(n):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    whole = rows[:count] == rows[n - 1 : n - 1 + count]
    return mix64(combined[whole]), rows[:count][whole]
