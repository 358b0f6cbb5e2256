"""Grams of variable length (Li, Wang and Yang, 2007), for many words of one length at once, inside a task.

A word is a row of code points between two end marks. Its gram at a position is the shortest string from there that is
not frequent, so common stretches get long grams and rare ones short grams. A gram thus depends on its own characters
alone, and an edit can affect only the grams that cover it.

Words are compared per ``width``, the length of the longer of two. Each width has its own grams, none longer than half
a word, so that every word has two grams that no single edit affects together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfwise.llm.text_arrays import GOLDEN_GAMMA, mix64

# The two numbers after the last code point.
START_MARK, END_MARK = 0x110000, 0x110001
NUM_BOUNDARY_MARKERS = 2


def to_padded_code_points(words: list[str]) -> np.ndarray:
    """Equally long words as a matrix, with a mark at both ends."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(
        len(words), len(words[0])
    )
    return np.pad(letters, ((0, 0), (1, 1)), constant_values=(START_MARK, END_MARK))


def substring_keys(words: np.ndarray, width: int, longest: int) -> Iterator[np.ndarray]:
    """For each gram length from 1, a hash of every substring of that length, by word and start."""
    keys = np.full((len(words), words.shape[1] + 1), width, np.uint64)
    for skipped in range(min(longest, (width + NUM_BOUNDARY_MARKERS) // 2)):
        keys = mix64(keys[:, :-1] * GOLDEN_GAMMA + words[:, skipped:])
        yield keys.view(np.int64)


def distinct_per_word(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word and the key of each distinct entry in each row."""
    ordered = np.sort(keys, axis=1)
    is_first = np.ones(ordered.shape, bool)
    is_first[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    return np.nonzero(is_first)[0], ordered[is_first]


class Grams(NamedTuple):
    """Each word's grams in text order. The first ``lead`` are the beginnings of its first; then one per position."""

    keys: np.ndarray
    ends: np.ndarray
    lead: int

    def affected(self) -> tuple[np.ndarray, np.ndarray]:
        """By word and letter, the bounds (first, end) of the grams that replacing or deleting that letter affects."""
        n_words = len(self.keys)
        n_positions = self.keys.shape[1] - self.lead
        cells = (
            np.maximum.accumulate(self.ends, axis=1)
            + (n_positions + 1) * np.arange(n_words)[:, None]
        )
        ended = (
            np.bincount(cells.ravel(), minlength=n_words * (n_positions + 1))
            .reshape(n_words, -1)
            .cumsum(axis=1)
        )
        letters = np.arange(1, n_positions - 1)
        return ended[:, letters], np.broadcast_to(
            self.lead + letters + 1, (n_words, len(letters))
        )


@dataclass(frozen=True)
class GramDictionary:
    """The inner nodes of a frequency-pruned trie: the sorted ``keys`` of the strings that many words hold."""

    keys: np.ndarray
    counts: np.ndarray
    shortest: int
    longest: int

    def frequency(self, keys: np.ndarray) -> np.ndarray:
        """How many words hold each string; 0 for those too rare to be listed."""
        if not len(self.keys):
            return np.zeros(keys.shape, np.int64)
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[places] == keys, self.counts[places], 0)

    def decompose(self, words: np.ndarray, width: int) -> Grams:
        """Walk down the trie from every position of every word."""
        levels = list(substring_keys(words, width, self.longest))
        keys = levels[0].copy()
        lengths = np.ones(words.shape, np.int64)
        for length, longer in enumerate(levels[1:], 1):
            own_keys = keys[:, :-length]
            own_lengths = lengths[:, :-length]
            growing = own_lengths == length
            if length >= self.shortest:
                growing[growing] = self.frequency(own_keys[growing]) > 0
            own_keys[growing], own_lengths[growing] = longer[growing], length + 1
        # Without its beginnings, an edit in the first gram would leave the letters before it unconstrained.
        lead_ends = np.minimum(np.arange(1, len(levels)), lengths[:, :1])
        lead_keys = np.take_along_axis(
            np.column_stack([level[:, 0] for level in levels]), lead_ends - 1, axis=1
        )
        ends = lengths + np.arange(words.shape[1])
        return Grams(
            np.hstack([lead_keys, keys]), np.hstack([lead_ends, ends]), len(levels) - 1
        )

    def rarest_pair(self, grams: Grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The keys of each word's two disjoint grams with the shortest lists, and where the first of them ends."""
        keys = grams.keys[:, grams.lead :]
        ends = grams.ends[:, grams.lead :]
        costs = self.frequency(keys).astype(float)
        words = np.arange(len(keys))
        cheapest_from = np.minimum.accumulate(
            np.pad(costs, ((0, 0), (0, 1)), constant_values=np.inf)[:, ::-1], axis=1
        )
        left = (
            costs + np.take_along_axis(cheapest_from[:, ::-1], ends, axis=1)
        ).argmin(axis=1)
        divide = ends[words, left]
        right = np.where(
            np.arange(keys.shape[1]) >= divide[:, None], costs, np.inf
        ).argmin(axis=1)
        return keys[words, left], keys[words, right], divide


class InvertedIndex:
    """For each gram of a few hundred words, the bit set of those that hold it."""

    def __init__(self, keys: np.ndarray):
        self._size = len(keys)
        self._keys, numbers = np.unique_inverse(keys)
        holds = np.zeros((len(self._keys) + 1, -(-self._size // 64) * 64), bool)
        holds[numbers, np.arange(self._size)[:, None]] = True
        self._bits = np.packbits(holds, axis=1).view(np.uint64)

    def merge(
        self, keys: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searching word, listed word) where all grams that the latter lacks lie within one pair of bounds."""
        places = np.minimum(np.searchsorted(self._keys, keys.T), len(self._keys) - 1)
        lists = self._bits[np.where(self._keys[places] == keys.T, places, -1)]
        everyone = np.full_like(lists[:1], np.iinfo(np.uint64).max)
        words = np.arange(len(keys))
        in_all_before = np.bitwise_and.accumulate(np.concatenate([everyone, lists]))
        in_all_from = np.bitwise_and.accumulate(lists[::-1])[::-1]
        found = np.bitwise_or.reduce(
            in_all_before[first.T, words] & in_all_from[end.T, words]
        )
        return np.divmod(
            np.flatnonzero(
                np.unpackbits(found.view(np.uint8), axis=1, count=self._size)
            ),
            self._size,
        )


def one_edit_apart(
    longer: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether one replacement or deletion turns each of ``longer`` into its ``other``, and where they first differ."""
    length = other.shape[1]
    head = (longer[:, :length] != other).argmax(axis=1)
    tail = (longer[:, -length:] != other)[:, ::-1].argmax(axis=1)
    return head + tail >= longer.shape[1] - 1, head
