"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np

from shelfwise.llm.byte_planes import to_byte_planes, from_byte_planes

AUTOMATON_COLUMNS = ("vocabulary", "owners", "states", "edges")
INT_DTYPE = np.dtype("<i4")
# Each word or end marker adds at most two states (four ints each) and three edges (two ints each).
# Each passage also adds its document id.
MAX_BYTES_PER_WORD = 128
PASSAGE_END = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> dict[str, bytes]:
    """Build an automaton from (document id, text) pairs, serialized as flat arrays keyed by ``AUTOMATON_COLUMNS``.

    Passages are added in id order, and each state records the first passage that contains its substrings.
    """
    passages = sorted(passages)
    vocabulary: dict[bytes, int] = {PASSAGE_END: 0}
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_passage = [0]
    last = 0
    for passage_idx, (_, text) in enumerate(passages):
        for word in (*text.split(), PASSAGE_END):
            word_id = vocabulary.setdefault(word, len(vocabulary))
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_passage.append(passage_idx)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word_id, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_passage.append(first_passage[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word_id] == target:
                transitions[state][word_id] = clone
                state = suffix_links[state]

    edges = [
        [word_id for outgoing in transitions for word_id in outgoing],
        [target for outgoing in transitions for target in outgoing.values()],
    ]
    return {
        "vocabulary": b" ".join(vocabulary),
        "owners": np.array([doc_id for doc_id, _ in passages], np.int64).tobytes(),
        "states": to_byte_planes(
            np.array(
                [suffix_links, lengths, first_passage, list(map(len, transitions))],
                INT_DTYPE,
            )
        ),
        "edges": to_byte_planes(np.array(edges, INT_DTYPE)),
    }


class SuffixAutomaton:
    """A deserialized suffix automaton for matching texts against the indexed passages."""

    def __init__(self, vocabulary: bytes, owners: bytes, states: bytes, edges: bytes):
        self._letters = {
            word: word_id for word_id, word in enumerate(vocabulary.split(b" "))
        }
        self._owners = np.frombuffer(owners, np.int64).tolist()
        *columns, out_degrees = from_byte_planes(states, INT_DTYPE).reshape(4, -1)
        self._links, self._lengths, self._earliest = (
            column.tolist() for column in columns
        )
        word_ids, targets = from_byte_planes(edges, INT_DTYPE).reshape(2, -1)
        keys = (
            np.repeat(np.arange(len(out_degrees)), out_degrees) * len(self._letters)
            + word_ids
        )
        self._moves = dict(zip(keys.tolist(), targets.tolist()))

    def matching_statistics(self, text: bytes, doc_id: int) -> np.ndarray:
        """Return, for each word, the length of the longest match ending there in a document with a smaller id."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        first_passage = self._earliest
        vocab_size = len(self._letters)
        n_earlier_passages = bisect_left(self._owners, doc_id)
        state, length, match_lengths = 0, 0, []
        for word_id in map(self._letters.get, text.split()):
            while word_id is not None and state >= 0:
                target = transitions.get(state * vocab_size + word_id)
                if target is not None and first_passage[target] < n_earlier_passages:
                    state, length = target, length + 1
                    break
                state = suffix_links[state]
                length = lengths[state]
            else:
                state, length = 0, 0
            match_lengths.append(length)
        return np.array(match_lengths, np.int64)


def find_maximal_spans(
    match_lengths: np.ndarray, min_length: int
) -> list[tuple[int, int]]:
    """Return (start, end) for each match of at least ``min_length`` words that the next word does not extend."""
    last_indices = np.flatnonzero(
        (match_lengths >= min_length)
        & (match_lengths >= np.append(match_lengths[1:], 0))
    )
    return list(
        zip(
            (last_indices + 1 - match_lengths[last_indices]).tolist(),
            (last_indices + 1).tolist(),
        )
    )
