"""Token ids of many texts, inside a task, with each distinct word encoded only once where the tokenizer allows."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from shelfwise.functions.arrays import flatten_values, list_lengths, to_list_array

# The words' cache is measured, ids included. A cached piece is short, and takes under 500 bytes with its ids.
CACHED_BYTES = 24 << 20
MAX_CACHED_PIECES = 30_000

# Most words are some Latin-1 letters followed by some marks.
_WORD_AND_PUNCTUATION_PATTERN = re.compile(
    r"([A-Za-zÀ-ÖØ-öø-ÿ]{1,32})([!-&(-/:;=?@]{0,32})"
)
_PROBE_WORDS = [
    word
    for code in range(256)
    for word in (f"{chr(code)}He{chr(code)}", f"and.{chr(code)}")
]
# Byte-level vocabularies spell a byte as that Latin-1 character, and the unprintable ones as characters from 256 on.
_BYTE_TO_UNICODE = {
    byte: 256 + number
    for number, byte in enumerate([*range(33), *range(127, 161), 173])
}


class TextEncoder:
    """Encodes texts without special tokens, given the JSON definition of a ``tokenizers`` model.

    A tokenizer that splits at white space and drops it gives a word the same ids everywhere, so the ids of recent
    words are kept in a cache of bounded size. If it also just lower-cases a plain word and cuts it before its marks,
    those pieces go straight to its model, which is four times faster. Probes at the start establish both properties;
    any other tokenizer sees whole words or whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._drops_white_space()
        self._piece_ids = lru_cache(MAX_CACHED_PIECES)(
            partial(_encode_piece, self._tokenizer.model)
        )
        self._by_piece = all(
            self._quick_ids(word) == self._full_ids(word) for word in _PROBE_WORDS
        )
        self._cache: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if not self._by_word:
            return [
                np.frombuffer(self._full_ids(text.as_py()), np.uint32) for text in texts
            ]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._word_ids(words.flatten())
        ends = np.r_[0, np.cumsum(list_lengths(ids))][np.cumsum(list_lengths(words))]
        return np.split(flatten_values(ids), ends[:-1])

    def _drops_white_space(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        spaced = " a  b,\tc\n1\r\x0b\x0c. "
        words = ["a", "b,", "c", "1", "."]
        whole = self._tokenizer.encode(spaced, add_special_tokens=False)
        apart = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return (
            splitter is not None
            and len(splitter.pre_tokenize_str("a b")) == 2
            and whole.ids == apart.ids
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Only the given words are put into a hash table. The cache streams past it, and is never copied."""
        while sum(part.nbytes for part in self._cache) > CACHED_BYTES:
            # Words that were seen first tend to be the frequent ones.
            self._cache.pop()
        coded = words.dictionary_encode()
        numbers = []
        ids = []
        cached = pa.chunked_array([part["word"] for part in self._cache], pa.string())
        places = pc.index_in(cached, coded.dictionary)
        unseen = np.ones(len(coded.dictionary), bool)
        for part in self._cache:
            own, places = places[: len(part)].combine_chunks(), places[len(part) :]
            numbers.append(own.drop_null().to_numpy())
            ids.append(part["ids"].filter(own.is_valid()))
            unseen[numbers[-1]] = False
        new_words = coded.dictionary.filter(unseen)
        encoded = list(
            map(
                self._quick_ids if self._by_piece else self._full_ids,
                new_words.to_pylist(),
            )
        )
        lengths = np.array([len(own) for own in encoded], np.int64) // 4
        new_ids = to_list_array(np.frombuffer(b"".join(encoded), np.uint32), lengths)
        if len(new_words):
            self._cache.append(pa.record_batch({"word": new_words, "ids": new_ids}))
        in_order = np.argsort(np.concatenate([*numbers, np.flatnonzero(unseen)]))
        return pa.concat_arrays([*ids, new_ids]).take(in_order).take(coded.indices)

    def _full_ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _quick_ids(self, word: str) -> bytes:
        plain = _WORD_AND_PUNCTUATION_PATTERN.fullmatch(word)
        return (
            self._piece_ids(plain[1].lower()) + self._piece_ids(plain[2])
            if plain
            else self._full_ids(word)
        )


def _encode_piece(model: Model, piece: str) -> bytes:
    spelled = (
        piece
        if piece.isascii()
        else piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )
    return array("I", [token.id for token in model.tokenize(spelled)]).tobytes()
