"""Tokenization and feature extraction for the secret tagger: token shape, context words and file type."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.text_arrays import leading_bytes, positions_to_rows, to_utf8_buffer

# Keywords that precede a credential, form its prefix, or indicate a harmless value that resembles one.
CUE_WORDS = (
    "password passwd pwd pass passphrase secret token key apikey api access private client auth authorization bearer "
    "basic credential ghp gho glpat xoxb xoxp sk live id uuid request order version user name host port url http https "
    "none null true false env example"
).split()

LOWER, UPPER, DIGIT, NOT_HEX, NOT_ASCII = (1 << bit for bit in range(5))
# Vowels make up about a sixth of a random string, and over a third of a pronounceable word.
VOWEL_RATIO_BINS = (0.1, 0.2, 0.25, 0.3)
LENGTH_BINS = (2, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48)
# A word shape combines character classes, a length bucket and one of three levels of class transition frequency.
# Punctuation shapes are numbered after the word shapes, by ASCII code.
NUM_WORD_SHAPES = 32 * (len(LENGTH_BINS) + 1) * 3
NUM_SHAPES = NUM_WORD_SHAPES + 128
OUTLINES = 7
GAPS = 3
FILE_KINDS = 6
CUES = len(CUE_WORDS) + 1
TEMPLATE_SIZES = (
    NUM_SHAPES * GAPS,
    NUM_SHAPES * GAPS,
    NUM_SHAPES * GAPS,
    OUTLINES**3 * GAPS**2,
    CUES * GAPS,
    CUES * 2 * OUTLINES,
    CUES * OUTLINES,
    FILE_KINDS * OUTLINES,
    (len(VOWEL_RATIO_BINS) + 1) * OUTLINES * 2,
)
NUM_FEATURES = sum(TEMPLATE_SIZES)


def _build_byte_table(default: int, *overrides: tuple[str | range, int]) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for chars, value in overrides:
        table[list(chars.encode() if isinstance(chars, str) else chars)] = value
    return table


_BYTE_CLASSES = _build_byte_table(
    0,
    (string.ascii_lowercase, LOWER | NOT_HEX),
    (string.ascii_uppercase, UPPER | NOT_HEX),
    ("abcdef", LOWER),
    ("ABCDEF", UPPER),
    (string.digits, DIGIT),
    (range(128, 256), NOT_ASCII),
)
_VOWELS = _build_byte_table(0, ("aeiouAEIOU", 1))
_LENGTH_BUCKETS = np.searchsorted(
    LENGTH_BINS, np.arange(LENGTH_BINS[-1] + 1), "right"
).astype(np.int32)
# Setting bit 0x20 in each of a word's first eight bytes lowercases ASCII letters.
_CASE_FOLD_MASK = np.uint64(0x2020202020202020)
_CUE_KEYS = np.sort(
    np.array(
        [int.from_bytes(word.encode()[:8], "little") for word in CUE_WORDS], np.uint64
    )
    | _CASE_FOLD_MASK
)


class Tokens(NamedTuple):
    """Alphanumeric runs and single punctuation characters, as byte ranges in ``data``. Texts start at ``offsets``."""

    data: np.ndarray
    classes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def code_points(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of each text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[rows]
        return (
            positions
            - text_starts
            - np.searchsorted(continuation_bytes, positions)
            + np.searchsorted(continuation_bytes, text_starts)
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into tokens. Whitespace and control characters act only as separators."""
    data, offsets = to_utf8_buffer(texts)
    classes = _BYTE_CLASSES.take(data)
    in_word, is_visible = classes > 0, data > 32
    continues_word = np.r_[False, in_word[1:] & in_word[:-1], False]
    starts = np.flatnonzero(is_visible & ~continues_word[:-1])
    ends = np.flatnonzero(is_visible & ~continues_word[1:]) + 1
    return Tokens(
        data, classes, offsets, starts, ends, positions_to_rows(starts, offsets)
    )


def extract_token_features(tokens: Tokens) -> list[np.ndarray]:
    """Return one index below ``NUM_FEATURES`` per token for each template. Features never cross text boundaries."""
    data, _, _, starts, _, rows = tokens
    shape, coarse_shape = _token_shapes(tokens)
    first_tokens = np.flatnonzero(np.diff(rows, prepend=-1))
    prev_byte = data[starts - 1]
    gap = np.where(prev_byte > 32, np.int32(2), prev_byte != ord("\n"))
    is_assignment = (data[starts] == ord("=")) | (data[starts] == ord(":"))
    cue, prev_cue, second_prev_cue, after_assignment = _cue_word_context(
        tokens, coarse_shape > 0, is_assignment
    )

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[first_tokens - 1] = 0
        return shifted

    next_gap = lead(gap)
    coarse_trigram = (lag(coarse_shape) * OUTLINES + coarse_shape) * OUTLINES + lead(
        coarse_shape
    )
    templates = (
        shape * GAPS + gap,
        lag(shape) * GAPS + gap,
        lead(shape) * GAPS + next_gap,
        (coarse_trigram * GAPS + gap) * GAPS + next_gap,
        cue * GAPS + next_gap,
        (prev_cue * 2 + after_assignment) * OUTLINES + coarse_shape,
        second_prev_cue * OUTLINES + coarse_shape,
        _classify_file_types(rows, is_assignment) * OUTLINES + coarse_shape,
        (_bucketize_vowel_ratios(tokens) * OUTLINES + coarse_shape) * 2
        + (prev_cue > 0),
    )
    return [indices + sum(TEMPLATE_SIZES[:i]) for i, indices in enumerate(templates)]


def _token_shapes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's shape and coarse shape: punctuation (0), or a short or long run of letters, digits or both."""
    data, classes, _, starts, ends, _ = tokens
    lengths = (ends - starts).astype(np.int32)
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
    alnum_classes = classes & (LOWER | UPPER | DIGIT)
    transitions = np.flatnonzero(
        (alnum_classes[1:] != alnum_classes[:-1])
        & (alnum_classes[1:] > 0)
        & (alnum_classes[:-1] > 0)
    )
    transition_counts = np.bincount(
        np.searchsorted(starts, transitions, "right") - 1, minlength=len(starts)
    )
    transition_level = (transition_counts > 1).astype(np.int32) + (
        5 * transition_counts > 2 * lengths
    )
    length_bucket = _LENGTH_BUCKETS.take(lengths, mode="clip")
    shape = np.where(
        class_mask > 0,
        (length_bucket * 3 + transition_level) * 32 + class_mask,
        data[starts].astype(np.int32) + NUM_WORD_SHAPES,
    )
    content_type = np.where(
        class_mask == DIGIT,
        np.int32(3),
        np.where(class_mask & DIGIT, np.int32(5), np.int32(1)),
    )
    return shape, np.where(class_mask > 0, content_type + (lengths >= 10), np.int32(0))


def _bucketize_vowel_ratios(tokens: Tokens) -> np.ndarray:
    vowel_counts = np.add.reduceat(
        _VOWELS.take(tokens.data), tokens.starts, dtype=np.int32
    )
    return np.digitize(
        vowel_counts / (tokens.ends - tokens.starts), VOWEL_RATIO_BINS
    ).astype(np.int32)


def _cue_word_context(
    tokens: Tokens, is_word: np.ndarray, is_assignment: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cue id (0 for none) of each token and of the two preceding words, and an assignment flag.

    The flag is set when ``=`` or ``:`` occurs between the previous word and the token.
    """
    word_indices = np.flatnonzero(is_word)
    keys = (
        leading_bytes(
            tokens.data, tokens.starts[word_indices], tokens.ends[word_indices]
        )
        | _CASE_FOLD_MASK
    )
    key_indices = np.searchsorted(_CUE_KEYS, keys)
    # Pad with two entries so that the first word also has two predecessors.
    cue_ids = np.r_[
        0,
        0,
        np.where(_CUE_KEYS.take(key_indices, mode="clip") == keys, key_indices + 1, 0),
    ].astype(np.int32)
    word_rows = np.r_[-1, -1, tokens.rows[word_indices]]
    assignment_counts = np.cumsum(is_assignment, dtype=np.int32)
    prev_word = np.cumsum(is_word) - is_word + 1
    has_prev_word = word_rows[prev_word] == tokens.rows
    return (
        cue_ids.take(prev_word + 1, mode="clip") * is_word,
        cue_ids[prev_word] * has_prev_word,
        cue_ids[prev_word - 1] * (word_rows[prev_word - 1] == tokens.rows),
        (
            assignment_counts - is_assignment
            > np.r_[0, 0, assignment_counts[word_indices]][prev_word]
        )
        & has_prev_word,
    )


def _classify_file_types(rows: np.ndarray, is_assignment: np.ndarray) -> np.ndarray:
    """Return each token's file type: whether its text is short or long, and resembles prose, code or configuration."""
    token_counts = np.maximum(np.bincount(rows), 1)
    style = np.digitize(
        np.bincount(rows[is_assignment], minlength=len(token_counts)) / token_counts,
        (0.04, 0.12),
    )
    return (style * 2 + (token_counts > 40)).astype(np.int32)[rows]
