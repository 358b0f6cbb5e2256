"""Text statistics for detecting short, noisy and repetitive documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    call_function,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.expressions import array_sum, contains_any, let

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(lines, _count_duplicates)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated eight-word window, comparing windows by their 64-bit hashes.

    A repeated window implies six duplicate trigrams, so a trigram count rules out most texts without a sort.
    """

    def count_from_trigrams(trigram_keys: Column) -> Column:
        def hash_window(start: Column) -> Column:
            trigrams = [
                trigram_keys[start + offset]
                for offset in (*range(0, REPEAT_WINDOW - 3, 3), REPEAT_WINDOW - 3)
            ]
            return xxhash64(*trigrams)

        window_hashes = transform(
            sequence(lit(0), size(trigram_keys) - REPEAT_WINDOW), hash_window
        )
        starts = sort_array(let(window_hashes, _find_duplicate_positions))
        may_repeat = (size(trigram_keys) > REPEAT_WINDOW) & (
            _count_duplicates(trigram_keys) >= REPEAT_WINDOW - 2
        )
        return when(may_repeat, let(starts, _count_covered_words)).otherwise(0)

    return let(
        let(transform(words, lambda word: xxhash64(word)), _trigram_keys),
        count_from_trigrams,
    )


def _trigram_keys(hashes: Column) -> Column:
    """Compute a cheap hash of the trigram at each position. The last two positions are null."""

    def hash_trigram(first: Column, i: Column) -> Column:
        return first.bitwiseXOR(shiftleft(get(hashes, i + 1), 1)).bitwiseXOR(
            shiftleft(get(hashes, i + 2), 2)
        )

    return transform(hashes, hash_trigram)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the positions of hashes that occur more than once.

    Primitives sort several times faster than structs, so each position is packed into the low bits of its hash for
    the sort. Adjacent entries are then compared by their full hashes.
    """

    def argsort_by_hash(mask: Column) -> Column:
        packed = transform(
            hashes, lambda hash_value, pos: hash_value.bitwiseOR(mask).bitwiseXOR(pos)
        )
        return transform(
            sort_array(packed), lambda entry: bitwise_not(entry).bitwiseAND(mask)
        )

    def filter_duplicates(positions: Column) -> Column:
        def is_duplicate(pos: Column, i: Column) -> Column:
            return (hashes[pos] == hashes[get(positions, i - 1)]) | (
                hashes[pos] == hashes[get(positions, i + 1)]
            )

        return F.filter(positions, is_duplicate)

    position_mask = (
        call_function("shiftleft", lit(1).cast("long"), length(F.bin(size(hashes)))) - 1
    )
    return let(let(position_mask, argsort_by_hash), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    covered_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return array_sum(covered_lengths, "long")


def is_short_or_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    """Check whether a text has fewer than 20 words, or more than 30% of its words in repeated windows."""
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("long")
    )


def text_counts(text: Column, words: Column) -> list[Column]:
    """Return the ``COUNT_COLUMNS``: counts of words, word characters, symbols, duplicate lines and repeated words."""
    n_symbols = when(
        contains_any(text, SYMBOLS), regexp_count(text, lit(f"[{SYMBOLS}]"))
    ).otherwise(0)
    counts = (
        size(words),
        length(concat_ws("", words)),
        n_symbols,
        count_duplicate_lines(text),
        count_repeated_words(words),
    )
    return [
        count.cast("long").alias(name) for name, count in zip(COUNT_COLUMNS, counts)
    ]
