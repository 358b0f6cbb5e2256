"""Column expressions for strings and arrays, all evaluated in the JVM without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII strings use the much faster built-in ``lower``."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def contains_any(text: Column, characters: str) -> Column:
    """Check whether ``text`` contains any of a few characters. Many times faster than a regex character class."""
    return reduce(or_, [text.contains(character) for character in characters])


def split_non_empty(text: Column, separator: str) -> Column:
    """Split ``text`` on the ``separator`` regex and drop empty tokens."""
    return array_remove(split(text, separator), "")


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens. Skips the regex if the only whitespace is spaces and line feeds."""

    def normalize_whitespace(value: Column) -> Column:
        single_line = replace(value, lit("\n"), lit(" "))
        return when(
            contains_any(value, "\t\v\f\r"), regexp_replace(value, r"[\t-\r]", " ")
        ).otherwise(single_line)

    return split_non_empty(let(text, normalize_whitespace), " ")


def shingle_hashes(items: Column, length: int) -> Column:
    """Return a 64-bit hash for each shingle of ``length`` consecutive items."""

    def hash_shingles(tokens: Column) -> Column:
        starts = when(
            size(tokens) >= length, sequence(lit(0), size(tokens) - length)
        ).otherwise(array())
        return transform(
            starts,
            lambda i: xxhash64(tokens[i], *[tokens[i + j] for j in range(1, length)]),
        )

    return let(items, hash_shingles)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Return the sum of an array's elements, or 0 for an empty array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in a non-empty ascending array, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, next_count - 1) < value, next_count).otherwise(
            count
        )

    highest_bit = F.length(F.bin(size(sorted_values))) - 1
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)
