"""Order MinHash (Marçais et al., 2019): text fingerprints whose similarity decreases with edit distance.

A text is treated as a sequence of k-mers, each tagged with its occurrence index. Each fingerprint coordinate selects the
first few tagged k-mers under a random permutation, restores their text order and hashes that tuple. Unlike plain
MinHash, this is sensitive to repetition and reordered passages. Everything is implemented as column expressions.

The permutations are derived from one hash per k-mer, which determines a home bucket (a coordinate) and a stride. Each
coordinate ranks k-mers by the number of strides from their home bucket to it, then by hash. Except in short texts, a
coordinate's own bucket contains enough k-mers, so a single sort serves all coordinates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat_ws,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.expressions import (
    count_below,
    let,
    shingle_hashes,
    text_or_empty,
    split_on_whitespace,
)

HASH_BITS = 32
POSITION_BITS = 31
HEX_DIGITS = HASH_BITS // 4


def by_words(text: Column) -> Column:
    """Tokenize into words. Each kana and ideograph is its own token, since those scripts do not use spaces."""

    def pad_cjk_characters(value: Column) -> Column:
        is_ascii = length(value) == octet_length(value)
        return when(is_ascii, value).otherwise(
            regexp_replace(value, r"[\u3040-\u9FFF]", " $0 ")
        )

    return split_on_whitespace(let(text, pad_cjk_characters))


def by_characters(text: Column) -> Column:
    """Tokenize into code points. Suited to short texts; use with a larger ``k``."""
    return regexp_extract_all(text, lit("(?s)."), 0)


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``coordinates`` tuples of ``tuple_size`` k-mers. A k-mer is ``k`` consecutive tokens from ``units``."""

    k: int = 2
    tuple_size: int = 2
    coordinates: int = 32
    units: Callable[[Column], Column] = by_words

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size) < 1 or self.coordinates.bit_count() != 1:
            raise ValueError(
                "k and tuple_size must be positive, and coordinates a power of two"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return eight hex digits per coordinate. A text with fewer than ``k`` tokens, even zero, is a single k-mer."""
        kmers = let(
            self.units(text),
            lambda tokens: when(
                size(tokens) >= self.k, shingle_hashes(tokens, self.k)
            ).otherwise(array(xxhash64(tokens))),
        )
        tagged_kmers = let(
            sort_array(transform(kmers, _pack_hash_and_position)),
            _hash_with_occurrence_index,
        )
        coordinate_ids = sequence(lit(0), lit(self.coordinates - 1).cast("long"))

        def hash_coordinates(entries: Column) -> Column:
            return transform(
                coordinate_ids,
                lambda coordinate: _digest(self._first_entries(entries, coordinate)),
            )

        return lower(concat_ws("", let(sort_array(tagged_kmers), hash_coordinates)))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint coordinates: 1 for identical texts, about 0 for unrelated ones."""
        starts = sequence(lit(1), lit(self.coordinates * HEX_DIGITS), lit(HEX_DIGITS))
        width = lit(HEX_DIGITS)

        def find_matching_coordinates(pair: Column) -> Column:
            return F.filter(
                starts,
                lambda start: pair[0].substr(start, width)
                == pair[1].substr(start, width),
            )

        return (
            size(let(array(left, right), find_matching_coordinates)) / self.coordinates
        )

    def _first_entries(self, entries: Column, coordinate: Column) -> Column:
        """Return the first ``tuple_size`` entries under the coordinate's permutation."""
        bucket_shift = POSITION_BITS + HASH_BITS - (self.coordinates.bit_length() - 1)

        def home_bucket(entry: Column) -> Column:
            return shiftright(entry, bucket_shift)

        def sort_key(entry: Column) -> Column:
            odd_stride = shiftright(entry, POSITION_BITS).bitwiseOR(1)
            strides = pmod(
                (coordinate - home_bucket(entry)) * odd_stride, lit(self.coordinates)
            )
            return struct(strides.alias("strides"), entry.alias("entry"))

        def select_entries(candidates: Column) -> Column:
            ranked = F.slice(
                sort_array(transform(entries, sort_key)), 1, self.tuple_size
            )["entry"]
            return when(
                home_bucket(get(candidates, self.tuple_size - 1)) == coordinate,
                candidates,
            ).otherwise(ranked)

        bucket_start = count_below(entries, shiftleft(coordinate, bucket_shift))
        return let(F.slice(entries, bucket_start + 1, self.tuple_size), select_entries)


def fingerprint_documents(
    documents: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each (``doc_id``, ``text``) row, including duplicates and null ids.

    Identical texts have identical fingerprints, and the fingerprint length does not depend on the text length. Null and
    empty texts have the same fingerprint.
    """
    return documents.select(
        "doc_id", scheme.fingerprint(text_or_empty()).alias("fingerprint")
    )


def _pack_hash_and_position(hashed: Column, place: Column) -> Column:
    """Pack a hash and a text position into one non-negative long that sorts by hash, then by position."""
    return shiftleft(shiftrightunsigned(hashed, 64 - HASH_BITS), POSITION_BITS) + place


def _place(entry: Column) -> Column:
    return entry.bitwiseAND((1 << POSITION_BITS) - 1)


def _hash_with_occurrence_index(entries: Column) -> Column:
    """Rehash each k-mer with its occurrence index. Relies on earlier occurrences sorting immediately before it."""

    def rehash(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(-1 << POSITION_BITS)
        is_repeat = get(entries, index - 1) >= kmer
        occurrence_index = call_function(
            "if", is_repeat, index - count_below(entries, kmer), lit(0)
        )
        return _pack_hash_and_position(xxhash64(kmer + occurrence_index), _place(entry))

    return transform(entries, rehash)


def _digest(entries: Column) -> Column:
    """Hash the tagged k-mers in text order and return the result as a hex string."""
    keyed_by_position = transform(
        entries,
        lambda entry: shiftleft(_place(entry), HASH_BITS)
        + shiftright(entry, POSITION_BITS),
    )
    ordered_hashes = transform(
        sort_array(keyed_by_position),
        lambda entry: entry.bitwiseAND((1 << HASH_BITS) - 1),
    )
    return lpad(
        F.hex(shiftrightunsigned(xxhash64(ordered_hashes), 64 - HASH_BITS)),
        HEX_DIGITS,
        "0",
    )
