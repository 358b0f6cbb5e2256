"""A blocked Bloom filter made of built-in functions, used to prefilter the large side of a join before the shuffle.

The filter is a table of 64-bit words, and all bits of a key are in one word (Putze, Sanders and Singler, 2007). Testing a
row therefore takes a single lookup in a broadcast table of at most ``WORDS`` rows, regardless of the number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The false positive rate is about 0.5% with one million keys and 20% with ten million.
WORDS = 1 << 19


def prefilter_by_join_key(
    rows: DataFrame, build_side: DataFrame, *key: Column | str
) -> DataFrame:
    """Return all ``rows`` whose ``key`` occurs in ``build_side``, plus false positives that the join must still drop."""
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 12), lit(WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    ]
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    bloom = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(first_mask.bitwiseOR(second_mask)).alias("_bits")
    )
    has_first_bit, has_second_bit = (
        bit_get("_bits", pos) == 1 for pos in bit_positions
    )
    return rows.join(
        broadcast(bloom),
        (word_index == col("_word")) & has_first_bit & has_second_bit,
        "left_semi",
    )
