"""Find all word pairs at edit distance 1, using an inverted index of variable-length grams.

1. Count substrings across all words. The frequent ones form the gram dictionary.
2. Index every word under each of its grams. As a query, each word probes two posting lists: those of the rarest two
   grams that no single edit can both affect, so every word at edit distance 1 is in at least one of them.
3. For each posting list and its queries, merge the posting lists of the queries' other grams as bitsets. An indexed word
   remains a candidate if its missing grams fall within the range that one edit to the query word can affect.
4. Verify the remaining candidates character by character.

A long posting list and its queries are split into blocks, and each pair of blocks is processed as a separate tile. Only
verified pairs are materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.staging import stage
from shelfwise.llm.variable_grams import (
    NUM_BOUNDARY_MARKERS,
    GramDictionary,
    InvertedIndex,
    distinct_per_word,
    to_padded_code_points,
    one_edit_apart,
    substring_keys,
)
from shelfwise.operators.tiles import hash_block
from shelfwise.session import wide_partitions

# Target sizes in characters: per gram decomposition task, per posting list block, and per group of tiles.
CHARS_PER_TASK = 5_000_000
BLOCK_LETTERS = 250_000
GROUP_LETTERS = 750_000
# Maximum indexed words per bitset (fewer for long words), and the number of characters merged at a time.
STRIP_WORDS = 512
STRIP_LETTERS = 32_768
LISTED, LEFT, RIGHT = 0, 1, 2
PAIR_SCHEMA = pa.schema(
    [
        ("word", pa.string()),
        ("n", pa.int64()),
        ("other", pa.string()),
        ("other_n", pa.int64()),
    ]
)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class GramSettings:
    """Grams are extended from ``shortest`` to ``longest`` characters while they occur in more than ``frequent`` words.

    That threshold is raised as needed to cap the dictionary at ``most_grams`` entries of 16 bytes each. These
    settings affect performance only, never the resulting pairs.
    """

    shortest: int = 2
    longest: int = 7
    frequent: int = 64
    most_grams: int = 1_000_000


def find_near_pairs(
    words: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as materialized (word, n, other, other_n) rows.

    ``words`` must contain distinct, already materialized (word, n) rows.
    """
    spark = words.sparkSession
    total_chars = (
        words.agg(F.sum(F.length("word") + NUM_BOUNDARY_MARKERS)).first()[0] or 0
    )
    repartitioned = words.repartition(
        max(wide_partitions(spark), math.ceil(total_chars / CHARS_PER_TASK)), "word"
    )
    words = stage(
        repartitioned.select(monotonically_increasing_id().alias("id"), "word", "n")
    )
    # Unlike task closures, broadcasts do not ship class definitions, so broadcast only the dictionary's fields.
    shared = spark.sparkContext.broadcast(
        vars(fit_dictionary(words, total_chars, settings))
    )
    try:
        tiles = stage(_assign_tiles(words, shared))
        num_groups = math.ceil(
            (tiles.agg(F.sum(col("width") + NUM_BOUNDARY_MARKERS)).first()[0] or 0)
            / GROUP_LETTERS
        )
        num_tasks = max(wide_partitions(spark), num_groups)
        joined = (
            tiles.hint("merge")
            .join(words, "id")
            .withColumn("group", hash_block("tile", num_tasks).cast("int"))
        )
        grouped = joined.repartitionById(num_tasks, "group").groupBy("group")
        return stage(
            grouped.applyInArrow(
                lambda rows: _search_tiles(rows, shared), from_arrow_schema(PAIR_SCHEMA)
            )
        )
    finally:
        shared.destroy()


def fit_dictionary(
    words: DataFrame, total_chars: int, settings: GramSettings
) -> GramDictionary:
    """Build a dictionary of the substrings that occur in many words. ``total_chars`` includes the boundary markers."""

    def count_substrings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, code_points, width in _group_by_length(batches):
            for keys in substring_keys(code_points, width, settings.longest):
                yield pa.record_batch(
                    list(np.unique_counts(distinct_per_word(keys)[1])), ["key", "words"]
                )

    # The counts sum to at most max_total, so fewer than most_grams of them can exceed the threshold.
    max_total = 2 * total_chars * settings.longest
    threshold = max(settings.frequent, math.ceil(max_total / settings.most_grams))
    counts = (
        words.mapInArrow(count_substrings, "key long, words long")
        .groupBy("key")
        .agg(F.sum("words").alias("words"))
    )
    frequent = counts.where(col("words") > threshold).toArrow().sort_by("key")
    return GramDictionary(
        frequent["key"].to_numpy(),
        frequent["words"].to_numpy(),
        settings.shortest,
        settings.longest,
    )


def _group_by_length(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (ids, code points, width) for words of equal length: at that length, and at length + 1 to match longer words."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            group = batch.filter(lengths == length)
            code_points = to_padded_code_points(group["word"].to_pylist())
            for width in (length, length + 1):
                yield group["id"].to_numpy(), code_points, width


def _emit_index_entries(
    batches: Batches, shared: Broadcast, searching: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each posting list that a word is indexed in or, if ``searching``, that it probes."""
    dictionary = GramDictionary(**shared.value)

    def to_batch(
        ids: np.ndarray,
        keys: np.ndarray,
        width: int,
        role: int,
        split: np.ndarray | int,
    ) -> pa.RecordBatch:
        num_blocks = (
            dictionary.frequency(keys) * (width + NUM_BOUNDARY_MARKERS) // BLOCK_LETTERS
            + 1
        )
        columns = np.array(
            np.broadcast_arrays(ids, keys, num_blocks, width, role, split)
        )
        return pa.record_batch(
            list(columns), ["id", "key", "blocks", "width", "role", "divide"]
        )

    for ids, code_points, width in _group_by_length(batches):
        if not searching:
            grams = dictionary.decompose(code_points, width)
            word_indices, keys = distinct_per_word(grams.keys[:, grams.lead :])
            yield to_batch(ids[word_indices], keys, width, LISTED, 0)
        elif 0 < width == code_points.shape[1] - NUM_BOUNDARY_MARKERS:
            left_keys, right_keys, split = dictionary.rarest_pair(
                dictionary.decompose(code_points, width)
            )
            yield to_batch(ids, left_keys, width, LEFT, split)
            yield to_batch(ids, right_keys, width, RIGHT, split)


def _assign_tiles(words: DataFrame, shared: Broadcast) -> DataFrame:
    """Return (tile, id, width, role, divide) rows. A tile pairs one posting list block with one block of its queries."""
    schema = "id long, key long, blocks long, width long, role long, divide long"
    postings, queries = (
        words.mapInArrow(
            partial(_emit_index_entries, shared=shared, searching=searching), schema
        )
        for searching in (False, True)
    )
    word_block = hash_block("id", col("blocks"))
    join_keys = ["key", "width", "block"]
    queries = queries.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    queries = stage(queries.withColumn("tile", xxhash64(*join_keys, word_block)))
    # Force a sort-merge join: Spark estimates the postings to be as small as the staged words and would broadcast
    # them, although they have a row per character.
    postings = postings.withColumn("block", word_block).hint("merge")
    postings = postings.join(queries.select(*join_keys, "tile").distinct(), join_keys)
    return postings.unionByName(queries).select("tile", "id", "width", "role", "divide")


def _search_tiles(rows: pa.Table, shared: Broadcast) -> pa.Table:
    """Return the word pairs at edit distance 1 within a group of tiles."""
    dictionary = GramDictionary(**shared.value)
    rows = rows.sort_by("tile")
    results = [PAIR_SCHEMA.empty_table()]
    for width in pc.unique(rows["width"]).to_pylist():
        group = rows.filter(pc.field("width") == width)
        queries = group.filter(pc.field("role") != LISTED)
        for length in (width, width - 1):
            postings = group.filter(
                (pc.field("role") == LISTED)
                & (pc.utf8_length(pc.field("word")) == length)
            )
            if len(postings):
                query_idx, posting_idx = _find_near_pair_indices(
                    queries, postings, width, dictionary
                )
                sides = queries.select(["word", "n"]).take(query_idx), postings.select(
                    ["word", "n"]
                ).take(posting_idx)
                results.append(
                    pa.table([*sides[0].columns, *sides[1].columns], schema=PAIR_SCHEMA)
                )
    return pa.concat_tables(results)


def _find_near_pair_indices(
    queries: pa.Table, postings: pa.Table, width: int, dictionary: GramDictionary
) -> np.ndarray:
    """Return the row indices of pairs at edit distance 1. Each table must be sorted by tile and have one word length."""
    query_chars, posting_chars = (
        to_padded_code_points(side["word"].to_pylist()) for side in (queries, postings)
    )
    grams = dictionary.decompose(query_chars, width)
    posting_keys = dictionary.decompose(posting_chars, width).keys
    first_affected, end_affected = grams.affected()
    tiles, ids, roles, splits = (
        queries[name].to_numpy() for name in ("tile", "id", "role", "divide")
    )
    posting_tiles = postings["tile"].to_numpy()
    posting_ids = postings["id"].to_numpy()
    chunk_size = max(1, STRIP_LETTERS // query_chars.shape[1])
    results = [np.empty((2, 0), np.int64)]
    for start in range(0, len(postings), min(chunk_size, STRIP_WORDS)):
        strip = slice(start, start + min(chunk_size, STRIP_WORDS))
        index = InvertedIndex(posting_keys[strip])
        low = tiles.searchsorted(posting_tiles[strip][0])
        high = tiles.searchsorted(posting_tiles[strip][-1], "right")
        for offset in range(low, high, chunk_size):
            chunk = slice(offset, min(offset + chunk_size, high))
            i, j = index.merge(
                grams.keys[chunk], first_affected[chunk], end_affected[chunk]
            )
            i, j = i + offset, j + start
            is_match, edit_position = one_edit_apart(query_chars[i], posting_chars[j])
            # Deduplicate: a pair can appear in both posting lists, and words of equal length probe for each other.
            is_canonical = (tiles[i] == posting_tiles[j]) & (
                (edit_position >= splits[i]) == (roles[i] == LEFT)
            )
            is_canonical &= (ids[i] < posting_ids[j]) | (
                posting_chars.shape[1] < query_chars.shape[1]
            )
            results.append(np.array([i, j])[:, is_match & is_canonical])
    return np.hstack(results)
