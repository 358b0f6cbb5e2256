"""Substring deduplication: remove every long run of words that also occurs in a document with a smaller id.

The passages that other documents repeat form the reference set. It is partitioned into shards of bounded size, and
executors build one suffix automaton per shard. Candidate passages are streamed through the automata that contain their
sources, and the matching statistics give the exact spans, based on the words rather than their hashes. Candidate
generation in :mod:`shelfwise.llm.shared_windows` avoids streaming every document through every shard, which would be
quadratic in the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.llm.expressions import let, text_or_empty, split_on_whitespace
from shelfwise.llm.shared_windows import find_repeated_ranges, segment_index
from shelfwise.llm.staging import broadcast_if_small, fits_broadcast, stage
from shelfwise.llm.suffix_automaton import (
    AUTOMATON_COLUMNS,
    MAX_BYTES_PER_WORD,
    SuffixAutomaton,
    build_automaton,
    find_maximal_spans,
)
from shelfwise.operators.lookup import salted_join_with_counts
from shelfwise.operators.tiles import hash_block

SHARD_WORDS = 100_000
BATCH_WORDS = 400_000
# Sentinel batch number for passages in the reference set.
REFERENCE = -1

SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "version", "start", "end")]
)


def remove_repeated_spans(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from each ``text`` the runs of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed word ranges, end exclusive) and
    ``text`` (the remaining words joined by single spaces). Runs are matched against the original input, so the first
    occurrence is always kept, as are repeats within one document. Null and empty texts have no words. Rows that share
    an id are not deduplicated against each other, and each gets the result for its own text. Rows with a null id are
    excluded from matching and keep all their words. Very long texts are compared in full, in overlapping ranges.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts_with_id = texts.dropna(subset="doc_id")
    requests = stage(
        _build_passage_requests(
            stage(find_repeated_ranges(texts_with_id, min_words)), min_words
        )
    )
    spans = stage(
        _find_matched_spans(
            stage(_extract_passages(texts_with_id, requests)), min_words
        )
    )

    annotated = texts.withColumn("version", xxhash64("text"))
    annotated = annotated.join(
        _collect_per_document(spans, "spans"), ["doc_id", "version"], "left"
    )
    deduplicated = let(
        split_on_whitespace(col("text")),
        lambda words: _remove_spans(words, coalesce("spans", array())),
    )
    return annotated.select("doc_id", inline(array(deduplicated)))


def _collect_per_document(table: DataFrame, array_col: str) -> DataFrame:
    """Prepare a staged table for joining to the texts, broadcasting it if small enough.

    ``array_col`` names the column that holds an array of small entries per document.
    """
    return broadcast_if_small(
        table, table.agg(F.sum(64 + 40 * size(array_col))).first()[0] or 0
    )


def _build_passage_requests(matches: DataFrame, window: int) -> DataFrame:
    """Return the word ranges to extract per ``doc_id``, as ``stretches`` of (shard, batch, start, length)."""

    def range_aggregates(first_col: str, last_col: str) -> list[Column]:
        return [
            F.min(first_col).alias("start"),
            (F.max(last_col) - F.min(first_col) + window).alias("length"),
        ]

    sources = matches.groupBy(
        col("source_id").alias("doc_id"), segment_index("source_first").alias("segment")
    )
    sources = stage(sources.agg(*range_aggregates("source_first", "source_last")))
    num_shards = math.ceil((sources.agg(F.sum("length")).first()[0] or 1) / SHARD_WORDS)
    reference = sources.withColumns(
        {
            "shard": hash_block(xxhash64("doc_id", "segment"), num_shards),
            "batch": lit(REFERENCE),
        }
    )

    shard = hash_block(
        xxhash64("source_id", segment_index("source_first")), num_shards
    ).alias("shard")
    probes = matches.groupBy("doc_id", segment_index("first").alias("segment"), shard)
    probes = stage(probes.agg(*range_aggregates("first", "last")))
    num_batches = ceil(F.sum("length") / BATCH_WORDS).alias("batches")
    shard_stats = stage(
        probes.groupBy("shard").agg(count("*").alias("count"), num_batches)
    )
    probes = salted_join_with_counts(
        probes, shard_stats, ["shard"], "doc_id", shard_stats
    )
    probes = probes.withColumn(
        "batch", hash_block(xxhash64("doc_id", "start"), col("batches"))
    )

    request_struct = struct(
        *[
            col(name).cast("int").alias(name)
            for name in ("shard", "batch", "start", "length")
        ]
    )
    requests = reference.unionByName(probes.select(*reference.columns))
    return requests.groupBy("doc_id").agg(
        collect_list(request_struct).alias("stretches")
    )


def _extract_passages(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested ranges with their text. ``version`` distinguishes different texts that share an id."""
    requested_docs = texts.join(
        _collect_per_document(requests, "stretches"), "doc_id"
    ).select(
        "doc_id",
        xxhash64("text").alias("version"),
        split_on_whitespace(col("text")).alias("words"),
        "stretches",
    )
    text = concat_ws(" ", F.slice("words", col("start") + 1, col("length"))).cast(
        "binary"
    )
    return (
        requested_docs.select("doc_id", "version", "words", inline("stretches"))
        .withColumn("text", text)
        .drop("words")
    )


def _find_matched_spans(passages: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted, disjoint ``spans`` covered by matches of at least ``min_words``, per ``doc_id`` and ``version``.

    The automata are broadcast if the upper bound on their size allows. Otherwise, each one is replicated only to the
    batches of its shard.
    """
    is_reference = col("batch") == REFERENCE
    reference_passages = collect_set(
        when(is_reference, struct("doc_id", "text"))
    ).alias("passages")
    shards = passages.groupBy("shard").agg(
        F.max("batch").alias("last_batch"), reference_passages
    )
    schema_fields = [
        "shard int",
        "last_batch int",
        *(f"{name} binary" for name in AUTOMATON_COLUMNS),
    ]
    automata = shards.mapInArrow(_build_automata, ", ".join(schema_fields))
    probe_passages = collect_set(struct("doc_id", "version", "start", "text")).alias(
        "passages"
    )
    probe_batches = (
        passages.filter(~is_reference).groupBy("shard", "batch").agg(probe_passages)
    )

    max_bytes = F.sum(col("length") * MAX_BYTES_PER_WORD + length("text"))
    if fits_broadcast(passages.filter(is_reference).agg(max_bytes).first()[0] or 0):
        joined = probe_batches.join(broadcast(automata), "shard")
    else:
        replicated_automata = automata.withColumn(
            "batch", explode(sequence(lit(0), "last_batch"))
        )
        joined = probe_batches.join(
            replicated_automata.hint("merge"), ["shard", "batch"]
        )
    spans = joined.mapInArrow(
        lambda batches: _match_passages(batches, min_words),
        ", ".join(f"{name} long" for name in SPAN_SCHEMA.names),
    )
    bounds = [
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    ]
    # Merge overlapping spans: with starts and ends sorted independently, a gap is where the next start exceeds an end.
    starts, ends = col("starts"), col("ends")
    merged = zip_with(
        F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))),
        F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        ),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        spans.groupBy("doc_id", "version")
        .agg(*bounds)
        .select("doc_id", "version", merged.alias("spans"))
    )


def _build_automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        automaton = build_automaton(
            (passage["doc_id"], passage["text"]) for passage in row.pop("passages")
        )
        shard_columns = {
            name: pa.array([value], pa.int32()) for name, value in row.items()
        }
        yield pa.record_batch(
            shard_columns | {name: [data] for name, data in automaton.items()}
        )


def _match_passages(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        automaton = SuffixAutomaton(*(row[name] for name in AUTOMATON_COLUMNS))
        spans = []
        for passage in row["passages"]:
            statistics = automaton.matching_statistics(
                passage["text"], passage["doc_id"]
            )
            offset = passage["start"]
            for start, end in find_maximal_spans(statistics, min_words):
                spans.append({**passage, "start": offset + start, "end": offset + end})
        yield pa.RecordBatch.from_pylist(spans, SPAN_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting one at a time because rows are large."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _remove_spans(words: Column, spans: Column) -> Column:
    kept_slices = zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(size(words))),
        lambda prev_end, next_start: F.slice(
            words, prev_end + 1, next_start - prev_end
        ),
    )
    return let(
        flatten(kept_slices),
        lambda kept_words: struct(
            size(words).cast("long").alias("n_words"),
            (size(words) - size(kept_words)).cast("long").alias("n_removed"),
            spans.alias("spans"),
            concat_ws(" ", kept_words).alias("text"),
        ),
    )
