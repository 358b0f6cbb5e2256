"""Find the ranges in which documents repeat earlier documents by shuffling window hashes.

This step only generates candidates: it determines which text ranges must be compared. Windows are shuffled as packed
arrays. Each chunk of texts is first deduplicated locally and emits a window only for the earliest document containing
it. A passage found in a third of all documents therefore costs one entry per chunk, and its copies are matched against
many different source documents.

A chunk is never split into more than ``FAN_OUT`` rows. With more partitions than that, the shuffle has several levels:
records go to some partition in the target range, which combines them with others and forwards them to narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length

from shelfwise.llm.byte_planes import to_byte_planes, from_byte_planes
from shelfwise.llm.text_arrays import (
    chunks,
    mix64,
    ngram_hashes,
    indices_within_groups,
    split_words,
    word_hashes,
)
from shelfwise.session import wide_partitions

# Windows per segment. A range never crosses a segment boundary, which bounds its size even in a very long text.
SEGMENT = 1024
CHUNK_BYTES = 4 << 20
TEXT_BYTES_PER_PART = 8 << 20
PENDING_RECORDS = 2_000_000
# One shuffle level handles 64 GB of text, and two handle 512 TB.
FAN_OUT = 8192
SHUFFLE_SCHEMA = "part int, packed binary, matches binary"

WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
MATCH_COLUMNS = ("doc_id", "first", "last", "source_id", "source_first", "source_last")
MATCH_DTYPE = np.dtype(
    [(name, "<i8" if name.endswith("id") else "<i4") for name in MATCH_COLUMNS]
)


def find_repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return ``MATCH_COLUMNS`` rows pairing a document's windows ``first`` to ``last`` with an earlier source range.

    Every window that also occurs in a document with a smaller id lies in a range whose source range also contains it.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_PART),
        wide_partitions(texts.sparkSession),
    )
    first_span, *remaining_spans = _shuffle_level_spans(num_partitions)
    windows_df = texts.mapInArrow(
        lambda batches: _partition_windows(batches, window, num_partitions, first_span),
        SHUFFLE_SCHEMA,
    )
    for span in remaining_spans:
        windows_df = _reshuffle(windows_df, WINDOW_DTYPE, num_partitions, span)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _find_partition_matches(batches):
            yield from _pack_by_partition(
                matches, np.empty(0, MATCH_DTYPE), num_partitions, first_span
            )

    matches_df = windows_df.groupBy("part").applyInArrow(
        match_partition, SHUFFLE_SCHEMA
    )
    for span in remaining_spans:
        matches_df = _reshuffle(matches_df, MATCH_DTYPE, num_partitions, span)
    return matches_df.groupBy("part").applyInArrow(
        _merge_partition_matches, ", ".join(f"{name} long" for name in MATCH_COLUMNS)
    )


def segment_index(place: str) -> Column:
    """Return the index of the segment containing the window start position in column ``place``."""
    return floor(col(place) / SEGMENT)


def _shuffle_level_spans(num_partitions: int) -> list[int]:
    """Return the width of the partition range a record is routed to at each shuffle level. The last width is 1."""
    spans = [1]
    while spans[0] * FAN_OUT < num_partitions:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _partition_windows(
    batches: Iterable[pa.RecordBatch], window: int, num_partitions: int, span: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's unmatched windows, partitioned by hash, along with the matches found within the chunk."""
    for chunk in chunks(batches, CHUNK_BYTES):
        yield from _pack_by_partition(
            *_settle(_hash_windows(chunk, window)), num_partitions, span
        )


def _reshuffle(
    packed_df: DataFrame, kind: np.dtype, num_partitions: int, span: int
) -> DataFrame:
    """Route each partition's records to the range of ``span`` partitions that contains their target partition."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, passthrough_matches in _unpack_in_chunks(batches, kind):
            yield from _pack_by_partition(
                records, passthrough_matches, num_partitions, span
            )

    return packed_df.groupBy("part").applyInArrow(repack, SHUFFLE_SCHEMA)


def _pack_by_partition(
    records: np.ndarray, passthrough_matches: np.ndarray, num_partitions: int, span: int
) -> Iterator[pa.RecordBatch]:
    """Pack records into one row per non-empty range of ``span`` partitions, keyed by window hash or match ``doc_id``.

    A salt selects the partition within each range. ``passthrough_matches`` are already resolved and are attached to one
    of the rows.
    """
    if not len(records):
        return
    doc_ids = records["doc_id"].astype(np.uint64)
    hashes = records["hash"] if records.dtype == WINDOW_DTYPE else mix64(doc_ids)
    range_ids = (hashes % np.uint64(num_partitions) // np.uint64(span)).astype(
        np.min_scalar_type(num_partitions // span)
    )
    order = np.argsort(range_ids, kind="stable")
    group_starts = np.flatnonzero(_group_boundaries(range_ids[order]))
    range_starts = range_ids[order[group_starts]].astype(np.int64) * span
    salt = int(mix64(hashes[:1] + doc_ids.sum())[0] >> 1)
    packed = [
        to_byte_planes(group)
        for group in np.split(records.take(order), group_starts)[1:]
    ]
    matches = [b""] * len(group_starts)
    matches[salt % len(group_starts)] = to_byte_planes(passthrough_matches)
    partition_ids = range_starts + salt % np.minimum(
        span, num_partitions - range_starts
    )
    yield pa.record_batch(
        {"part": partition_ids.astype(np.int32), "packed": packed, "matches": matches}
    )


def _unpack_in_chunks(
    batches: Iterable[pa.RecordBatch], kind: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack a partition's rows into records and passthrough matches, in chunks of bounded size."""
    record_buffer = []
    match_buffer = []
    num_buffered = 0
    for batch in batches:
        for packed, matches in zip(batch["packed"], batch["matches"]):
            record_buffer.append(from_byte_planes(packed.as_buffer(), kind))
            match_buffer.append(from_byte_planes(matches.as_buffer(), MATCH_DTYPE))
            num_buffered += len(record_buffer[-1]) + len(match_buffer[-1])
            if num_buffered > PENDING_RECORDS:
                yield _concat_and_clear(record_buffer), _concat_and_clear(match_buffer)
                num_buffered = 0
    if record_buffer:
        yield _concat_and_clear(record_buffer), _concat_and_clear(match_buffer)


def _concat_and_clear(arrays: list[np.ndarray]) -> np.ndarray:
    concatenated = np.concatenate(arrays)
    arrays.clear()
    return concatenated


def _find_partition_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the matches in one hash partition, deduplicating incrementally so only distinct windows stay in memory."""
    unmatched = None
    for windows, passthrough_matches in _unpack_in_chunks(batches, WINDOW_DTYPE):
        unmatched, new_matches = _settle(
            windows if unmatched is None else np.concatenate([unmatched, windows])
        )
        yield np.concatenate([new_matches, passthrough_matches])


def _merge_partition_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the partial matches from all hash partitions into the final matches for this partition's documents."""
    merged = np.empty(0, MATCH_DTYPE)
    for batch in batches:
        partial_matches = [
            from_byte_planes(packed.as_buffer(), MATCH_DTYPE)
            for packed in batch["packed"]
        ]
        merged = _merge_by_segment_pair(np.concatenate([merged, *partial_matches]))
    yield pa.record_batch(
        {name: merged[name].astype(np.int64) for name in MATCH_COLUMNS}
    )


def _hash_windows(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    words = split_words(chunk["text"])
    hashes, rows = ngram_hashes(word_hashes(words), words.rows, window)
    windows = np.empty(len(hashes), WINDOW_DTYPE)
    windows["hash"], windows["doc_id"] = hashes, chunk["doc_id"].to_numpy()[rows]
    windows["start"] = indices_within_groups(np.bincount(rows))
    return windows


def _settle(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate windows across documents, returning the unmatched windows and the matches for all the others.

    Unmatched windows may still occur in an earlier document outside this input.
    """
    sorted_hashes = np.sort(windows["hash"])
    prefix_has_duplicate = np.zeros(1 << 22, bool)
    prefix_has_duplicate[
        sorted_hashes[~_group_boundaries(sorted_hashes)] >> np.uint64(42)
    ] = True
    is_candidate = prefix_has_duplicate[windows["hash"] >> np.uint64(42)]

    candidates = windows.compress(is_candidate)
    candidates = candidates.take(
        np.lexsort((candidates["start"], candidates["doc_id"], candidates["hash"]))
    )
    # Keep only a window's first and last occurrence per segment: a range that covers both also covers those in between.
    is_first_in_segment = _group_boundaries(
        candidates["hash"], candidates["doc_id"], candidates["start"] // SEGMENT
    )
    candidates = candidates.compress(
        is_first_in_segment | np.roll(is_first_in_segment, -1)
    )
    is_first_for_hash = _group_boundaries(candidates["hash"])
    sources = candidates.compress(is_first_for_hash).take(
        np.cumsum(is_first_for_hash) - 1
    )
    is_duplicate = candidates["doc_id"] > sources["doc_id"]
    unmatched = np.concatenate(
        [windows.compress(~is_candidate), candidates.compress(~is_duplicate)]
    )
    columns = [
        side[name][is_duplicate]
        for side in (candidates, sources)
        for name in ("doc_id", "start", "start")
    ]
    return unmatched, _merge_by_segment_pair(
        np.asarray(np.rec.fromarrays(columns, MATCH_DTYPE))
    )


def _merge_by_segment_pair(matches: np.ndarray) -> np.ndarray:
    """Merge the matches of each (document segment, source segment) pair into one match that covers them all."""
    keys = [
        matches["source_first"] // SEGMENT,
        matches["source_id"],
        matches["first"] // SEGMENT,
        matches["doc_id"],
    ]
    order = np.lexsort(keys)
    group_starts = np.flatnonzero(_group_boundaries(*(key[order] for key in keys)))
    merged = matches.take(order[group_starts])
    for name, reducer in (("first", np.minimum), ("last", np.maximum)):
        for column in (name, f"source_{name}"):
            merged[column] = reducer.reduceat(matches[column][order], group_starts)
    return merged


def _group_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a group: the first row, and any that differs from the previous row."""
    is_boundary = np.ones(len(columns[0]), bool)
    is_boundary[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_boundary
