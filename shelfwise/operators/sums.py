"""Element-wise sums of arrays computed by tasks, such as histograms or matrices, stored as raw bytes in ``sums``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.functions.arrays import (
    flatten_values,
    from_row_bytes,
    list_lengths,
    to_row_bytes,
)
from shelfwise.session import wide_partitions

# Partial sums from up to this many tasks are collected directly; beyond that, executors aggregate them first.
DIRECT_TASKS = 32
CHUNK_BYTES = 2 << 20
# In a loop of short jobs, there is one reducer for this many map tasks.
TASKS_PER_REDUCER = 4


def sum_arrays_by_key(terms: DataFrame, keys: list[str], dtype=np.float64) -> DataFrame:
    """Return one row per key with the sum of its arrays. Terms are streamed, so a key may have any number of them.

    A row with a non-empty ``scales`` list represents several terms: its array multiplied by each scale factor.
    """
    has_scales = "scales" in terms.columns
    output_schema = terms.select(*keys, "sums").schema
    terms = terms.select(*output_schema.names, *["scales"] * has_scales)
    arrow_schema = to_arrow_schema(output_schema)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch, totals in _sum_sorted_batches(batches, keys, dtype):
            yield pa.record_batch(
                [*key_batch.columns, to_row_bytes(totals.astype(dtype))],
                schema=arrow_schema,
            )

    sorted_df = terms.repartition(
        wide_partitions(terms.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(sum_partition, output_schema)


def _sum_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str], dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield keys and their float64 totals from rows sorted by key. A chunk's last key carries over to the next one."""
    last_key, last_total = None, None
    for rows in (
        chunk for batch in batches for chunk in _split_into_uniform_chunks(batch)
    ):
        key_batch, terms = rows.select(keys), from_row_bytes(rows["sums"], dtype)
        is_group_start = np.r_[
            True, np.any([_change_mask(column) for column in key_batch.columns], axis=0)
        ]
        starts = np.flatnonzero(is_group_start)
        key_batch = key_batch.take(starts)
        if "scales" in rows.schema.names:
            lengths = list_lengths(rows["scales"])
            repeats = np.maximum(lengths, 1)
            scales = np.ones(repeats.sum(), dtype)
            scales[np.repeat(lengths > 0, repeats)] = flatten_values(rows["scales"])
            terms = np.repeat(terms, repeats, axis=0) * scales[:, None]
            starts = (repeats.cumsum() - repeats)[starts]
        totals = np.zeros((len(starts), terms.shape[1]))
        counts = np.diff(starts, append=len(terms))
        if last_key is not None and last_key.equals(key_batch.slice(0, 1)):
            totals[0] = last_total
        elif last_key is not None:
            yield last_key, last_total[None]
        for offset in range(counts.max()):
            active_groups = np.flatnonzero(counts > offset)
            totals[active_groups] += terms[starts[active_groups] + offset]
        if len(totals) > 1:
            yield key_batch.slice(0, len(totals) - 1), totals[:-1]
        last_key = key_batch.slice(len(totals) - 1)
        last_total = totals[-1]
    if last_key is not None:
        yield last_key, last_total[None]


def _change_mask(column: pa.Array) -> np.ndarray:
    """Return whether each value after the first differs from the previous one."""
    return (
        np.diff(column.dictionary_encode(null_encoding="encode").indices.to_numpy())
        != 0
    )


def _split_into_uniform_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of equal-length arrays, each at most about ``CHUNK_BYTES`` after expanding ``scales``."""
    sizes = pc.binary_length(batch["sums"]).to_numpy()
    repeats = (
        np.maximum(list_lengths(batch["scales"]), 1)
        if "scales" in batch.schema.names
        else 1
    )
    chunk_ids = np.cumsum(sizes * repeats, dtype=np.int64) // CHUNK_BYTES
    starts = np.flatnonzero(
        np.diff(sizes, prepend=-1) | np.diff(chunk_ids, prepend=0)
    ).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def collect_sums(
    terms: DataFrame, keys: list[str], n_tasks: int
) -> dict[tuple, np.ndarray]:
    """Collect the totals of a fixed number of keys, each with at most one term from each of the ``n_tasks`` tasks."""
    terms = (
        terms.select(*keys, "sums")
        if n_tasks <= DIRECT_TASKS
        else sum_arrays_by_key(terms, keys)
    )
    return totals_of(terms.toArrow(), keys)


def collect_reduced_sums(
    terms: DataFrame,
    keys: list[str],
    n_tasks: int,
    digest: Callable[[tuple, np.ndarray], np.ndarray],
) -> dict[tuple, np.ndarray]:
    """Collect ``digest(key, total)`` for each key. Intended for loops of many short jobs.

    With more than one task, executors sum the terms and apply ``digest``, so the driver receives only the results.
    """
    terms = terms.select(*keys, "sums")
    if n_tasks == 1:
        return {
            key: digest(key, total)
            for key, total in totals_of(terms.toArrow(), keys).items()
        }
    arrow_schema = to_arrow_schema(terms.schema)

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        if results := [
            (*key, digest(key, total).tobytes())
            for key, total in _sum_sorted_rows(rows, np.float64)
        ]:
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    partitioned_df = terms.repartition(math.ceil(n_tasks / TASKS_PER_REDUCER), *keys)
    return totals_of(
        partitioned_df.mapInArrow(reduce_partition, terms.schema).toArrow(), keys
    )


def totals_of(terms: pa.Table, keys: list[str]) -> dict[tuple, np.ndarray]:
    """Sum collected terms by key. The result does not depend on row order."""
    return dict(
        _sum_sorted_rows(
            sorted(zip(*terms.select([*keys, "sums"]).to_pydict().values())), np.float64
        )
    )


def _sum_sorted_rows(
    rows: Iterable[tuple], dtype
) -> Iterator[tuple[tuple, np.ndarray]]:
    for key, group in groupby(rows, itemgetter(slice(-1))):
        # Accumulating in double precision keeps single-precision totals independent of summation order.
        yield key, reduce(
            np.add, (np.frombuffer(row[-1], dtype) for row in group), np.float64(0)
        ).astype(dtype)
