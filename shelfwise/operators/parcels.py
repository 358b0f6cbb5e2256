"""Replicate rows to multiple tiles. Rows are copied within tasks and shuffled as compressed Parquet payloads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfwise.functions.arrays import flatten_values, list_lengths

# Each task buffers about this many bytes before replicating rows, so that even one tile's payload compresses well.
BUFFER_BYTES = 32 << 20
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "dictionary_pagesize_limit": BUFFER_BYTES,
    "write_statistics": False,
    "store_schema": False,
}


def pack_tile_payloads(df: DataFrame) -> DataFrame:
    """Serialize each row's other columns into a payload for each of its ``tiles``, returning rows (tile, parcel)."""
    return df.mapInArrow(_serialize_batches, "tile long, parcel binary")


def unpack_tile_payloads(payloads: pa.Table) -> Iterator[pa.Table]:
    """Deserialize each payload in the ``parcel`` column and yield it as an Arrow table."""
    for payload in payloads["parcel"]:
        yield pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
            use_threads=False
        )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        tiles = flatten_values(table["tiles"])
        data = table.drop_columns("tiles")
        order = np.argsort(tiles, kind="stable")
        row_indices = np.repeat(np.arange(len(table)), list_lengths(table["tiles"]))[
            order
        ]
        tile_ids, starts = np.unique(tiles[order], return_index=True)
        for tile_id, tile_row_indices in zip(
            tile_ids.tolist(), np.split(row_indices, starts[1:])
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(data.take(tile_row_indices), sink, **PARQUET_WRITE_OPTIONS)
            yield pa.record_batch(
                {"tile": [tile_id], "parcel": [sink.getvalue().to_pybytes()]}
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
