"""Pack tokenised documents into training sequences using online, bounded-space bin packing.

Each partition is tokenised and packed in one pass with a fixed number of open sequences. Only the sequences still open
at the end of a partition are shuffled: they are merged level by level, with bounded fan-in, until one group is left.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.expressions import text_or_empty
from shelfwise.llm.staging import stage
from shelfwise.llm.text_arrays import chunks
from shelfwise.llm.tokenizing import TextEncoder

ID_BYTES = 4
# Tokenisation uses roughly twenty times as much memory as the input text.
BATCH_BYTES = 1 << 20
# Sequence id layout, from high bits to low: merge level, packer id within that level, counter.
LEVEL_SHIFT, PACKER_SHIFT = 58, 30

_INT_COLUMNS = (
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
    "packer",
)
PIECE_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INT_COLUMNS], ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold up to ``capacity`` tokens, and all but one need at most ``max_padding`` tokens of padding."""

    capacity: int = 2048
    end_id: int = 1
    open_windows: int = 64
    max_padding: int = 8
    # Number of packers whose leftover pieces are merged in one task.
    fan_in: int = 64


class DocumentPiece(NamedTuple):
    """Consecutive token ids from one document, encoded as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> DocumentPiece:
        """Return the slice of this piece from token ``start`` to ``end`` (exclusive)."""
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


@dataclass
class _OpenSequence:
    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)


class BestFitPacker:
    """Adds each piece to the open sequence it fits most tightly, emitting the fullest one when a new one is needed."""

    def __init__(self, settings: PackingSettings, level: int, packer_id: int):
        self._settings, self._number = settings, packer_id
        self._limit = settings.open_windows
        self._next_sequence = (level << LEVEL_SHIFT) | (packer_id << PACKER_SHIFT)
        self._open: list[_OpenSequence] = []
        self._rows: list[tuple] = []

    def add(self, piece: DocumentPiece) -> None:
        """Pack a piece of any length, splitting it across sequences if needed."""
        capacity = self._settings.capacity
        aligned_length = piece.length - piece.length % capacity
        for start in range(0, aligned_length, capacity):
            self._emit([piece.part(start, start + capacity)])
        if aligned_length < piece.length:
            self._place(piece.part(aligned_length, piece.length))

    def hand_over(self) -> None:
        """Flush the pieces of underfilled sequences with a null sequence id, to be repacked at the next level."""
        self._rows += [
            self._row(piece, None, None) for piece in self._unfinished_pieces()
        ]

    def finish(self) -> None:
        """Merge and emit the open sequences, leaving at most one underfilled."""
        self._limit = 1
        for piece in self._unfinished_pieces():
            self._place(piece)
        while self._open:
            self._emit(self._open.pop().pieces)

    def take(self) -> pa.RecordBatch:
        """Return the pieces buffered since the last call and clear the buffer."""
        rows, self._rows = self._rows, []
        return pa.record_batch(
            [[row[i] for row in rows] for i in range(len(PIECE_SCHEMA))],
            schema=PIECE_SCHEMA,
        )

    def _place(self, piece: DocumentPiece) -> None:
        get_free_space = attrgetter("room")
        best_index = bisect_left(self._open, piece.length, key=get_free_space)
        if best_index == self._limit:
            fullest = self._open.pop(0)
            # If the free space exceeds the padding limit, fill it with a prefix of the piece.
            split_at = fullest.room if fullest.room > self._settings.max_padding else 0
            self._emit(
                [*fullest.pieces, piece.part(0, split_at)]
                if split_at
                else fullest.pieces
            )
            piece = piece.part(split_at, piece.length)
            best_index = bisect_left(self._open, piece.length, key=get_free_space)
        sequence = (
            self._open.pop(best_index)
            if best_index < len(self._open)
            else _OpenSequence(self._settings.capacity)
        )
        sequence.pieces.append(piece)
        sequence.room -= piece.length
        if sequence.room:
            insort(self._open, sequence, key=get_free_space)
        else:
            self._emit(sequence.pieces)

    def _unfinished_pieces(self) -> list[DocumentPiece]:
        """Close all open sequences: emit those within the padding limit and return the pieces of the rest."""
        sequences, self._open, pieces = self._open, [], []
        for sequence in sequences:
            if sequence.room <= self._settings.max_padding:
                self._emit(sequence.pieces)
            else:
                pieces += sequence.pieces
        return pieces

    def _emit(self, pieces: list[DocumentPiece]) -> None:
        offset = 0
        for piece in pieces:
            self._rows.append(self._row(piece, self._next_sequence, offset))
            offset += piece.length
        self._next_sequence += 1

    def _row(
        self, piece: DocumentPiece, sequence_id: int | None, offset: int | None
    ) -> tuple:
        return (*piece[:-1], piece.length, sequence_id, offset, self._number, piece.ids)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise each row of ``doc_id`` and ``text``, append the end token, and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, ``row_id``, ``doc_tokens``, ``start`` (token offset within the document),
    ``length``, ``sequence_id``, ``offset`` (contiguous from 0) and ``ids``. Every token belongs to exactly one piece. A
    null or empty text yields only the end token, and a long one spans several sequences. Duplicate rows and rows with a
    null id are packed normally and distinguished by ``row_id``. Which documents share a sequence depends on
    partitioning.

    ``tokenizer_file`` is read on the driver and defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    end_token_bytes = settings.end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker process loads a broadcast once, so storing the encoder in it preserves its cache across tasks.
        if "encoder" not in tokenizer_broadcast.value:
            _release_freed_memory()
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        packer = BestFitPacker(settings, 0, TaskContext.get().partitionId())
        for chunk in chunks(batches, 2 * BATCH_BYTES):
            rows = zip(
                chunk["doc_id"].to_pylist(),
                chunk["row_id"].to_pylist(),
                encoder.encode(chunk["text"]),
            )
            for doc_id, row_id, token_ids in rows:
                packer.add(
                    DocumentPiece(
                        doc_id,
                        row_id,
                        len(token_ids) + 1,
                        0,
                        token_ids.astype("<u4").tobytes() + end_token_bytes,
                    )
                )
            yield packer.take()
            _release_freed_memory()
        packer.hand_over()
        yield packer.take()

    row_id = monotonically_increasing_id().alias("row_id")
    texts_df = documents.select(
        col("doc_id").cast("long"), row_id, text_or_empty().alias("text")
    )
    pieces_df = stage(
        texts_df.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA)),
        BATCH_BYTES,
    )
    return _repack_leftovers(pieces_df, settings, level=1).drop("packer")


def _release_freed_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused, and the Arrow and system allocators cannot use freed memory that the other still retains.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _repack_leftovers(
    pieces_df: DataFrame, settings: PackingSettings, level: int
) -> DataFrame:
    """Return the staged ``pieces_df`` after recursively repacking pieces with a null sequence id, longest first."""
    leftovers_df = pieces_df.where(col("sequence_id").isNull())
    leftovers_df = leftovers_df.withColumn(
        "packer", floor(col("packer") / settings.fan_in)
    )
    is_last_level = not leftovers_df.agg(F.max("packer")).first()[0]

    def repack_group(group: pa.Table) -> pa.Table:
        packer = BestFitPacker(settings, level, group["packer"][0].as_py())
        sorted_group = group.sort_by(
            [("length", "descending"), ("row_id", "ascending"), ("start", "ascending")]
        )
        for row in sorted_group.select(DocumentPiece._fields).to_pylist():
            packer.add(DocumentPiece(**row))
        if is_last_level:
            packer.finish()
        else:
            packer.hand_over()
        return pa.Table.from_batches([packer.take()])

    repacked_df = stage(
        leftovers_df.groupBy("packer").applyInArrow(
            repack_group, from_arrow_schema(PIECE_SCHEMA)
        )
    )
    packed_df = pieces_df.where(col("sequence_id").isNotNull())
    return packed_df.union(
        repacked_df
        if is_last_level
        else _repack_leftovers(repacked_df, settings, level + 1)
    )
