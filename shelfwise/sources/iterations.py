"""Checkpointing for iterative training, so interrupted runs can resume and disk usage stays bounded."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import FileStore
from shelfwise.sources.workspace import new_scratch_path

ITERATION_MARKER = "_ITERATION"

State = TypeVar("State", DataFrame, pa.Table)


class IterationCheckpoint:
    """Stores the state of the last completed iteration under ``path``; ``done`` counts the completed iterations.

    Each checkpoint is deleted once the next is committed, so a run keeps at most two on disk. Checkpoints from an
    interrupted run are read but never deleted. Without a ``path``, checkpoints last only until the application ends.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._files = FileStore(spark)
        self._path = path or new_scratch_path(spark)
        markers = self._files.matching(self._path, f"*/{ITERATION_MARKER}")
        checkpoints = [
            (self._files.read_json(marker), marker.rpartition("/")[0])
            for marker in markers
        ]
        self.done, self._newest = max(checkpoints, default=(0, None))
        self._remove_newest: Callable[[], None] | None = None

    def resume(self, build_initial_state: Callable[[], DataFrame]) -> DataFrame:
        """Return the latest state, or call ``build_initial_state`` if no iteration has completed."""
        return self.newest() if self.done else build_initial_state()

    def newest(self) -> DataFrame:
        """Read the latest state. At least one iteration must have completed."""
        return self._spark.read.parquet(f"{self._newest}/state")

    def save(self, state: State) -> State:
        """Checkpoint the next iteration's state. A DataFrame is read back; an Arrow table is returned unchanged."""
        folder, cleanup = self._files.make_folder(
            self._path, f"iteration{self.done + 1:05d}"
        )
        if isinstance(state, pa.Table):
            buffer = pa.BufferOutputStream()
            pq.write_table(state, buffer, use_dictionary=False)
            self._files.write_bytes(
                f"{folder}/state/part-0.parquet", buffer.getvalue().to_pybytes()
            )
        else:
            state.write.parquet(f"{folder}/state")
            state = self._spark.read.schema(state.schema).parquet(f"{folder}/state")
        self._files.write_json(f"{folder}/{ITERATION_MARKER}", self.done + 1)
        if self._remove_newest:
            self._remove_newest()
        self.done, self._newest, self._remove_newest = self.done + 1, folder, cleanup
        return state
