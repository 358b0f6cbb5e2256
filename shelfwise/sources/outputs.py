"""Versioned storage for job outputs.

A table is a directory of numbered versions. A version becomes visible only once its commit marker exists, so
readers never see a partial write from a failed job. Data is never overwritten or deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from shelfwise.session import releasing_shuffles
from shelfwise.sources.files import FileStore
from shelfwise.sources.workspace import get_shared_folder

log = logging.getLogger("shelfwise")

COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A table written as full snapshots (``publish``) or incremental appends (``append_new``)."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._files = FileStore(spark)

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        folders = [
            marker.rpartition("/")[0]
            for marker in self._files.matching(self.path, f"v*/{COMMIT_MARKER}")
        ]
        folders_by_version = {
            int(folder.rpartition("/v")[2].partition("-")[0]): folder
            for folder in folders
        }
        return {
            version: folder
            for version, folder in folders_by_version.items()
            if before is None or version < before
        }

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def revision(self) -> str:
        """Return an ID for the latest version that is unique across tables and versions."""
        return list(self.versions().values())[-1].rpartition("/")[2]

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version and read it back."""
        return self._write(df, self.next_version(), partition_by)

    def write_once(self, version: int, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read ``version``, building and writing it first unless an earlier attempt already committed it."""
        folder = self.versions().get(version)
        return self.read([folder]) if folder else self._write(build_df(), version)

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        folders = list(self.versions().values())
        if not folders:
            raise FileNotFoundError(f"no committed table in {self.path}")
        return self.read(folders[-1:])

    def appended(self, before: int | None = None) -> DataFrame | None:
        """Return the union of all committed versions, or None if there are none."""
        folders = list(self.versions(before).values())
        return self.read(folders) if folders else None

    def missing_from(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in any committed version."""
        existing_df = self.appended()
        return (
            df
            if existing_df is None
            else df.join(existing_df.select(*keys), keys, "left_anti").select(
                *df.columns
            )
        )

    def append_new(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Append the rows whose keys are not in the table yet, and return only those rows."""
        return self.publish(self.missing_from(df, keys))

    def _write(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        folder = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        with releasing_shuffles(df.sparkSession):
            self._save(df, folder, partition_by)
        self._files.write_json(f"{folder}/{COMMIT_MARKER}", df.schema.jsonValue())
        return self.read([folder], df.schema)

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        df.write.format(self.file_format).partitionBy(*partition_by).save(folder)

    def _schema(self, folder: str) -> StructType:
        return StructType.fromJson(self._files.read_json(f"{folder}/{COMMIT_MARKER}"))

    def read(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        """Read the given version directories into one DataFrame."""
        schema = schema or self._schema(folders[-1])
        return (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .load(folders)
            .select(*schema.names)
        )


class KeyedTable:
    """A merge-on-read table for upserts. Each version holds only changed rows; reads keep the latest row per key.

    Every ``full_every`` versions the table is compacted into a full snapshot, but only if the deltas since the last
    snapshot are at least as large as that snapshot. This avoids rewriting a large table for small batches.
    """

    full_every = 16

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.keys = keys
        self._log = VersionedTable(spark, path)
        self._full = VersionedTable(spark, f"{path}/full")

    def exists(self) -> bool:
        return bool(self._log.versions())

    def has_version(self, version: int) -> bool:
        """Return whether the upsert for ``version`` (e.g. a batch ID) has been committed."""
        return version in self._log.versions()

    def revision(self) -> str:
        """See :meth:`VersionedTable.revision`."""
        return self._log.revision()

    def current(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. ``key_filter`` may filter on key columns and runs before any shuffle."""
        snapshot_dirs, delta_dirs = self._folders()
        if not snapshot_dirs + delta_dirs:
            raise FileNotFoundError(f"no committed table in {self._log.path}")
        stored_df = self._log.read(snapshot_dirs + delta_dirs)
        filtered_df = key_filter(stored_df).select(*stored_df.columns)
        return (
            filtered_df.drop("_version")
            if len(snapshot_dirs + delta_dirs) == 1
            else self._newest(filtered_df)
        )

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace one row per key. Idempotent per ``version``, so replaying a batch has no effect."""
        version = self._log.next_version() if version is None else version
        if self.has_version(version):
            return
        version_col = lit(version).cast("long")
        self._log.write_once(
            version, lambda: updates_df.withColumn("_version", version_col)
        )
        if version and version % self.full_every == 0:
            file_store = FileStore(self._log.spark)
            snapshot_size, delta_size = (
                sum(file_store.signature(folder)[0] for folder in folders)
                for folders in self._folders()
            )
            if delta_size >= snapshot_size:
                self._full.write_once(
                    version, lambda: self.current().withColumn("_version", version_col)
                )

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the directories of the latest snapshot, if any, and of the deltas written after it."""
        snapshots = self._full.versions()
        delta_dirs = [
            folder
            for version, folder in self._log.versions().items()
            if version > max(snapshots, default=-1)
        ]
        return list(snapshots.values())[-1:], delta_dirs

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "_version"]
        latest_values = [
            max_by(name, "_version").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)


class OutputFolder:
    """A job's output directory for tables and reports. Defaults to a new subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.job = job
        self.path = (
            path or f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        ).rstrip("/")

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", file_format)

    def keyed_table(self, name: str, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", keys)

    def report(self, **metrics) -> None:
        """Log this run's metrics and save them as JSON alongside its tables."""
        log.info("%s: %s", self.job, metrics)
        FileStore(self.spark).write_json(
            f"{self.path}/reports/{time.time_ns()}.json", metrics
        )

    def last_report(self) -> dict:
        """Return the metrics most recently passed to :meth:`report`."""
        file_store = FileStore(self.spark)
        return file_store.read_json(
            file_store.matching(f"{self.path}/reports", "*.json")[-1]
        )
