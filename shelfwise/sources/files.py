"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileStore:
    """Lists paths and reads and writes small JSON files via the Hadoop FileSystem API, so any cluster storage works."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._config = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        return hadoop_path.getFileSystem(self._config), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def matching(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``base_dir`` that match a glob pattern."""
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
        fs, hadoop_path = self._locate(f"{escaped_dir}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def signature(self, path: str) -> list:
        """Return the size, file count and modification time, used to detect a rewritten file or directory."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return [
            summary.getLength(),
            summary.getFileCount(),
            fs.getFileStatus(hadoop_path).getModificationTime(),
        ]

    def read_json(self, path: str):
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, document) -> None:
        self.write_bytes(path, json.dumps(document, indent=1).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a staging path and renaming it."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.commit(staging_path, path)

    def commit(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._locate(staging_path)[1], hadoop_path
        ):
            raise FileExistsError(path)

    def make_folder(
        self, parent: str, prefix: str, lasting: bool = True
    ) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory and return its path and a function that deletes it.

        If ``lasting`` is false, the directory is deleted on application exit at the latest.
        """
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        if not lasting:
            fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return path, remove
