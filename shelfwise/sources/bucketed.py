"""Tables bucketed by a key, so that joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.session import wide_partitions
from shelfwise.sources.outputs import VersionedTable

BUCKET_SPEC_FILE = "_BUCKETS"


class BucketedTable(VersionedTable):
    """A :class:`VersionedTable` whose versions are Spark bucketed tables, with one sorted file per bucket.

    Spark reads bucketing metadata only from its catalog. Each version directory therefore stores its bucket spec and
    is registered as an external table only while being written or opened. It remains self-contained, plain Parquet.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def _save(
        self, df: DataFrame, version_dir: str, partition_by: Sequence[str]
    ) -> None:
        if partition_by:
            raise ValueError("a bucketed table cannot also be partitioned")
        n_buckets = wide_partitions(self.spark)
        writer = (
            df.repartition(n_buckets, self.key)
            .write.bucketBy(n_buckets, self.key)
            .sortBy(self.key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=self._files.qualified(version_dir)
            )
        self._files.write_json(
            f"{version_dir}/{BUCKET_SPEC_FILE}", {"key": self.key, "buckets": n_buckets}
        )

    def read(
        self, version_dirs: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given version directories. Bucketing is preserved only when reading a single version."""
        if len(version_dirs) > 1 or not self._files.exists(
            f"{version_dirs[0]}/{BUCKET_SPEC_FILE}"
        ):
            return super().read(version_dirs, schema)
        bucket_spec = self._files.read_json(f"{version_dirs[0]}/{BUCKET_SPEC_FILE}")
        schema = schema or self._schema(version_dirs[0])
        location = (
            self._files.qualified(version_dirs[0])
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_spec['key']}) SORTED BY ({bucket_spec['key']}) INTO {bucket_spec['buckets']} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(table_name).select(*schema.names)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. It is external, so its files and plans stay valid."""
        table_name = f"shelfwise_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
