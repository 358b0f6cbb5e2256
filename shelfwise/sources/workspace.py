"""Shared storage for intermediate tables, so that computed results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.session import releasing_shuffles
from shelfwise.sources.files import FileStore

SCOPE_PROPERTY = "shelfwise.scratch"

_lock = threading.Lock()
_scratch_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """This library's folder below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfwise-"))
    return f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/shelfwise"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, valid until its :func:`scratch_scope` or the application ends."""
    scratch_dir = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    if scratch_dir is None:
        shared_dir = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        with _lock:
            if cache_key not in _scratch_folders:
                _scratch_folders[cache_key], _ = FileStore(spark).make_folder(
                    shared_dir, "scratch", lasting=False
                )
            scratch_dir = _scratch_folders[cache_key]
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a streaming query."""
    sc = spark.sparkContext
    outer_scratch_dir = sc.getLocalProperty(SCOPE_PROPERTY)
    scratch_dir, cleanup = FileStore(spark).make_folder(
        get_shared_folder(spark), "scratch", lasting=False
    )
    sc.setLocalProperty(SCOPE_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, outer_scratch_dir)
        cleanup()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table in the shared directory and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. Parquet also gives the planner accurate size statistics
    and enables column pruning and predicate pushdown. Upstream shuffle files are released.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    with releasing_shuffles(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete any intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), releasing_shuffles(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model parameters, via Arrow so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
