import json
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when
from shelfwise.session import run_concurrently
from shelfwise.sources import workspace
from shelfwise.sources.files import FileStore
from shelfwise.sources.iterations import IterationCheckpoint
from shelfwise.sources.outputs import KeyedTable, VersionedTable
from tests.awkward_shop import make_edge_case_tables
from tests.support import to_arrow_table, write_tables


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.latest()
    table.publish(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.publish(
            spark.range(9).select(
                when(col("id") < 8, col("id"))
                .otherwise(raise_error("stop"))
                .alias("id")
            )
        )
    assert table.latest().count() == 3
    table.publish(spark.range(5))
    assert table.latest().count() == 5


def test_upserts_keep_latest_row_per_key_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "full_every", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for changes in ({"a": 1, "b": 1}, {"b": None}, {"c": 3}, {"a": 4}, {}, {"c": 6}):
        table.upsert(
            workspace.create_local_dataframe(
                spark, list(changes.items()), "key string, value int"
            )
        )
        expected |= changes
        assert sorted(table.current().collect()) == sorted(expected.items())
    table.upsert(
        workspace.create_local_dataframe(spark, [("a", 99)], "key string, value int"),
        version=5,
    )
    assert dict(table.current().collect()) == expected


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "full_every", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for n_rows in (100_000, 1, 2, 3, 4, 5, 6):
        table.upsert(
            spark.range(n_rows, numPartitions=1).withColumn("value", lit(n_rows))
        )
    assert len(list(tmp_path.glob("full/v*"))) == 1
    assert sorted(table.current().groupBy("value").count().collect()) == [
        (6, 6),
        (100_000, 99_994),
    ]


def test_checkpoints_rotate_and_resumed_run_preserves_existing_files(spark, tmp_path):
    interrupted = IterationCheckpoint(spark, str(tmp_path))
    state_df = interrupted.resume(lambda: spark.range(1))
    for _ in range(3):
        state_df = interrupted.save(state_df.withColumn("id", col("id") + 1))
        assert len(list(tmp_path.iterdir())) == 1
    with pytest.raises(SparkRuntimeException):
        interrupted.save(state_df.withColumn("id", raise_error("stop").cast("long")))
    existing_paths = set(tmp_path.iterdir())
    resumed = IterationCheckpoint(spark, str(tmp_path))
    assert (
        len(existing_paths) == 2
        and resumed.done == 3
        and resumed.resume(None).collect() == [(3,)]
    )
    for value in (4, 5):
        resumed.save(to_arrow_table([{"id": value}]))
    assert len(set(tmp_path.iterdir()) ^ existing_paths) == 1
    assert IterationCheckpoint(spark, str(tmp_path)).resume(None).collect() == [(5,)]


def test_intermediate_tables_are_written_under_checkpoint_dir(spark):
    (path,) = workspace.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        assert scoped_df.count() == 3
    assert outer_df.count() == 3 and not any(
        map(FileStore(spark).exists, scoped_df.inputFiles())
    )


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def half_delivered(tmp_path):
    """Write the edge-case dataset with every other export line and API request omitted to simulate partial delivery."""
    tables = make_edge_case_tables()
    tables["export_lines"] = [line for line in tables["export_lines"] if line[0] % 2]
    tables["api_requests"] = [
        request for request in tables["api_requests"] if request[0] % 2
    ]
    return write_tables(tmp_path / "half", **tables)
