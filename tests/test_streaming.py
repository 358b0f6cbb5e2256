"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import os
import random
import shutil
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from shelfwise.catalog import jobs
from shelfwise.operators.baskets import add_covisitation_scores
from shelfwise.session import configured
from shelfwise.sources.inputs import SCHEMAS
from shelfwise.sources.outputs import VersionedTable
from shelfwise.streaming import activity, covisitation, reuse, stateful, trending
from tests.awkward_shop import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    run_reference_sql,
    write_tables,
)

STREAMING_JOBS = {
    "stream_user_activity": (
        lambda streams, data, folder: [
            activity.track_activity(streams["purchases"], data.articles, folder)
        ],
        lambda folder: activity.activity_table(folder).current(),
    ),
    "stream_popularity": (
        lambda streams, data, folder: [
            trending.track_trending(streams["purchases"], data.profiles, folder)
        ],
        lambda folder: folder.table("lists").latest(),
    ),
    "stream_covisitation": (
        lambda streams, data, folder: [
            covisitation.track_baskets(streams["purchases"], folder),
            covisitation.count_pairs(folder),
        ],
        lambda folder: add_covisitation_scores(
            covisitation.pair_table(folder).current()
        ),
    ),
    "stream_request_reuse": (
        lambda streams, data, folder: [
            reuse.decide_reuse(streams["api_requests"], streams["purchases"], folder)
        ],
        lambda folder: reuse.decision_table(folder).current().drop("requested_at"),
    ),
}


def read_inbox_stream(spark, inbox_dir, table_name):
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        f"{inbox_dir}/*/{table_name}.parquet"
    )


def test_restart_reads_only_new_files_regardless_of_mtime(spark, tmp_path):
    data_dir = tmp_path / "data"
    header = "t_dat,customer_id,article_id,received_at\n"
    (data_dir / "purchases.csv").mkdir(parents=True)
    (data_dir / "articles.csv").write_text(
        "article_id,product_type_name,colour_group_name,section_name\n"
    )
    old_file = data_dir / "purchases.csv/2.csv"
    new_file = data_dir / "purchases.csv/1.csv"
    run_job = partial(
        activity.stream_user_activity,
        spark,
        str(data_dir),
        output=str(tmp_path / "output"),
    )
    old_file.write_text(f"{header}2020-09-01,c,007,2020-09-01 10:00:00\n")
    assert run_job().first().purchase_count == 1

    # Corrupt the date in the processed file so that the job fails if it reads the file again.
    original_stat = old_file.stat()
    old_file.write_text(old_file.read_text().replace("2020-09-01,", "not a date,"))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    new_file.write_text(f"{header}2020-09-02,c,7,2020-09-02 10:00:00\n")
    os.utime(new_file, (0, 1_000_000_000))
    assert run_job().select("purchase_count", "unique_items").collect() == [(2, 2)]
    assert {path.name for path in (tmp_path / "output").iterdir()} == {
        "activity",
        "checkpoint",
        "input_files",
    }


@pytest.mark.slow
@pytest.mark.parametrize("name", ["stream_user_activity"])
def test_restart_processes_rewritten_table_and_skips_unchanged_table(
    spark, awkward_dir, tmp_path, name
):
    tables = make_edge_case_tables()
    subset_dir = write_tables(
        tmp_path / "half", **{**tables, "purchases": tables["purchases"][::2]}
    )
    commit_counts = []
    for data_dir in (subset_dir, awkward_dir, awkward_dir):
        result_df = jobs()[name](spark, data_dir, output=str(tmp_path / "output"))
        commit_counts.append(len(list(tmp_path.glob("output/**/commits/[0-9]*"))))
    assert commit_counts[0] < commit_counts[1] == commit_counts[2]
    assert_same_rows(collect_as_dicts(result_df), run_reference_sql(awkward_dir, name))


def test_activity_uses_rocksdb_state_store_regardless_of_session_config(
    spark, awkward_dir, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with configured(
        spark,
        {
            provider_key: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        },
    ):
        activity.stream_user_activity(spark, awkward_dir, output=str(tmp_path))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


def test_micro_batch_join_does_not_broadcast_or_shuffle_large_static_table(
    spark, capsys
):
    static_df = spark.range(60_000).selectExpr(
        "sha2(string(id), 256) AS customer_id", "id AS age"
    )
    batch_df = spark.range(59_900, 60_100).selectExpr(
        "sha2(string(nullif(id, 59950)), 256) AS customer_id", "id AS item"
    )
    joined_df = stateful.join_static_table(batch_df, static_df, "customer_id", "item")
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and plan.count("Exchange") == 1
    assert_same_rows(
        collect_as_dicts(joined_df),
        collect_as_dicts(batch_df.join(static_df, "customer_id", "left")),
    )
