"""Verify that job results are unchanged by repeated loss of shuffle outputs, which simulates executor failure."""

import threading
from contextlib import contextmanager

import pytest

from shelfwise.catalog import jobs
from tests.support import assert_same_rows, collect_as_dicts, run_reference_sql


@contextmanager
def losing_shuffle_outputs(spark, every_seconds: float = 0.5):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_outputs_periodically():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_outputs_periodically)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.slow
@pytest.mark.parametrize("name", ["user_history", "tower_pairs", "stream_covisitation"])
def test_stage_recomputation_does_not_change_results(spark, sample_dir, name):
    with losing_shuffle_outputs(spark):
        rows = collect_as_dicts(jobs()[name](spark, sample_dir("sf0.01")))
    assert_same_rows(rows, run_reference_sql(sample_dir("sf0.01"), name))
