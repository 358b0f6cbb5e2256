"""Spark session setup, shuffle partition sizing and concurrent job submission."""

from __future__ import annotations

import socket
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Streaming state grows with customers and their articles, so keep it on disk in RocksDB instead of on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Best sellers and kiosk accounts skew many joins; split skewed partitions even at the cost of an extra shuffle.
SKEW_JOIN_CONFIG_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SKEW_JOIN_CONFIG_KEY: "true",
    **STATE_STORE_CONFIG,
    # Longer jobs exceed the default codegen cache of 100 classes; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression slows down jobs that build many small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets speed up Python tasks. Local only: a cluster's temp paths can exceed the socket path limit.
LOCAL_CONFIG = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
# Per session: the number of active cleanup scopes, and the stack that restores the config when the last one exits.
_shuffle_cleanup_scopes: dict[SparkSession, tuple[int, ExitStack]] = {}


def start_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``config``."""
    local_config = (
        LOCAL_CONFIG if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("shelfwise").config(
        map={**RECOMMENDED_CONFIG, **local_config, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization in the caller's session, unless the option is already set."""
    spark.conf.set(SKEW_JOIN_CONFIG_KEY, spark.conf.get(SKEW_JOIN_CONFIG_KEY, "true"))


@contextmanager
def configured(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when the query finishes, unless the caller has disabled shuffle cleanup.

    By default, shuffle files remain until the driver runs garbage collection, so they accumulate across loop
    iterations. Scopes are reference-counted and may overlap across threads.
    """
    with _lock:
        ref_count, exit_stack = _shuffle_cleanup_scopes.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                configured(
                    spark,
                    {
                        SHUFFLE_CLEANUP_CONFIG_KEY: spark.conf.get(
                            SHUFFLE_CLEANUP_CONFIG_KEY, "true"
                        )
                    },
                )
            )
        _shuffle_cleanup_scopes[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _lock:
            ref_count, _ = _shuffle_cleanup_scopes.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_scopes[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def wide_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with small input, which must not be coalesced."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads, so that one step's small stages overlap with another's large ones."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
