"""Helpers for materializing and sampling the intermediate tables of corpus jobs and joining them back to the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from shelfwise.session import configured
from shelfwise.sources.workspace import materialize

STAGE_CONFIG = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Rows with texts or packed arrays are large, and each Arrow batch is held in memory by both the JVM and Python.
BATCH_BYTES = 8 << 20
BROADCAST_BYTES = 32 << 20


def stage(frame: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back, cleaning up the upstream shuffle files.

    Those files are never needed again, so peak disk usage is that of the job's largest step, not the sum of all steps.
    """
    config = {
        **STAGE_CONFIG,
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }
    with configured(frame.sparkSession, config):
        return materialize(frame)


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a measured size or guaranteed upper bound is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint to one side of a join if its measured size allows; otherwise leave it to a shuffle join."""
    return broadcast(table) if fits_broadcast(size_in_bytes) else table


def prepare_id_filter(ids: DataFrame) -> DataFrame:
    """Prepare a staged table of ids as the right side of a semi or anti join.

    Small tables are broadcast to avoid shuffling the texts.
    """
    return broadcast_if_small(ids, 32 * ids.count())


def bottom_k_sample(rows: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` distinct rows: those with the lowest values of a 64-bit hash.

    A threshold filter first keeps slightly more rows than needed, so the final sort does not grow with the task count.
    """
    fraction = (1.2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(hash_col < (fraction - 0.5) * 2.0**64)
        .distinct()
        .orderBy(hash_col)
        .limit(size)
    )
