"""Top-k searches partitioned into tiles.

A tile pairs a block of queries with a block of targets, both of bounded size. One task scores a tile
and emits only each query's top k, so the full set of scored pairs is never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, pmod, posexplode, xxhash64
from pyspark.sql.types import ArrayType

from shelfwise.functions.arrays import top_k_per_group
from shelfwise.functions.numeric import ranking_order
from shelfwise.operators.ordering import top_k
from shelfwise.session import task_slots, wide_partitions

CALIBRATION_QUERIES = 2000
MATCH_ARROW_SCHEMA = pa.schema(
    [
        ("query_id", pa.string()),
        ("rank", pa.int32()),
        ("target_id", pa.string()),
        ("score", pa.float64()),
    ]
).empty_table()
MATCH_LIST_SCHEMA = (
    "query_id string, matches array<struct<target_id: string, score: double>>"
)


def hash_block(key: Column | str, n_blocks: Column | int) -> Column:
    """Hash ids uniformly into blocks 0 to ``n_blocks - 1``."""
    return pmod(xxhash64(key), lit(n_blocks))


def sample_queries(queries: DataFrame) -> DataFrame:
    """Return a deterministic pseudo-random sample of the rows, used to measure an approximate search's recall."""
    return queries.orderBy(xxhash64("query_id")).limit(CALIBRATION_QUERIES)


def max_tile_tasks(spark: SparkSession) -> int:
    """Return the task limit. Up to this many tiles get one task each; beyond that, tasks process several tiles."""
    return 4 * wide_partitions(spark)


def union_tile_inputs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two tile inputs with different schemas. Missing columns are null, except arrays, which are empty.

    Passing a run of null arrays to Python takes time quadratic in the run's length, up to the Arrow batch size.
    """
    union_df = left.unionByName(right, allowMissingColumns=True)
    array_fields = [
        field for field in union_df.schema if isinstance(field.dataType, ArrayType)
    ]
    return union_df.withColumns(
        {
            field.name: coalesce(field.name, array().cast(field.dataType))
            for field in array_fields
        }
    )


def _repartition_by_tile(rows: DataFrame, tiles: int) -> DataFrame:
    """Repartition by ``tile``, assigning tiles to partitions round-robin rather than by hash."""
    tiled_df = rows.withColumn("tile", col("tile").cast("int"))
    return tiled_df.toDF(*tiled_df.columns).repartitionById(
        min(tiles, max_tile_tasks(rows.sparkSession)), "tile"
    )


def _cogroup_by_tile(
    left: DataFrame, right: DataFrame, work: Callable, schema: str
) -> DataFrame:
    return (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(lambda a, b: work(a, b), schema)
    )


def apply_to_tiles(
    left: DataFrame, right: DataFrame, tiles: int, work: Callable, schema: str
) -> DataFrame:
    """Cogroup both inputs by ``tile`` and call ``work`` on each tile's two Arrow tables."""
    return _cogroup_by_tile(
        _repartition_by_tile(left, tiles),
        _repartition_by_tile(right, tiles),
        work,
        schema,
    )


def apply_to_blocks(
    rows: DataFrame, tiles: int, work: Callable, schema: str
) -> DataFrame:
    """Group rows by ``tile`` and call ``work`` on each tile's Arrow table."""
    return (
        _repartition_by_tile(rows, tiles)
        .groupBy("tile")
        .applyInArrow(lambda table: work(table), schema)
    )


class CachedTiles:
    """Context manager that caches materialized rows by tile, so that each iteration shuffles only what changes.

    Tiles lost with an executor are recomputed from the materialized table.
    """

    def __init__(self, rows: DataFrame, tiles: int):
        self.tiles = tiles
        self._rows = _repartition_by_tile(rows, tiles)

    def __enter__(self) -> CachedTiles:
        self._rows.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def apply(self, other: DataFrame, work: Callable, schema: str) -> DataFrame:
        """Run :func:`apply_to_tiles` with the cached rows as the left input."""
        return _cogroup_by_tile(
            self._rows, _repartition_by_tile(other, self.tiles), work, schema
        )

    def each(self, work: Callable, schema: str) -> DataFrame:
        """Run :func:`apply_to_blocks` on the cached rows alone, without a shuffle."""
        return self._rows.groupBy("tile").applyInArrow(
            lambda table: work(table), schema
        )


@dataclass(frozen=True)
class TileGrid:
    """The partitioning of one search into query blocks and target blocks."""

    query_blocks: int
    target_blocks: int

    @classmethod
    def covering(
        cls, spark: SparkSession, query_blocks: float, target_blocks: int
    ) -> TileGrid:
        """Create a grid with at least the given block counts, adding query blocks to load the cluster evenly.

        Once there are enough query blocks for every task, all tiles of a block go to the same task, which
        can then merge a query's partial results before the shuffle.
        """
        max_tasks = max_tile_tasks(spark)
        step = (
            max_tasks
            if query_blocks >= max_tasks
            else math.ceil(task_slots(spark) / target_blocks)
        )
        return cls(step * max(1, math.ceil(query_blocks / step)), target_blocks)

    def tile(self) -> Column:
        """Return the tile id computed from the ``query_block`` and ``target_block`` columns."""
        return (col("target_block") * self.query_blocks + col("query_block")).alias(
            "tile"
        )

    def search(
        self, queries: DataFrame, targets: DataFrame, score_tile: Callable, k: int
    ) -> DataFrame:
        """Merge the :func:`match_lists` that ``score_tile`` returns for every tile with rows on both sides."""

        def score_if_nonempty(query_rows: pa.Table, target_rows: pa.Table) -> pa.Table:
            has_pairs = len(query_rows) and len(target_rows)
            return (
                score_tile(query_rows, target_rows)
                if has_pairs
                else match_lists(MATCH_ARROW_SCHEMA)
            )

        n_tiles = self.query_blocks * self.target_blocks
        matches = explode_matches(
            apply_to_tiles(
                queries, targets, n_tiles, score_if_nonempty, MATCH_LIST_SCHEMA
            )
        )
        return (
            matches
            if self.target_blocks == 1
            else top_k_matches(matches.drop("rank"), k)
        )


def top_k_matches(scored_df: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` highest-scoring targets, breaking ties by lowest id."""
    ranked_df = top_k(scored_df, ["query_id"], ranking_order("score", "target_id"), k)
    return ranked_df.select("query_id", "rank", "target_id", "score")


def build_tile_matches(
    query_ids: pa.Array, target_ids: pa.Array, candidates: list[tuple], k: int
) -> pa.Table:
    """Build a tile's top-k matches from (query index, target index, score) arrays. ``target_ids`` must be sorted."""
    if not candidates:
        return MATCH_ARROW_SCHEMA
    query_indices, target_indices, scores = (
        np.concatenate(parts) for parts in zip(*candidates)
    )
    selected, ranks = top_k_per_group(query_indices, scores, target_indices, k)
    columns = [
        query_ids.take(query_indices[selected]),
        ranks,
        target_ids.take(target_indices[selected]),
        scores[selected],
    ]
    return pa.table(columns, schema=MATCH_ARROW_SCHEMA.schema)


def match_lists(matches: pa.Table) -> pa.Table:
    """Nest :func:`build_tile_matches` output as ``MATCH_LIST_SCHEMA``, best first, to store each query id only once."""
    runs = pc.run_end_encode(matches["query_id"].combine_chunks())
    entries = pa.StructArray.from_arrays(
        [matches["target_id"].combine_chunks(), matches["score"].combine_chunks()],
        ["target_id", "score"],
    )
    offsets = np.r_[0, runs.run_ends.to_numpy()].astype(np.int32)
    return pa.table(
        {"query_id": runs.values, "matches": pa.ListArray.from_arrays(offsets, entries)}
    )


def explode_matches(nested_df: DataFrame) -> DataFrame:
    """Explode ``MATCH_LIST_SCHEMA`` rows into (query_id, rank, target_id, score)."""
    exploded_df = nested_df.select(
        "query_id", posexplode("matches").alias("place", "entry")
    )
    return exploded_df.select(
        "query_id", (col("place") + 1).alias("rank"), "entry.target_id", "entry.score"
    )
