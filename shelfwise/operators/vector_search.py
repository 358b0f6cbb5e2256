"""Top-k by inner product over dense vectors.

``queries`` has rows (query_id, vector) and ``targets`` has rows (target_id, vector). ``excluded`` has distinct
rows (query_id, target_id) that must not be matched. Results are (query_id, rank, target_id, score), scored in
double precision with ties broken by the lowest id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    log2,
    octet_length,
    percentile_approx,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from shelfwise.functions.arrays import (
    TIE_MARGIN,
    top_k_threshold,
    flatten_values,
    list_lengths,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from shelfwise.operators.cones import divide_into_cones, fit_axes, with_nearest_axis
from shelfwise.operators.tiles import (
    MATCH_LIST_SCHEMA,
    MATCH_ARROW_SCHEMA,
    TileGrid,
    apply_to_blocks,
    hash_block,
    match_lists,
    explode_matches,
    union_tile_inputs,
    build_tile_matches,
)
from shelfwise.session import run_concurrently, wide_partitions
from shelfwise.sources.workspace import materialize

BLOCK_QUERIES = 65_536
BLOCK_TARGETS = 65_536
SLAB_TARGETS = 4096
SCORES_AT_ONCE = 8_000_000
QUERY_BATCH_SIZE = 512
# The driver holds several copies of what it broadcasts, and several searches may run at once.
MAX_BROADCAST_BYTES = 32 << 20
# Above that size, targets are bucketed by norm, and a pre-search scores the SCOUT_TARGETS with the largest norms.
NORM_BUCKETS = 32
BUCKETS_PER_OCTAVE = 8
SCOUT_TARGETS = 16_384
# Norm pruning is ineffective once the median norm reaches this fraction of the 99th percentile. Targets are then
# clustered by direction, and a pre-search scores each query against PRESEARCH_FACTOR * k nearby targets.
EVEN_LENGTHS = 0.8
PRESEARCH_FACTOR = 4
REPLICATION_SALTS = 32


def exact_top_k(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Return the exact top ``k`` targets for each query. With ``cosine``, vectors are L2-normalized first.

    Targets are broadcast if their measured size allows it, so each query is shuffled once. Otherwise both sides are
    partitioned into tiles, and a query is sent only to targets that cannot be pruned by norm or direction.
    """
    value_bytes = 4 if dict(targets.dtypes)["vector"] == "array<float>" else 8
    total_bytes = F.sum(value_bytes * size("vector") + octet_length("target_id"))
    (n_targets, n_bytes), n_queries = run_concurrently(
        queries.sparkSession, targets.agg(count("*"), total_bytes).first, queries.count
    )
    queries = queries.withColumn("cells", array(lit(0)))
    targets = targets.withColumn("cell_id", lit(0))
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return _search_broadcast(queries, targets, n_queries, k, excluded, cosine)
    if cosine or _has_uniform_norms(targets):
        return _search_by_angle(queries, targets, n_targets, k, excluded, cosine)
    return _search_with_norm_pruning(
        queries, targets, n_queries, n_targets, k, excluded
    )


def _vector_norm() -> Column:
    return sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _has_uniform_norms(targets: DataFrame) -> bool:
    median, p99 = targets.agg(percentile_approx(_vector_norm(), [0.5, 0.99])).first()[0]
    return median >= EVEN_LENGTHS * p99


def _search_broadcast(
    queries: DataFrame,
    targets: DataFrame,
    n_queries: int,
    k: int,
    excluded: DataFrame | None,
    cosine: bool = False,
) -> DataFrame:
    spark = queries.sparkSession
    targets_bc = spark.sparkContext.broadcast(
        targets.select("target_id", "vector", "cell_id").toArrow()
    )
    probe_rows = queries.select("query_id", "vector", "cells")
    if excluded is not None:
        exclusions = excluded.select("query_id", col("target_id").alias("banned_id"))
        probe_rows = union_tile_inputs(probe_rows, exclusions)

    def score_block(block: pa.Table) -> pa.Table:
        return (
            _score_tile(block, targets_bc.value, k, cosine)
            if len(targets_bc.value)
            else match_lists(MATCH_ARROW_SCHEMA)
        )

    n_blocks = TileGrid.covering(spark, n_queries / BLOCK_QUERIES, 1).query_blocks
    probe_rows = probe_rows.withColumn("tile", hash_block("query_id", n_blocks))
    return explode_matches(
        apply_to_blocks(probe_rows, n_blocks, score_block, MATCH_LIST_SCHEMA)
    )


def _search_with_norm_pruning(
    queries: DataFrame,
    targets: DataFrame,
    n_queries: int,
    n_targets: int,
    k: int,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search targets bucketed by norm, pruning buckets with the Cauchy-Schwarz bound.

    A pre-search over the largest-norm targets sets each query's score threshold.
    """
    norm = _vector_norm()
    # Without this cutoff, every task would send its own largest-norm vectors to the single task that applies the limit.
    norm_percentile = percentile_approx(
        norm, max(0.0, 1 - 2 * SCOUT_TARGETS / n_targets)
    )
    max_norm, norm_cutoff = targets.agg(F.max(norm), norm_percentile).first()
    high_norm_targets = targets.withColumn("length", norm).filter(
        col("length") >= norm_cutoff
    )
    presearch_targets = high_norm_targets.orderBy(desc("length"), "target_id").limit(
        SCOUT_TARGETS
    )
    presearch_matches = _search_broadcast(
        queries, presearch_targets, n_queries, k, excluded
    )

    norm_bucket = F.floor(-BUCKETS_PER_OCTAVE * log2(try_divide(norm, lit(max_norm))))
    bucketed_targets = targets.withColumn(
        "cell_id", least(norm_bucket, lit(NORM_BUCKETS - 1)).cast("int")
    )
    bucket_counts = dict(bucketed_targets.groupBy("cell_id").count().collect())

    def prune_cell(cell: Column) -> Column:
        upper_bound = (
            col("length")
            * max_norm
            * (1 + 2 * TIE_MARGIN)
            * F.pow(2.0, -cell / BUCKETS_PER_OCTAVE)
        )
        return when(upper_bound < col("floor"), 0).otherwise(cell)

    bounded_queries = _with_score_thresholds(
        queries.withColumn("length", norm), presearch_matches, k
    )
    bounded_queries = bounded_queries.withColumn(
        "cells", transform(lit(list(range(NORM_BUCKETS))), prune_cell)
    )
    bucket_sizes = [bucket_counts.get(cell, 0) for cell in range(NORM_BUCKETS)]
    return search_cells(
        bounded_queries, bucketed_targets, bucket_sizes, n_queries, k, excluded
    )


def _search_by_angle(
    queries: DataFrame,
    targets: DataFrame,
    n_targets: int,
    k: int,
    excluded: DataFrame | None,
    cosine: bool,
) -> DataFrame:
    """Search targets clustered by direction, pruning cells whose score upper bound is below the query's threshold.

    A pre-search over each query's nearest cells sets that threshold. Queries are also partitioned by direction, so a
    target block is replicated only to the query blocks that probe it.
    """
    queries, targets = queries.select("query_id", "vector"), targets.select(
        "target_id", "vector"
    )
    spark = queries.sparkSession
    axes = fit_axes(targets, n_targets, cosine)
    (cones, targets), queries = run_concurrently(
        spark,
        partial(divide_into_cones, targets, axes),
        partial(with_nearest_axis, queries, axes),
    )
    target_layout = _CellLayout(cones.sizes)
    axis_counts = dict(queries.groupBy("axis").count().collect())
    grid = TileGrid.covering(
        spark, sum(axis_counts.values()) / BLOCK_QUERIES, target_layout.blocks
    )
    query_layout = _CellLayout(
        [axis_counts.get(axis, 0) for axis in range(len(axes.directions))],
        grid.query_blocks,
    )
    queries = queries.select(
        "query_id", "vector", query_layout.home("query_id", "axis").alias("query_block")
    )
    targets = targets.withColumn("target_block", target_layout.home())
    if excluded is not None:
        with_blocks = _with_target_block(excluded, targets).join(
            queries.drop("vector").hint("merge"), "query_id"
        )
        excluded = materialize(
            with_blocks.select(
                grid.tile(), "query_id", col("target_id").alias("banned_id")
            )
        )

    def search(
        query_df: DataFrame, choose: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        # Probe rows duplicate a query's vector for every block, so routing runs twice instead of being materialized.
        route = partial(
            _route_queries_to_blocks, query_df, choose, target_layout.cells_by_block()
        )
        replicas = _replicate_targets(
            targets, materialize(route(["query_block"]).drop("cells").distinct())
        )
        probe_rows = _select_probe_columns(route(query_df.columns), grid)
        if excluded is not None:
            probe_rows = union_tile_inputs(probe_rows, excluded)
        replicas = replicas.select(grid.tile(), "target_id", "vector", "cell_id")
        return grid.search(
            probe_rows, replicas, partial(_score_tile, k=k, cosine=cosine), k
        )

    presearch_matches = search(
        queries, lambda rows: cones.nearest(rows["vector"], PRESEARCH_FACTOR * k)
    )
    bounded_queries = materialize(_with_score_thresholds(queries, presearch_matches, k))
    return search(
        bounded_queries,
        lambda rows: cones.ceilings(rows["vector"])
        >= rows["floor"].to_numpy()[:, None],
    )


def _with_score_thresholds(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, each query's k-th pre-search score. Tiles need not return matches below this threshold."""
    thresholds = (
        matches.filter(col("rank") == k)
        .select("query_id", col("score").alias("floor"))
        .hint("merge")
    )
    return queries.join(thresholds, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    )


def _with_target_block(excluded: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``target_block`` to each exclusion.

    Forces a sort-merge join because exclusions compress so well that Spark would broadcast millions of them.
    """
    return excluded.join(
        targets.select("target_id", "target_block").hint("merge"), "target_id"
    )


def _select_probe_columns(rows: DataFrame, grid: TileGrid) -> DataFrame:
    return rows.select(
        grid.tile(),
        "query_id",
        "vector",
        "cells",
        *{"floor"}.intersection(rows.columns),
    )


def _route_queries_to_blocks(
    queries: DataFrame,
    choose: Callable,
    cells_by_block: list[np.ndarray],
    columns: list[str],
) -> DataFrame:
    """Return one row per query and probed ``target_block``, with ``columns`` and the ``cells`` to probe there."""
    batch_size = max(1, SCORES_AT_ONCE // 8 // (cells_by_block[-1][-1] + 1))

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            probe_mask = choose(rows)
            for block, cells in enumerate(cells_by_block):
                counts = probe_mask[:, cells].sum(axis=1)
                if counts.any():
                    cell_lists = to_list_array(
                        cells[np.nonzero(probe_mask[:, cells])[1]].astype(np.int32),
                        counts[counts > 0],
                    )
                    routed = (
                        rows.select(columns)
                        .filter(counts > 0)
                        .append_column("cells", cell_lists)
                    )
                    yield routed.append_column(
                        "target_block", pa.array(np.full(len(cell_lists), block))
                    )

    passthrough_ddl = queries.select(*columns).schema.toNullable().toDDL()
    return queries.mapInArrow(
        route_batches, f"{passthrough_ddl}, cells array<int>, target_block long"
    )


def _replicate_targets(targets: DataFrame, tiles: DataFrame) -> DataFrame:
    """Replicate each target once per (query_block, target_block) tile of its block.

    The join is salted to spread the work across all tasks.
    """
    n_partitions = wide_partitions(targets.sparkSession)
    salted_tiles = tiles.withColumn(
        "lane", explode(sequence(lit(0), lit(REPLICATION_SALTS - 1)))
    )
    salted_targets = targets.withColumn(
        "lane", hash_block("target_id", REPLICATION_SALTS)
    ).repartition(n_partitions, "target_block", "lane")
    return salted_targets.join(salted_tiles, ["target_block", "lane"])


class _CellLayout:
    """Packs consecutive cells into equal-sized blocks. Small cells share a block and large cells span several."""

    def __init__(self, cell_sizes: list[int], n_blocks: int | None = None):
        sizes = np.maximum(cell_sizes, 1)
        self._ends = sizes.cumsum()
        self.blocks = n_blocks or math.ceil(sizes.sum() / BLOCK_TARGETS)
        self._block_size = math.ceil(sizes.sum() / self.blocks)
        self._starts, self._sizes = (
            expr(f"array({', '.join(f'{value}L' for value in values)})")
            for values in (sizes.cumsum() - sizes, sizes)
        )

    def _block_at(self, cell: Column, offset: Column | int) -> Column:
        return F.floor((self._starts[cell] + offset) / self._block_size)

    def home(self, key: str = "target_id", cell_col: str = "cell_id") -> Column:
        """Return the block assigned to a row by hashing ``key`` within its cell."""
        return self._block_at(
            col(cell_col), hash_block(key, self._sizes[col(cell_col)])
        )

    def cells_by_block(self) -> list[np.ndarray]:
        """Return the ids of the cells that overlap each block."""
        first_offsets = np.arange(0, self._ends[-1], self._block_size)
        last_offsets = np.minimum(first_offsets + self._block_size, self._ends[-1]) - 1
        return [
            np.arange(first, last + 1)
            for first, last in self._ends.searchsorted(
                [first_offsets, last_offsets], "right"
            ).T
        ]

    def visited(self) -> Column:
        """Return the distinct blocks that overlap any of a query's ``cells``."""

        def block_range(cell: Column) -> Column:
            return sequence(
                self._block_at(cell, 0), self._block_at(cell, self._sizes[cell] - 1)
            )

        return array_distinct(flatten(transform("cells", block_range)))


def search_cells(
    queries: DataFrame,
    targets: DataFrame,
    cell_sizes: list[int],
    n_queries: int,
    k: int,
    excluded: DataFrame | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` among the targets whose ``cell_id`` is in the query's ``cells``."""
    spark = queries.sparkSession
    layout = _CellLayout(cell_sizes)
    grid = TileGrid.covering(spark, n_queries / BLOCK_QUERIES, layout.blocks)
    targets = targets.withColumn("target_block", layout.home())
    blocked_queries = queries.withColumn(
        "query_block", hash_block("query_id", grid.query_blocks)
    )
    probe_rows = _select_probe_columns(
        blocked_queries.withColumn("target_block", explode(layout.visited())), grid
    )
    if excluded is not None:
        exclusions = (
            _with_target_block(excluded, targets)
            .withColumn("query_block", hash_block("query_id", grid.query_blocks))
            .select(grid.tile(), "query_id", col("target_id").alias("banned_id"))
        )
        probe_rows = union_tile_inputs(probe_rows, exclusions)
    replicas = (
        targets.repartition(wide_partitions(spark), "target_id")
        .withColumn(
            "query_block", explode(sequence(lit(0), lit(grid.query_blocks - 1)))
        )
        .select(grid.tile(), "target_id", "vector", "cell_id")
    )
    return grid.search(
        probe_rows, replicas, partial(_score_tile, k=k, cosine=cosine), k
    )


class _TargetChunk(NamedTuple):
    """Targets from one cell that are scored together, with their sorted positions, vectors and maximum norm."""

    cell: int
    positions: np.ndarray
    vectors: np.ndarray
    longest: float


def _score_tile(visits: pa.Table, targets: pa.Table, k: int, cosine: bool) -> pa.Table:
    """Return the match lists for one tile. Queries stay in Arrow format and are converted in small batches."""
    query_ids = visits["query_id"].filter(_query_row_mask(visits)).combine_chunks()
    if not len(query_ids):
        return match_lists(MATCH_ARROW_SCHEMA)
    id_order = pc.sort_indices(targets["target_id"]).to_numpy()
    target_ids = targets["target_id"].take(id_order).combine_chunks()
    cell_ids = targets["cell_id"].to_numpy()[id_order]
    chunks = _build_target_chunks(
        flatten_values(targets["vector"]).reshape(len(targets), -1)[id_order],
        cell_ids,
        cosine,
    )
    exclusions = _index_exclusions(visits, query_ids, target_ids, chunks)
    cell_sizes = np.append(np.bincount(cell_ids), 0)

    results, offset = [], 0
    for batch in visits.to_batches(8 * QUERY_BATCH_SIZE):
        queries = batch.filter(_query_row_mask(batch))
        if not len(queries):
            continue
        probes = _padded(queries["cells"])
        max_targets_per_query = min(
            cell_sizes.take(probes, mode="clip").sum(axis=1).max(), len(targets)
        )
        batch_size = int(
            np.clip(
                SCORES_AT_ONCE // max(max_targets_per_query, 1), 32, QUERY_BATCH_SIZE
            )
        )
        for start in range(0, len(queries), batch_size):
            query_batch = queries.slice(start, batch_size)
            batch_exclusions = exclusions[
                :,
                slice(
                    *np.searchsorted(exclusions[0], [offset, offset + len(query_batch)])
                ),
            ] - [[offset], [0], [0]]
            vectors = _prepare_vectors(to_matrix(query_batch["vector"]), cosine)
            thresholds = (
                query_batch["floor"].to_numpy()
                if "floor" in query_batch.schema.names
                else np.full(len(query_batch), -np.inf)
            )
            candidates = _find_top_k_candidates(
                vectors,
                probes[start : start + batch_size],
                thresholds,
                chunks,
                batch_exclusions,
                k,
            )
            results.append(
                match_lists(
                    build_tile_matches(
                        query_batch["query_id"], target_ids, candidates, k
                    )
                )
            )
            offset += len(query_batch)
    return pa.concat_tables(results)


def _query_row_mask(visits: pa.Table | pa.RecordBatch) -> np.ndarray:
    return list_lengths(visits["vector"]) > 0


def _prepare_vectors(vectors: np.ndarray, cosine: bool) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64, copy=False)
    return normalize_rows(vectors_f64) if cosine else vectors_f64


def _padded(lists: pa.Array) -> np.ndarray:
    """Convert non-empty lists to a matrix, padding shorter lists with their last element."""
    lengths = list_lengths(lists)
    indices = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
    return flatten_values(lists)[(lengths.cumsum() - lengths)[:, None] + indices]


def _build_target_chunks(
    vectors: np.ndarray, cell_ids: np.ndarray, cosine: bool
) -> list[_TargetChunk]:
    """Split each cell's targets into chunks by descending norm.

    Large-norm vectors tend to score highest, so scoring them first allows later chunks to be pruned.
    """
    batches = np.array_split(vectors, math.ceil(len(vectors) / SLAB_TARGETS))
    norms = np.concatenate(
        [np.linalg.norm(_prepare_vectors(batch, cosine), axis=1) for batch in batches]
    )
    chunks = []
    norm_order = np.argsort(-norms, kind="stable")
    for cell in np.unique(cell_ids):
        cell_indices = norm_order[cell_ids[norm_order] == cell]
        for indices in np.array_split(
            cell_indices, math.ceil(len(cell_indices) / SLAB_TARGETS)
        ):
            chunks.append(
                _TargetChunk(
                    cell,
                    np.sort(indices),
                    _prepare_vectors(vectors[np.sort(indices)], cosine).T,
                    norms[indices[0]],
                )
            )
    return chunks


def _index_exclusions(
    visits: pa.Table,
    query_ids: pa.Array,
    target_ids: pa.Array,
    chunks: list[_TargetChunk],
) -> np.ndarray:
    """Return the tile's exclusions as a (3, n) array: query index (sorted), target chunk index, column in the chunk."""
    if "banned_id" not in visits.column_names:
        return np.empty((3, 0), np.intp)
    target_locations = np.empty((2, len(target_ids)), np.intp)
    for chunk_idx, chunk in enumerate(chunks):
        target_locations[0, chunk.positions], target_locations[1, chunk.positions] = (
            chunk_idx,
            np.arange(len(chunk.positions)),
        )
    query_idx = pc.index_in(visits["query_id"], query_ids)
    target_idx = pc.index_in(visits["banned_id"], target_ids)
    pairs = (
        pa.table({"query": query_idx, "target": target_idx})
        .drop_null()
        .sort_by("query")
    )
    return np.vstack(
        [pairs["query"].to_numpy(), target_locations[:, pairs["target"].to_numpy()]]
    )


def _find_top_k_candidates(
    vectors: np.ndarray,
    probes: np.ndarray,
    known: np.ndarray,
    chunks: list[_TargetChunk],
    exclusions: np.ndarray,
    k: int,
) -> list[tuple]:
    """Return (query, target, score) arrays covering each query's top ``k`` in its cells, down to threshold ``known``.

    Each query tracks a lower bound on its k-th score. A chunk is skipped when the product of the query's norm and
    the chunk's maximum norm is below that bound.
    """
    excluded_queries, excluded_chunks, excluded_columns = exclusions
    norm_bounds = np.linalg.norm(vectors, axis=1) * (1 + TIE_MARGIN)
    # The initial threshold comes from a separate search, so lower it enough to absorb ties and rounding error.
    margin = (
        2
        * TIE_MARGIN
        * (np.abs(known) + norm_bounds * max(chunk.longest for chunk in chunks))
    )
    thresholds = np.fmax(known - margin, np.finfo(np.float64).min)
    candidates = []
    for chunk_idx, chunk in enumerate(chunks):
        is_active = (probes == chunk.cell).any(axis=1) & (
            norm_bounds * chunk.longest >= thresholds
        )
        rows = np.flatnonzero(is_active)
        scores = vectors[rows] @ chunk.vectors
        exclusion_mask = (excluded_chunks == chunk_idx) & is_active[excluded_queries]
        scores[
            np.searchsorted(rows, excluded_queries[exclusion_mask]),
            excluded_columns[exclusion_mask],
        ] = -np.inf
        candidate_mask, thresholds[rows] = _top_k_mask(scores, thresholds[rows], k)
        row_idx, col_idx = np.divmod(
            np.flatnonzero(candidate_mask), len(chunk.positions)
        )
        candidates.append(
            (rows[row_idx], chunk.positions[col_idx], scores[row_idx, col_idx])
        )
    queries, targets, scores = map(np.concatenate, zip(*candidates))
    meets_threshold = scores >= thresholds[queries]
    return [
        (queries[meets_threshold], targets[meets_threshold], scores[meets_threshold])
    ]


def _top_k_mask(
    scores: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask covering each row's top ``k``, and the updated thresholds.

    The costly top-k selection runs only when many scores pass the current thresholds.
    """
    mask = scores >= floor[:, None]
    max_candidates = 2 * k * len(scores)
    if np.count_nonzero(mask) > max_candidates:
        floor = np.maximum(floor, top_k_threshold(scores, k))
        mask = scores >= floor[:, None]
    if np.count_nonzero(mask) > max_candidates:
        # Duplicate vectors or an all-zero query can produce thousands of ties; only the lowest k ids can qualify.
        is_tied = scores == np.partition(scores, -k, axis=1)[:, [-k]]
        mask &= ~is_tied | (is_tied.cumsum(axis=1) <= k)
    return mask, floor
