"""Exact top-k of a sparse matrix product.

``queries`` has rows (query_id, key, weight) and ``links`` has one row (key, target_id, strength) per link;
all values are non-negative. A target's score is the sum of weight times strength over the keys that link to it.
A key with a null weight matches no targets. Both tables are scanned several times, so they should be cheap to read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from shelfwise.functions.arrays import top_k_per_group
from shelfwise.functions.link_lists import AdjacencyLists, ThresholdTopKSearch
from shelfwise.functions.numeric import null_to_zero
from shelfwise.functions.prefix_filter import NO_TARGETS
from shelfwise.operators.lookup import salted_join
from shelfwise.operators.parcels import unpack_tile_payloads, pack_tile_payloads
from shelfwise.operators.tiles import (
    MATCH_ARROW_SCHEMA,
    TileGrid,
    top_k_matches,
    hash_block,
    match_lists,
)
from shelfwise.session import run_concurrently, task_slots, wide_partitions
from shelfwise.sources.workspace import materialize

# Links are replicated to every query block that needs them, so blocks are as large as task memory allows.
BLOCK_QUERY_ROWS = 1_000_000
MATCHES_PER_BLOCK = 4_000_000
TILE_LINKS = 16_000_000
MAX_QUERY_KEYS = 50_000
CONTENDERS_AT_ONCE = 100_000
# Up to this many target blocks, replicating a query to all of them is cheaper than looking up those its keys link to.
TARGET_BLOCK_THRESHOLD = 8
MAX_BROADCAST_KEYS = 1_000_000
SMALL_QUERY_SET_RATIO = 20
# A key is salted across tasks if a single task would shuffle more links than this and more than an even share.
MIN_SHIPPED_LINKS = 20_000
# A payload stores each target id only once, so it pays to pack many links per task.
PACKED_LINKS = 1_400_000
MAX_HUBS = 100_000
PAIR_KEYS = ["query_id", "target_id"]


def sparse_top_k(
    queries: DataFrame,
    links: DataFrame,
    k: int,
    skip_own_keys: bool = False,
    head_links: int = 0,
    hub_links: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` targets as (query_id, rank, target_id, score), breaking ties by lowest id.

    A key's links are shuffled once per query block instead of once per query. ``skip_own_keys`` excludes targets that
    are among the query's keys. If ``head_links`` is set, a key with more than ``hub_links`` links is scanned past its
    ``head_links`` strongest only where the result requires it. An optional ``floor`` column, a known lower bound on the
    query's k-th best score, prunes the adjacency lists that cannot raise a target to that score.
    """
    spark = queries.sparkSession
    query_sizes = queries.groupBy("query_id").count()
    size_aggs = [count("*"), null_to_zero(F.sum("count")), null_to_zero(F.max("count"))]
    (n_queries, n_rows, max_query_size), (_, n_links, max_degree) = run_concurrently(
        spark,
        query_sizes.agg(*size_aggs).first,
        links.groupBy("key").count().agg(*size_aggs).first,
    )
    if n_rows <= min(MAX_BROADCAST_KEYS, n_links / SMALL_QUERY_SET_RATIO):
        # Prefilter the links with a broadcast semi join so that a small query set does not shuffle the whole graph.
        links = links.join(broadcast(queries.select("key")), "key", "left_semi")

    def search_tiles(query_df: DataFrame) -> DataFrame:
        grid = _choose_grid(
            query_df,
            links,
            max(n_rows / BLOCK_QUERY_ROWS, n_queries * k / MATCHES_PER_BLOCK),
            n_links,
        )
        n_tasks = max(task_slots(spark), math.ceil(n_links / PACKED_LINKS))
        links_per_task = max(MIN_SHIPPED_LINKS, n_links / n_tasks)
        tile_hub_links = hub_links / grid.target_blocks
        links_per_salt = (
            links_per_task if max_degree * grid.query_blocks > links_per_task else None
        )

        def score_tile(query_rows: pa.Table, payloads: pa.Table) -> pa.Table:
            matches = _score_tile(
                query_rows,
                unpack_tile_payloads(payloads),
                k,
                head_links,
                skip_own_keys,
                tile_hub_links,
            )
            decoded = (
                pa.table(batch).cast(MATCH_ARROW_SCHEMA.schema)
                for batch in matches.to_batches()
            )
            return pa.concat_tables(
                list(map(match_lists, decoded)) or [match_lists(MATCH_ARROW_SCHEMA)]
            )

        query_side, link_side = _build_tile_inputs(
            query_df, links, grid, links_per_salt, n_tasks
        )
        return grid.search(query_side, pack_tile_payloads(link_side), score_tile, k)

    key_limit = min(MAX_QUERY_KEYS, BLOCK_QUERY_ROWS)
    if max_query_size <= key_limit:
        return search_tiles(queries)
    oversized_ids = materialize(
        query_sizes.filter(col("count") > key_limit).select("query_id")
    )
    regular_df, oversized_df = (
        queries.join(oversized_ids, "query_id", how)
        for how in ("left_anti", "left_semi")
    )
    return search_tiles(regular_df).unionByName(
        _search_by_join(oversized_df, links, k, skip_own_keys)
    )


def _choose_grid(
    queries: DataFrame, links: DataFrame, min_query_blocks: float, n_links: int
) -> TileGrid:
    """Choose a grid with at least ``min_query_blocks`` in which the links that each block needs fit its tiles."""
    grid = TileGrid.covering(queries.sparkSession, min_query_blocks, 1)
    if n_links <= TILE_LINKS:
        return grid
    weighted_df = queries.filter(col("weight").isNotNull())
    block_keys = weighted_df.select(
        "key", hash_block("query_id", grid.query_blocks).alias("block")
    ).distinct()
    key_degrees = links.groupBy("key").count().hint("merge")
    block_loads = (
        block_keys.join(key_degrees, "key")
        .groupBy("block")
        .agg(F.sum("count").alias("links"))
    )
    return TileGrid(
        grid.query_blocks,
        math.ceil((block_loads.agg(F.max("links")).first()[0] or 1) / TILE_LINKS),
    )


def _build_tile_inputs(
    queries: DataFrame,
    links: DataFrame,
    grid: TileGrid,
    links_per_salt: float | None = MIN_SHIPPED_LINKS,
    n_tasks: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return each tile's query rows, and each key's adjacency list per target block with the ``tiles`` that need it.

    A hub's list is replicated to nearly every query block, which causes skew. Its query blocks are therefore split
    into salt buckets (``lane``) that shuffle about ``links_per_salt`` links each, and every bucket collects its own
    copy of the list. Pass None to disable salting.
    """
    routed_df = _with_target_blocks(queries, links, grid.target_blocks)
    routed_df = routed_df.withColumn(
        "query_block", hash_block("query_id", grid.query_blocks)
    )
    requests = (
        routed_df.filter(col("weight").isNotNull())
        .select("key", "target_block", "query_block")
        .distinct()
    )
    links = links.withColumn(
        "target_block", hash_block("target_id", grid.target_blocks)
    )
    join_keys = ["key", "target_block"]
    if links_per_salt:
        salts_needed = least(
            ceil(count("*") * grid.query_blocks / links_per_salt),
            lit(grid.query_blocks),
        )
        hubs = (
            links.groupBy(*join_keys)
            .agg(salts_needed.alias("lanes"))
            .filter(col("lanes") > 1)
        )
        hubs = broadcast(hubs.orderBy(desc("lanes"), *join_keys).limit(MAX_HUBS))
        n_salts = coalesce("lanes", lit(1))
        requests = requests.join(hubs, join_keys, "left").withColumn(
            "lane", col("query_block") % n_salts
        )
        links = links.join(hubs, join_keys, "left").withColumn(
            "lane", explode(sequence(lit(0), n_salts - 1))
        )
        join_keys = [*join_keys, "lane"]
        links = links.repartition(
            n_tasks or wide_partitions(links.sparkSession), *join_keys
        )
    link_side = (
        links.groupBy(*join_keys)
        .agg(collect_list(struct("target_id", "strength")).alias("links"))
        .select(*join_keys, "links.target_id", "links.strength")
        .join(
            requests.groupBy(*join_keys)
            .agg(collect_list(grid.tile()).alias("tiles"))
            .hint("merge"),
            join_keys,
        )
        .select("tiles", "key", "target_id", "strength")
    )
    return routed_df.select(grid.tile(), *queries.columns), link_side


def _with_target_blocks(
    queries: DataFrame, links: DataFrame, n_blocks: int
) -> DataFrame:
    """Replicate each query row to at least every ``target_block`` that its key links to or belongs to as a target."""
    if n_blocks <= TARGET_BLOCK_THRESHOLD:
        return queries.withColumn(
            "target_block", explode(lit(list(range(n_blocks))).cast("array<long>"))
        )
    key_blocks = links.groupBy("key").agg(
        collect_set(hash_block("target_id", n_blocks)).alias("reached")
    )
    block_ids = array_union(
        coalesce("reached", array()), array(hash_block("key", n_blocks))
    )
    return salted_join(queries, key_blocks, ["key"], "query_id", "left").withColumn(
        "target_block", explode(block_ids)
    )


def _score_tile(
    queries: pa.Table,
    links: pa.Table | Iterable[pa.Table],
    k: int,
    head_links: int,
    skip_own_keys: bool,
    hub_links: float = 0,
) -> pa.Table:
    """Return a tile's matches with dictionary-encoded ids. A query's matches are never split across batches."""
    adjacency = AdjacencyLists.gather([links] if isinstance(links, pa.Table) else links)
    search = ThresholdTopKSearch(adjacency, k, head_links, hub_links)
    query_ids = pc.unique(queries["query_id"]).sort()
    query_codes = pc.index_in(queries["query_id"], query_ids).to_numpy()
    weights = queries["weight"].to_numpy()
    key_codes = pc.if_else(
        pc.is_valid(queries["weight"]),
        pc.index_in(queries["key"], adjacency.keys),
        None,
    )
    key_codes = key_codes.fill_null(-1).to_numpy()
    own_targets = (
        pc.index_in(queries["key"], adjacency.target_ids).fill_null(-1).to_numpy()
    )
    lower_bounds = (
        queries["floor"].to_numpy() if "floor" in queries.column_names else None
    )

    def iter_candidate_batches() -> Iterator[list[tuple]]:
        order = np.lexsort((weights, key_codes, query_codes))
        buffer = []
        n_buffered = 0
        start = 0
        for query_code, end in enumerate(np.bincount(query_codes).cumsum().tolist()):
            rows, start = order[start:end], end
            terms = [
                term
                for term in zip(key_codes[rows].tolist(), weights[rows].tolist())
                if term[0] >= 0
            ]
            if not terms:
                continue
            excluded = own_targets[rows] if skip_own_keys else NO_TARGETS
            targets, scores = search.contenders(
                terms,
                excluded,
                None if lower_bounds is None else lower_bounds[rows[-1]],
            )
            buffer.append((np.full(len(targets), query_code), targets, scores))
            n_buffered += len(targets)
            if n_buffered >= CONTENDERS_AT_ONCE:
                yield buffer
                buffer, n_buffered = [], 0
        if n_buffered:
            yield buffer

    def rank_candidates(candidates: list[tuple]) -> pa.Table:
        query_indices, target_indices, scores = map(np.concatenate, zip(*candidates))
        selected, ranks = top_k_per_group(query_indices, scores, target_indices, k)
        query_column = pa.DictionaryArray.from_arrays(
            query_indices[selected].astype(np.int32), query_ids
        )
        target_column = pa.DictionaryArray.from_arrays(
            target_indices[selected].astype(np.int32), adjacency.target_ids
        )
        return pa.table(
            [query_column, ranks, target_column, scores[selected]],
            MATCH_ARROW_SCHEMA.column_names,
        )

    return pa.concat_tables(
        list(map(rank_candidates, iter_candidate_batches())) or [MATCH_ARROW_SCHEMA]
    )


def _search_by_join(
    queries: DataFrame, links: DataFrame, k: int, skip_own_keys: bool
) -> DataFrame:
    """Compute the same top-k with a join, distributed by target, for queries with too many keys for one tile."""
    scored_df = (
        queries.filter(col("weight").isNotNull())
        .join(links, "key")
        .groupBy("query_id", "target_id")
        .agg(F.sum(col("weight") * col("strength")).alias("score"))
    )
    if skip_own_keys:
        scored_df = scored_df.join(
            queries.withColumnRenamed("key", "target_id"), PAIR_KEYS, "left_anti"
        )
    return top_k_matches(scored_df, k)
