"""Tests for the data that sparse search shuffles to its tiles."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions.link_lists import AdjacencyLists, ThresholdTopKSearch
from shelfwise.operators import link_pruning, sparse_search
from shelfwise.operators.tiles import TileGrid
from shelfwise.session import task_slots
from shelfwise.sources.workspace import materialize
from tests.support import assert_same_rows, brute_force_top_k


@pytest.fixture
def shipped(spark, monkeypatch):
    """Run and verify a search, then return its tile grid and links DataFrame.

    Each of the 64 queries matches one of 100 adjacency lists of 1,000 links.
    """
    calls, original_search = [], TileGrid.search
    monkeypatch.setattr(
        TileGrid,
        "search",
        lambda grid, *args: calls.append((grid, args[1]))
        or original_search(grid, *args),
    )
    monkeypatch.setattr(sparse_search, "TILE_LINKS", 64_000)
    queries_df = spark.range(64).selectExpr(
        "string(id) AS query_id", "string(id) AS key", "2D AS weight"
    )
    links_df = spark.range(100_000).selectExpr(
        "string(id DIV 1000) AS key",
        "lpad(id % 1000, 10, '0') AS target_id",
        "double(id % 10) AS strength",
    )
    result_df = sparse_search.sparse_top_k(
        materialize(queries_df), materialize(links_df), 1
    )
    assert_same_rows(
        result_df.collect(),
        [(str(query), 1, "0000000009", 18.0) for query in range(64)],
    )
    return calls[0]


def test_uses_single_target_block_when_queried_links_fit_in_one_tile(shipped):
    assert shipped[0].target_blocks == 1


def test_encoded_links_are_smaller_than_raw_strength_values(shipped):
    assert shipped[1].toArrow().nbytes < 8 * 64_000


@pytest.fixture
def grids(monkeypatch):
    """Record the grid used by each ``TileGrid.search`` call."""
    recorded_grids = []
    original_search = TileGrid.search
    monkeypatch.setattr(
        TileGrid,
        "search",
        lambda grid, *args: recorded_grids.append(grid) or original_search(grid, *args),
    )
    return recorded_grids


def test_links_are_replicated_once_per_core_for_a_million_query_rows(spark, grids):
    queries_df = spark.range(1_000_000).selectExpr(
        "string(id DIV 50) AS query_id", "string(id % 50) AS key", "1D weight"
    )
    links_df = spark.range(50).selectExpr(
        "string(id) AS key", "'target' AS target_id", "1D AS strength"
    )
    sparse_search.sparse_top_k(queries_df, links_df, 1)
    assert grids == [TileGrid(task_slots(spark), 1)]


def test_hub_queries_need_one_search_even_when_head_links_are_insufficient(
    spark, grids, monkeypatch
):
    monkeypatch.setattr(link_pruning, "HUB_LINKS", 10)
    monkeypatch.setattr(link_pruning, "HEAD_LINKS", 2)
    queries_df = spark.range(1).selectExpr(
        "'q' AS query_id", "'hub' AS key", "2D AS weight"
    )
    links_df = spark.range(50).selectExpr(
        "'hub' AS key", "string(id) AS target_id", "double(id) AS strength"
    )
    result_df = link_pruning.HubGraph.prepare(materialize(links_df)).top_k(
        materialize(queries_df), 3
    )
    assert_same_rows(
        result_df.collect(),
        [("q", 1, "49", 98.0), ("q", 2, "48", 96.0), ("q", 3, "47", 94.0)],
    )
    assert len(grids) == 1


def test_scans_only_head_links_of_hub_when_they_determine_top_k(monkeypatch):
    scanned = []
    original_walk = ThresholdTopKSearch._walk
    ids = [f"{i:04d}" for i in range(5000)]
    monkeypatch.setattr(
        ThresholdTopKSearch,
        "_walk",
        lambda *args: scanned.extend(args[1]) or original_walk(*args),
    )
    links = {
        "key": ["hub", "rare"],
        "target_id": [ids, ids[7:8]],
        "strength": [np.arange(5000.0), [9000.0]],
    }
    search = ThresholdTopKSearch(
        AdjacencyLists.gather([pa.table(links)]), k=2, head_links=10, hub_links=100
    )
    targets, scores = search.contenders([(0, 1.0), (1, 1.0)], skipped=np.array([4999]))
    assert dict(zip(targets, scores)) == {7: 9007, 4998: 4998}
    assert sum(len(targets) for targets, _ in scanned) == 11


@pytest.mark.parametrize("head_links", [0, 1, 8, 40])
@pytest.mark.parametrize("levels", [2, 1000])
def test_multi_batch_tile_matches_brute_force_for_any_head_size(
    monkeypatch, head_links, levels
):
    monkeypatch.setattr(sparse_search, "CONTENDERS_AT_ONCE", 50)
    rng = np.random.default_rng(levels)
    ids = np.array([f"n{i}" for i in range(200)])
    link_mask = (
        rng.random((200, 200)) < np.where(np.arange(200) < 4, 0.8, 0.02)[:, None]
    )
    query_mask = rng.random((150, 200)) < np.where(np.arange(200) < 4, 0.4, 0.01)
    strengths = link_mask * rng.integers(levels + 1, size=link_mask.shape) / levels
    weights = query_mask * rng.choice([0, 1e-20, 0.3, 1], query_mask.shape)
    adjacency = [
        (ids[key], ids[link_mask[key]].tolist(), strengths[key, link_mask[key]])
        for key in rng.permutation(200)
    ]
    batches = [
        pa.table(list(zip(*adjacency[offset::3])), ["key", "target_id", "strength"])
        for offset in range(3)
    ]
    query_idx, key_idx = rng.permutation(np.argwhere(query_mask)).T
    queries = pa.table(
        {
            "query_id": ids[query_idx],
            "key": ids[key_idx],
            "weight": weights[query_idx, key_idx],
        }
    )
    actual = sparse_search._score_tile(queries, batches, 5, head_links, True, 50)
    products = weights @ strengths
    scores = {
        (f"n{query}", f"n{target}"): products[query, target]
        for query, target in np.argwhere(query_mask @ link_mask & ~query_mask)
    }
    assert_same_rows(
        [tuple(row.values()) for row in actual.to_pylist()],
        brute_force_top_k(scores, 5),
    )
