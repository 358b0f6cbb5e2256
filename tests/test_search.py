"""Compare tiled top-k searches with brute force, using small blocks to exercise every partitioning rule."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions.arrays import normalize_rows
from shelfwise.functions.prefix_filter import PrefixFilter
from shelfwise.operators import (
    cones,
    embeddings,
    link_pruning,
    sparse_search,
    vector_search,
)
from shelfwise.operators.ivf import IvfIndex
from shelfwise.operators.tiles import TileGrid
from shelfwise.plans.cold_start import new_item_neighbors
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import materialize, create_local_dataframe
from tests.support import (
    assert_same_rows,
    brute_force_top_k,
    collect_as_dicts,
    run_reference_sql,
)

K = 5


@pytest.fixture(scope="module")
def graph(spark):
    """Build a skewed graph with two hubs linked to most nodes, many tied strengths, and one query with most keys."""
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = {
        (a, b): rng.choice([0.1, 0.2, 0.3, 2.0])
        for a in nodes[:110]
        for b in rng.sample(nodes, 6)
    }
    links |= {
        (hub, b): round(rng.paretovariate(1), 1)
        for hub in nodes[:2]
        for b in rng.sample(nodes, 110)
    }
    keys_by_query = {
        f"q{i}": rng.sample(nodes, i % 6) + nodes[: i % 3] for i in range(90)
    } | {"heavy": nodes[:100]}
    weights = {
        (query, key): rng.choice([1e-30, 0.01, 1.0, 1.0])
        for query, keys in keys_by_query.items()
        for key in keys
    }
    dfs = (
        create_local_dataframe(
            spark,
            [(*ids, value) for ids, value in weights.items()],
            "query_id string, key string, weight double",
        ),
        create_local_dataframe(
            spark,
            [(*ids, value) for ids, value in links.items()],
            "key string, target_id string, strength double",
        ),
    )
    scores = defaultdict(float)
    for (query, key), weight in weights.items():
        for (source, target), strength in links.items():
            if source == key:
                scores[query, target] += weight * strength
    return [materialize(df) for df in dfs], scores, weights


@pytest.mark.parametrize("skip_own_keys", [False, True])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"BLOCK_QUERY_ROWS": 30, "TILE_LINKS": 150},
        {"HUB_LINKS": 50, "HEAD_LINKS": 25},
        {"HUB_LINKS": 5, "HEAD_LINKS": 2},
        {"HUB_LINKS": 50, "HEAD_LINKS": 25, "TILE_LINKS": 40, "MIN_SHIPPED_LINKS": 10},
    ],
    ids=[
        "one target block",
        "many tiles and an oversized query",
        "two hubs",
        "only hubs",
        "hubs in lanes",
    ],
)
def test_sparse_search_is_exact(graph, monkeypatch, limits, skip_own_keys):
    for name, value in limits.items():
        monkeypatch.setattr(
            sparse_search if hasattr(sparse_search, name) else link_pruning, name, value
        )
    (queries_df, links_df), scores, weights = graph
    eligible_scores = {
        pair: score
        for pair, score in scores.items()
        if not (skip_own_keys and pair in weights)
    }
    result_df = link_pruning.HubGraph.prepare(links_df).top_k(
        queries_df, K, skip_own_keys
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(eligible_scores, K))


@pytest.mark.parametrize("chosen", ["q5", "nobody"])
def test_sparse_search_is_exact_for_query_subset(graph, monkeypatch, chosen):
    monkeypatch.setattr(sparse_search, "TILE_LINKS", 150)
    (queries_df, links_df), scores, _ = graph
    result_df = sparse_search.sparse_top_k(
        queries_df.filter(queries_df.query_id == chosen), links_df, K
    )
    assert_same_rows(
        result_df.collect(),
        [row for row in brute_force_top_k(scores, K) if row[0] == chosen],
    )


def test_pruning_cutoff_is_increased_to_meet_target_recall(graph, monkeypatch):
    monkeypatch.setattr(link_pruning, "FIRST_CUT", 2)
    dfs, scores, weights = graph
    eligible_scores = {
        pair: score for pair, score in scores.items() if pair not in weights
    }
    actual_scores = {
        (row.query_id, row.target_id): row.score
        for row in link_pruning.pruned_top_k(*dfs, K, 0.9, True).collect()
    }
    exact_pairs = {
        (query, target) for query, _, target, _ in brute_force_top_k(eligible_scores, K)
    }
    assert (
        0.9 * len(exact_pairs)
        <= len(exact_pairs & actual_scores.keys())
        < len(exact_pairs)
    )
    assert all(
        score <= eligible_scores[pair] * (1 + 1e-9)
        for pair, score in actual_scores.items()
    )


class VectorDataset:
    """Clustered query and target vectors. In each set, a third are identical and one is all zeros."""

    def __init__(self, spark):
        np_rng = np.random.default_rng(0)
        py_rng = random.Random(0)
        centroids = np_rng.normal(size=(6, 8))

        def make_clustered_vectors(prefix, n):
            points = (
                centroids[np_rng.integers(6, size=n)] + np_rng.normal(0, 0.4, (n, 8))
            ).astype(np.float32)
            points[1::3], points[0] = points[1], 0
            return {
                f"{prefix}{i}": point.astype(float) for i, point in enumerate(points)
            }

        def to_dataframe(vectors, id_col):
            return create_local_dataframe(
                spark,
                [(i, v.tolist()) for i, v in vectors.items()],
                f"{id_col} string, vector array<float>",
            )

        self.queries = make_clustered_vectors("q", 70)
        self.targets = make_clustered_vectors("t", 150)
        self.banned = {
            (q, t)
            for q in self.queries
            for t in py_rng.sample(sorted(self.targets), 20)
        }
        self.banned |= {("q2", t) for t in self.targets} | {
            ("q3", t) for t in list(self.targets)[2:]
        }
        self.query_table, self.target_table = to_dataframe(
            self.queries, "query_id"
        ), to_dataframe(self.targets, "target_id")
        unmatched_pairs = [("nobody", "t1"), ("q1", "nothing")]
        self.excluded = create_local_dataframe(
            spark,
            [*self.banned, *self.banned, *unmatched_pairs],
            "query_id string, target_id string",
        )
        self.scores = {
            (q, t): query @ target
            for q, query in self.queries.items()
            for t, target in self.targets.items()
            if (q, t) not in self.banned
        }


@pytest.fixture(scope="module")
def space(spark):
    return VectorDataset(spark)


@pytest.fixture(params=["one slab", "many slabs", "many tiles"])
def any_tiling(request, monkeypatch):
    if request.param == "many slabs":
        monkeypatch.setattr(vector_search, "SLAB_TARGETS", 24)
    if request.param == "many tiles":
        monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
        monkeypatch.setattr(vector_search, "BLOCK_TARGETS", 16)
        monkeypatch.setattr(vector_search, "SCORES_AT_ONCE", 1)
        monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(vector_search, "SCOUT_TARGETS", 30)
        monkeypatch.setattr(vector_search, "EVEN_LENGTHS", 2)


def test_dense_search_is_exact(space, any_tiling):
    result_df = vector_search.exact_top_k(
        space.query_table, space.target_table, K, space.excluded
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(space.scores, K))


def test_dense_search_prunes_low_norm_targets(spark, monkeypatch):
    for name, value in {
        "MAX_BROADCAST_BYTES": 0,
        "SCOUT_TARGETS": 20,
        "BLOCK_TARGETS": 20,
    }.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(0)
    queries_per_block = []
    original_search = TileGrid.search
    queries = {f"q{i}": vector for i, vector in enumerate(rng.random((30, 8)))}
    targets = {
        f"t{i}": vector * 0.98**i for i, vector in enumerate(rng.random((400, 8)))
    }

    def spy_search(grid, queries_df, *args):
        queries_per_block.append(queries_df.count() / grid.target_blocks)
        return original_search(grid, queries_df, *args)

    monkeypatch.setattr(TileGrid, "search", spy_search)
    dfs = [
        create_local_dataframe(
            spark,
            [(i, v.tolist()) for i, v in vectors.items()],
            f"{id_col} string, vector array<double>",
        )
        for id_col, vectors in (("query_id", queries), ("target_id", targets))
    ]
    scores = {
        (q, t): query @ target
        for q, query in queries.items()
        for t, target in targets.items()
    }
    assert_same_rows(
        vector_search.exact_top_k(*dfs, K).collect(), brute_force_top_k(scores, K)
    )
    assert queries_per_block[0] < len(queries) / 4


@pytest.fixture
def by_angle(monkeypatch):
    for name, value in {
        "MAX_BROADCAST_BYTES": 0,
        "EVEN_LENGTHS": 0,
        "BLOCK_TARGETS": 50,
        "BLOCK_QUERIES": 50,
    }.items():
        monkeypatch.setattr(vector_search, name, value)
    monkeypatch.setattr(cones, "TARGETS_PER_AXIS", 20)


@pytest.mark.parametrize(("cosine", "k"), [(True, K), (False, K), (False, 100)])
def test_angular_search_is_exact_including_negative_scores(space, by_angle, cosine, k):
    norms = {
        i: cosine and np.linalg.norm(vector) or 1
        for i, vector in (space.queries | space.targets).items()
    }
    scores = {
        (q, t): score / norms[q] / norms[t] for (q, t), score in space.scores.items()
    }
    result_df = vector_search.exact_top_k(
        space.query_table, space.target_table, k, space.excluded, cosine
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(scores, k))


def test_angular_search_prunes_most_tiles_for_clustered_unit_vectors(
    spark, by_angle, monkeypatch
):
    rng = np.random.default_rng(0)
    scanned_fractions = []
    original_search = TileGrid.search
    centroids = rng.normal(size=(20, 32))
    points = normalize_rows(
        centroids[rng.integers(20, size=1000)] + rng.normal(0, 0.3, (1000, 32))
    )

    def spy_search(grid, queries_df, targets_df, *args):
        scanned_fractions.append(
            targets_df.select("tile").distinct().count()
            / (grid.query_blocks * grid.target_blocks)
        )
        return original_search(grid, queries_df, targets_df, *args)

    monkeypatch.setattr(TileGrid, "search", spy_search)
    df = create_local_dataframe(
        spark,
        [(f"v{i}", v) for i, v in enumerate(points.tolist())],
        "id string, vector array<double>",
    )
    result_df = vector_search.exact_top_k(
        df.toDF("query_id", "vector"), df.toDF("target_id", "vector"), K
    )
    scores = {
        (f"v{q}", f"v{t}"): score for (q, t), score in np.ndenumerate(points @ points.T)
    }
    assert_same_rows(result_df.collect(), brute_force_top_k(scores, K))
    assert scanned_fractions[-1] < 0.4


def test_prefix_filter_uses_lookup_instead_of_scan_for_common_term():
    rng = np.random.default_rng(0)
    docs = normalize_rows(
        np.column_stack(
            [rng.uniform(0.2, 1, 2000), 3.0 * (rng.random((2000, 200)) < 0.01)]
        )
    )
    postings = [np.flatnonzero(column) for column in docs.T]
    prefix_filter = PrefixFilter(
        postings, [column[ids] for column, ids in zip(docs.T, postings)]
    )
    n_scanned = 0
    n_total = 0
    for query in docs[:100]:
        scores, query_terms = docs @ query, [
            (term, query[term]) for term in np.flatnonzero(query)
        ]
        threshold = np.sort(scores)[-K]
        scan_terms, lookup_terms = prefix_filter.split(query_terms, threshold)
        candidates = np.unique(
            np.concatenate([postings[term] for term, _ in scan_terms])
        )
        assert set(np.flatnonzero(scores >= threshold)) <= set(candidates)
        actual = sum(
            weight * docs[candidates, term] for term, weight in scan_terms
        ) + prefix_filter.gains(lookup_terms, candidates)
        np.testing.assert_allclose(actual, scores[candidates])
        n_scanned += sum(len(postings[term]) for term, _ in scan_terms)
        n_total += sum(len(postings[term]) for term, _ in query_terms)
    assert n_scanned < n_total / 4


def test_prefix_filter_selects_only_strongest_links_when_one_term_can_reach_threshold():
    strengths = np.random.default_rng(0).permutation(10_000) / 10_000
    prefix_filter = PrefixFilter(
        [np.arange(10_000), np.array([7, 8])], [strengths, np.ones(2)]
    )
    scan_terms, lookup_terms, top_targets = prefix_filter.plan(
        [(0, 0.5), (1, 0.8)], floor=0.5 * 0.9997
    )
    assert (scan_terms, lookup_terms) == ([(1, 0.8)], [(0, 0.5)]) and sorted(
        strengths[top_targets]
    ) == [0.9997, 0.9998, 0.9999]


@pytest.mark.parametrize("skip_own_keys", [False, True])
@pytest.mark.parametrize("levels", [3, 20, 10_000])
def test_valid_score_lower_bound_does_not_change_sparse_tile_results(
    levels, skip_own_keys
):
    rng = random.Random(levels)
    nodes = [f"n{i:03d}" for i in range(300)]
    postings = {
        key: rng.sample(nodes, size)
        for key, size in zip(nodes, [300, 200, 100] + [3] * 40)
    }
    links = {
        key: {target: rng.randint(1, levels) / levels for target in targets}
        for key, targets in postings.items()
    }
    keys_by_query = {
        f"q{i}": rng.sample(nodes[:3], 1 + i % 3) + rng.sample(nodes[3:43], i % 4)
        for i in range(200)
    }
    rows = [
        (query, key, rng.choice([0.0, 0.01, 0.3, 1.0]))
        for query, keys in keys_by_query.items()
        for key in keys
    ]
    scores = defaultdict(float)
    for query, key, weight in rows:
        for target in links[key].keys() - set(
            keys_by_query[query] if skip_own_keys else []
        ):
            scores[query, target] += weight * links[key][target]
    expected = brute_force_top_k(scores, K)
    thresholds = {
        query: score * rng.choice([1, 1, 0.9])
        for query, rank, _, score in expected
        if rank == K
    }
    queries = pa.table(
        list(zip(*[(*row, thresholds[row[0]]) for row in rows])),
        ["query_id", "key", "weight", "floor"],
    )
    link_rows = [
        (key, list(strengths), list(strengths.values()))
        for key, strengths in links.items()
    ]
    tile = pa.table(list(zip(*link_rows)), ["key", "target_id", "strength"])
    result = sparse_search._score_tile(queries, tile, K, 0, skip_own_keys)
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected)


def test_norm_bound_prunes_terms_that_max_score_bound_cannot():
    prefix_filter = PrefixFilter(
        [np.array([0, 1]), np.array([2, 3]), np.array([4])],
        [np.ones(2), np.ones(2), np.ones(1)],
    )
    assert prefix_filter.split([(0, 0.4), (1, 0.3), (2, 0.8)], floor=0.6) == (
        [(2, 0.8)],
        [(0, 0.4), (1, 0.3)],
    )


def test_pruning_common_terms_preserves_text_neighbors(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(link_pruning, "HUB_LINKS", 3)
    monkeypatch.setattr(link_pruning, "HEAD_LINKS", 2)
    assert_same_rows(
        collect_as_dicts(new_item_neighbors(spark, awkward_dir)),
        run_reference_sql(awkward_dir, "new_item_neighbors"),
    )


@pytest.fixture(scope="module")
def index(spark, space):
    folder = OutputFolder(spark, "index")
    IvfIndex.fit(space.target_table).save(folder)
    return IvfIndex.load(folder)


def test_ivf_index_partitions_vectors_by_nearest_centroid(space, index):
    members = index.members.select(
        "target_id", "cell_id", "_metadata.file_path"
    ).collect()
    assert len(index.centroids) == 12 and len(members) == len(space.targets)
    for target, cell, path in members:
        assert (
            cell == np.argmax(index.centroids @ space.targets[target])
            and f"/cell_id={cell}/" in path
        )


def test_ivf_search_is_exact_within_probed_cells(space, index, any_tiling):
    cell_by_target = dict(index.members.select("target_id", "cell_id").collect())
    probed_cells = {
        q: np.argsort(-(index.centroids @ vector), kind="stable")[:3]
        for q, vector in space.queries.items()
    }
    candidate_scores = {
        (q, t): score
        for (q, t), score in space.scores.items()
        if cell_by_target[t] in probed_cells[q]
    }
    assert_same_rows(
        index.search(space.query_table, K, space.excluded).collect(),
        brute_force_top_k(candidate_scores, K),
    )


def test_ivf_search_is_exact_when_probing_all_cells(space, index):
    result_df = index.search(
        space.query_table, K, space.excluded, probes=len(index.centroids)
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(space.scores, K))


@pytest.mark.parametrize(
    "vectors", [[], [[0.0] * 64] * 9, [[1.0] * 64] * 9, [[1.0] * 64, [-1.0] * 64] * 2]
)
def test_ivf_index_handles_degenerate_vectors(spark, vectors):
    targets_df = create_local_dataframe(
        spark,
        [(f"t{i}", v) for i, v in enumerate(vectors)],
        "target_id string, vector array<float>",
    )
    ivf_index = IvfIndex.fit(targets_df)
    assert (
        ivf_index.members.count() == len(vectors)
        and np.isfinite(ivf_index.centroids).all()
    )
    assert ivf_index.search(targets_df.toDF("query_id", "vector"), 1).count() == len(
        vectors
    )


def test_on_demand_index_search_meets_target_recall(spark, space):
    rows = [("customer", i, v.tolist()) for i, v in space.queries.items()]
    rows += [("article", i, v.tolist()) for i, v in space.targets.items()]
    vectors_df = materialize(
        create_local_dataframe(
            spark, rows, "entity string, entity_id string, embedding array<float>"
        )
    )
    result_df = embeddings.best_articles(
        vectors_df, space.excluded.toDF("customer_id", "article_id"), K, indexed=True
    )
    exact_pairs = {
        (query, target) for query, _, target, _ in brute_force_top_k(space.scores, K)
    }
    assert len(
        exact_pairs & {(row.customer_id, row.article_id) for row in result_df.collect()}
    ) >= 0.95 * len(exact_pairs)


def make_dense_tile(
    n_queries: int, n_targets: int
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a query table with long IDs, a target table, and their pairwise score matrix."""
    queries, targets = np.split(
        np.random.default_rng(0).normal(size=(n_queries + n_targets, 8)), [n_queries]
    )
    query_data = {
        "query_id": [f"{i:064d}" for i in range(n_queries)],
        "vector": list(queries),
        "cells": [[0]] * n_queries,
    }
    target_data = {
        "target_id": [f"{i:010d}" for i in range(n_targets)],
        "vector": list(targets),
        "cell_id": [0] * n_targets,
    }
    return pa.table(query_data), pa.table(target_data), queries @ targets.T


def test_dense_tile_does_not_repeat_query_id_per_match():
    queries, targets, scores = make_dense_tile(5000, 100)
    result = vector_search._score_tile(queries, targets, 50, False)
    assert result.nbytes < 30 * 50 * len(queries)
    matched_ids = [
        [int(match["target_id"]) for match in matches]
        for matches in result["matches"].to_pylist()
    ]
    assert (
        result["query_id"] == queries["query_id"]
        and matched_ids == np.argsort(-scores)[:, :50].tolist()
    )


def test_dense_tile_drops_matches_below_score_threshold():
    queries, targets, scores = make_dense_tile(30, 100)
    thresholds = np.sort(scores)[:, -3]
    thresholds[0] = 1000
    result = vector_search._score_tile(
        queries.append_column("floor", pa.array(thresholds)), targets, 50, False
    )
    matched_ids = [
        [int(match["target_id"]) for match in matches]
        for matches in result["matches"].to_pylist()
    ]
    assert matched_ids == np.argsort(-scores)[1:, :3].tolist()
