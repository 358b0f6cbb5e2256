"""Collaborative filtering by implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008).

Each side's (id, partner) pairs are partitioned once into tiles of bounded size. A half step sends each tile its
partners' factors, solves for the tile's ids and writes their factors to shared storage. A skewed id, such as an article
that most customers bought, is split across several tiles. These return partial normal equations, which are summed and
solved in the same half step, so splitting changes where the sums are computed but not the resulting factors.

If their estimated size is small enough, the factors are broadcast to the tiles instead of joined. This takes one job
per half step, avoids a shuffle and produces the same factors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, coalesce, col, lit

from shelfwise.functions.arrays import (
    from_matrix,
    from_row_bytes,
    to_row_bytes,
    normalize_rows,
)
from shelfwise.functions.least_squares import ImplicitAlsObjective
from shelfwise.operators.lookup import salted_join_with_counts
from shelfwise.operators.sums import sum_arrays_by_key, collect_sums, totals_of
from shelfwise.operators.tiles import CachedTiles, hash_block
from shelfwise.session import run_concurrently, releasing_shuffles, task_slots
from shelfwise.settings import AlsSettings
from shelfwise.sources.iterations import IterationCheckpoint
from shelfwise.sources.workspace import materialize, scratch_scope

PAIRS_PER_TILE = 250_000
MIN_PAIRS_PER_TILE = 40_000
SKEW_THRESHOLD_PAIRS = 25_000
MAX_BROADCAST_BYTES = 32 << 20
OPPOSITE_ENTITY = {"customer": "article", "article": "customer"}
# Factor tables have rows (idx, sums). Rows with this sentinel idx hold a task's partial Gram matrix instead of factors.
GRAM_ROW_IDX = -1
FACTOR_SCHEMA = "idx long, sums binary, is_partial boolean"

Batches = Iterable[pa.RecordBatch]


def fit_factors(
    feedback: DataFrame,
    index: DataFrame,
    settings: AlsSettings,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Fit ALS on (customer_idx, article_idx, confidence) rows and return (entity, entity_id, factors) rows.

    An interrupted fit with the same input and settings resumes from the last iteration saved in ``checkpoint_dir``.
    """
    spark = feedback.sparkSession
    ratings = materialize(feedback.select("customer_idx", "article_idx", "confidence"))
    n_pairs = ratings.count()
    if not n_pairs:
        return index.select(
            "entity", "entity_id", array().cast("array<float>").alias("factors")
        )

    n_tiles = max(
        math.ceil(n_pairs / PAIRS_PER_TILE),
        min(task_slots(spark), n_pairs // MIN_PAIRS_PER_TILE),
    )
    articles = (
        index.filter(col("entity") == "article")
        .select("idx")
        .repartition(n_tiles, "idx")
    )
    init_factors = partial(_init_random_factors, settings=settings)
    checkpoint = IterationCheckpoint(spark, checkpoint_dir)
    initial_factors = checkpoint.resume(
        lambda: articles.mapInArrow(init_factors, FACTOR_SCHEMA)
    )
    with ExitStack() as exit_stack:
        sides = run_concurrently(
            spark,
            *[
                partial(_EntityPairs.lay_out, ratings, entity, n_tiles, exit_stack)
                for entity in OPPOSITE_ENTITY
            ],
        )
        if (
            _estimate_half_step_bytes(index.count(), n_pairs, n_tiles, settings.factors)
            <= MAX_BROADCAST_BYTES
        ):
            factor_tables = _run_als_iterations(
                sides,
                _EntityPairs.solve_by_broadcast,
                initial_factors.toArrow(),
                settings,
                checkpoint,
            )
            factor_dfs = [
                spark.createDataFrame(factors, FACTOR_SCHEMA)
                for factors in factor_tables
            ]
        else:
            sides = [side.with_needs() for side in sides]
            with releasing_shuffles(spark):
                factor_dfs = _run_als_iterations(
                    sides,
                    _EntityPairs.solve_by_join,
                    initial_factors,
                    settings,
                    checkpoint,
                )

    @arrow_udf("array<float>")
    def unpack_factors(row_bytes: pa.Array) -> pa.Array:
        return from_matrix(from_row_bytes(row_bytes, np.float32))

    customers, articles = (
        factors.withColumn("entity", lit(entity))
        for entity, factors in zip(OPPOSITE_ENTITY, factor_dfs)
    )
    joined = index.hint("merge").join(
        customers.unionByName(articles), ["entity", "idx"]
    )
    return joined.select("entity", "entity_id", unpack_factors("sums").alias("factors"))


def _estimate_half_step_bytes(
    n_ids: int, n_pairs: int, n_tiles: int, width: int
) -> int:
    """Return an upper bound on a half step's output size: factors, partial Gram matrices and split ids' equations."""
    n_matrices = n_tiles + math.ceil(2 * n_pairs / SKEW_THRESHOLD_PAIRS)
    return n_ids * (4 * width + 16) + n_matrices * 8 * width * (width + 1)


def _run_als_iterations(
    sides: list[_EntityPairs],
    solve: Callable,
    articles: DataFrame | pa.Table,
    settings: AlsSettings,
    checkpoint: IterationCheckpoint,
) -> list:
    """Run the remaining iterations from the factors in ``articles`` and return the customer and article factors.

    Each iteration depends only on the previous article factors, so only those are kept between iterations.
    """

    def run_iteration(article_factors: DataFrame | pa.Table) -> list:
        customer_factors = solve(sides[0], article_factors, settings)
        return [customer_factors, solve(sides[1], customer_factors, settings)]

    for _ in range(checkpoint.done, settings.iterations - 1):
        with scratch_scope(sides[0].stored.sparkSession):
            articles = checkpoint.save(run_iteration(articles)[1])
    return run_iteration(articles)


@dataclass(frozen=True)
class _EntityPairs:
    """One entity's pairs, both materialized and cached by tile, and the number of ids split across tiles."""

    stored: DataFrame
    pairs: CachedTiles
    n_split: int
    needs: DataFrame | None = None

    @classmethod
    def lay_out(
        cls, ratings: DataFrame, entity: str, n_tiles: int, exit_stack: ExitStack
    ) -> _EntityPairs:
        entity_ratings = ratings.select(
            f"{entity}_idx", f"{OPPOSITE_ENTITY[entity]}_idx", "confidence"
        ).toDF("idx", "partner", "confidence")
        skewed_ids = materialize(
            entity_ratings.groupBy("idx")
            .count()
            .filter(col("count") > SKEW_THRESHOLD_PAIRS)
        )
        n_salts = coalesce(ceil(col("count") / SKEW_THRESHOLD_PAIRS), lit(1))
        tile = (hash_block("idx", n_tiles) + hash_block("partner", n_salts)) % n_tiles
        with_counts = salted_join_with_counts(
            entity_ratings, skewed_ids, ["idx"], "partner", skewed_ids, "left"
        )
        pairs = materialize(
            with_counts.select(
                tile.alias("tile"),
                *entity_ratings.columns,
                (n_salts > 1).alias("is_split"),
            )
        )
        return cls(
            pairs,
            exit_stack.enter_context(CachedTiles(pairs, n_tiles)),
            skewed_ids.count(),
        )

    def with_needs(self) -> _EntityPairs:
        """Return a copy with ``needs``, the partner-to-tile routing table required by :meth:`solve_by_join`."""
        return replace(
            self,
            needs=materialize(
                self.stored.select(col("partner").alias("idx"), "tile").distinct()
            ),
        )

    def solve_by_join(self, partners: DataFrame, settings: AlsSettings) -> DataFrame:
        """Solve for this side's factors, joining the opposite side's factors to the tiles that need them."""
        gram_rows = partners.filter(col("idx") == GRAM_ROW_IDX)
        (gram,) = collect_sums(gram_rows, ["idx"], 2 * self.pairs.tiles).values()
        objective = ImplicitAlsObjective(
            gram.reshape(settings.factors, -1), settings.alpha, settings.regularization
        )
        # Force a sort-merge join. Spark would otherwise broadcast either side: it estimates the initial factors' size
        # from their ids alone, and the routing table compresses well.
        routed_factors = self.needs.hint("merge").join(
            partners.select("idx", "sums"), "idx"
        )
        results = materialize(
            self.pairs.apply(
                routed_factors, partial(_solve_tile, objective=objective), FACTOR_SCHEMA
            )
        )
        if not self.n_split:
            return results
        equations = sum_arrays_by_key(results.filter("is_partial"), ["idx"]).coalesce(
            self.pairs.tiles
        )
        split_factors = materialize(
            equations.mapInArrow(
                partial(_solve_normal_equations, objective=objective), FACTOR_SCHEMA
            )
        )
        return results.filter("NOT is_partial").unionByName(split_factors)

    def solve_by_broadcast(self, partners: pa.Table, settings: AlsSettings) -> pa.Table:
        """Solve like :meth:`solve_by_join`, for factors known to be small enough to broadcast."""
        (gram,) = totals_of(
            partners.filter(pc.field("idx") == GRAM_ROW_IDX), ["idx"]
        ).values()
        objective = ImplicitAlsObjective(
            gram.reshape(settings.factors, -1), settings.alpha, settings.regularization
        )
        partners_bc = self.stored.sparkSession.sparkContext.broadcast(partners)

        def solve(pairs: pa.Table) -> pa.Table:
            tile_partners = partners_bc.value.filter(
                pc.is_in(partners_bc.value["idx"], pairs["partner"])
            )
            return _solve_tile(pairs, tile_partners, objective)

        results = self.pairs.each(solve, FACTOR_SCHEMA).toArrow()
        partners_bc.destroy()
        equations = totals_of(results.filter(pc.field("is_partial")), ["idx"])
        split_factors = _to_factor_batches(
            {idx: objective.solve(terms) for (idx,), terms in equations.items()}
        )
        return pa.Table.from_batches(
            [*results.filter(~pc.field("is_partial")).to_batches(), *split_factors]
        )


def _init_random_factors(
    batches: Batches, settings: AlsSettings
) -> Iterator[pa.RecordBatch]:
    ids = np.array(
        sorted(idx for batch in batches for idx in batch["idx"].to_pylist()), np.int64
    )
    samples = [
        np.random.default_rng([settings.seed, idx]).normal(size=settings.factors)
        for idx in ids
    ]
    yield from _to_factor_table(
        ids, normalize_rows(np.reshape(samples, (-1, settings.factors)))
    ).to_batches()


def _solve_tile(
    pairs: pa.Table, partners: pa.Table, objective: ImplicitAlsObjective
) -> pa.Table:
    """Return the factors of a tile's unsplit ids and the partial normal equations of its split ids."""
    pairs = pairs.sort_by([("idx", "ascending"), ("partner", "ascending")])
    partners = partners.sort_by("idx")
    factors = from_row_bytes(partners["sums"], np.float32)
    confidence = pairs["confidence"].to_numpy()
    partner_rows = np.searchsorted(
        partners["idx"].to_numpy(), pairs["partner"].to_numpy()
    )
    ids, starts, counts = np.unique(
        pairs["idx"].to_numpy(), return_index=True, return_counts=True
    )
    is_split = pairs["is_split"].to_numpy()[starts]

    solved_factors = objective.solve_each(
        factors, partner_rows, confidence, starts[~is_split], counts[~is_split]
    )
    split_slices = map(slice, starts[is_split], (starts + counts)[is_split])
    terms = [
        objective.terms(factors[partner_rows[id_slice]], confidence[id_slice]).tobytes()
        for id_slice in split_slices
    ]
    partial_rows = pa.table(
        [ids[is_split], pa.array(terms, pa.binary()), is_split[is_split]],
        ["idx", "sums", "is_partial"],
    )
    return pa.concat_tables(
        [_to_factor_table(ids[~is_split], solved_factors), partial_rows]
    )


def _solve_normal_equations(
    batches: Batches, objective: ImplicitAlsObjective
) -> Iterator[pa.RecordBatch]:
    factors_by_id = {
        row["idx"]: objective.solve(np.frombuffer(row["sums"]))
        for batch in batches
        for row in batch.to_pylist()
    }
    yield from _to_factor_batches(factors_by_id)


def _to_factor_batches(factors_by_id: dict[int, np.ndarray]) -> list[pa.RecordBatch]:
    return (
        _to_factor_table(
            np.array(list(factors_by_id)), np.array(list(factors_by_id.values()))
        ).to_batches()
        if factors_by_id
        else []
    )


def _to_factor_table(ids: np.ndarray, factors: np.ndarray) -> pa.Table:
    factors_f32 = factors.astype(np.float32)
    factors_f64 = factors_f32.astype(np.float64)
    sums = pa.concat_arrays(
        [
            to_row_bytes(factors_f32),
            to_row_bytes((factors_f64.T @ factors_f64).reshape(1, -1)),
        ]
    )
    return pa.table(
        {
            "idx": np.append(ids, GRAM_ROW_IDX),
            "sums": sums,
            "is_partial": np.zeros(len(sums), bool),
        }
    )
