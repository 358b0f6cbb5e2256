"""The two-tower neural retriever: training pairs, distributed training and embedding.

Training uses local SGD (Zinkevich et al., 2010). The pairs are partitioned once into shards of bounded size. All
parameters are stored, with their optimiser state, in one table of rows (part, idx, sums). In each round a shard
receives only the rows that its batches use and runs mini-batch Adam on them, and a grouped sum merges the shards'
results into the next table. That sum also derives the terms of the shards that did not use a row in the round. No task
holds all embeddings, and each round's table replaces the previous one on disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expm1,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    sequence,
    stack,
    transform,
    when,
    xxhash64,
)

from shelfwise.functions import tower_network as network
from shelfwise.functions.arrays import (
    from_matrix,
    from_row_bytes,
    to_matrix,
    to_row_bytes,
    normalize_rows,
)
from shelfwise.operators.features import (
    BEHAVIOUR_FEATURES,
    SALES_FEATURES,
    feature_vector,
)
from shelfwise.operators.interactions import get_entity_index
from shelfwise.operators.lookup import salted_join
from shelfwise.operators.ordering import collect_bounded
from shelfwise.operators.scaling import FeatureScaler
from shelfwise.operators.sums import sum_arrays_by_key
from shelfwise.operators.tiles import CachedTiles, hash_block, union_tile_inputs
from shelfwise.session import run_concurrently, releasing_shuffles
from shelfwise.settings import TowerSettings
from shelfwise.sources.inputs import SCHEMAS
from shelfwise.sources.iterations import IterationCheckpoint
from shelfwise.sources.workspace import materialize, create_local_dataframe

TOWER_FEATURES = {"customer": BEHAVIOUR_FEATURES, "article": SALES_FEATURES}
PAIRS_PER_SHARD = 500_000
MIN_SHARDS = 8
# A customer who would exceed this fraction of a shard is salted across several shards.
MAX_CUSTOMER_SHARE = 1 / 64
# A parameter row gets most of the way to convergence in about this many steps; see _get_shard_dependencies.
CONVERGENCE_STEPS = 32
INIT_SCALE = 0.02
MAX_UNITS = 20_000
PARAMETER_SCHEMA = "part string, idx long, sums binary"
SCHEDULE_SCHEMA = "part string, idx long, tile int, share float, wanted array<boolean>"
PARAMETER_SORT_KEYS = [("part", "ascending"), ("idx", "ascending")]


@dataclass(frozen=True)
class TowerWeights:
    """The dense layers of both towers."""

    layers: dict[str, network.Layers]

    @classmethod
    def from_table(cls, units: DataFrame) -> TowerWeights:
        """Load rows (tower, layer_no, unit_no, weights, bias), one per output unit."""
        rows = sorted(
            collect_bounded(units, MAX_UNITS, "tower units"),
            key=lambda row: row.unit_no,
        )
        width = max(
            1, sum((row.tower, row.layer_no) == ("customer", 3) for row in rows)
        )

        def load_layer(tower: str, layer_no: int, shape: tuple[int, int]):
            layer_rows = [
                row for row in rows if (row.tower, row.layer_no) == (tower, layer_no)
            ]
            if [len(row.weights) for row in layer_rows] != [shape[1]] * shape[0]:
                raise ValueError(
                    f"layer {layer_no} of the {tower} tower needs {shape[0]} units of {shape[1]} weights"
                )
            return np.array([row.weights for row in layer_rows]), np.array(
                [row.bias for row in layer_rows]
            )

        return cls(
            {
                tower: [
                    load_layer(tower, layer_no, shape)
                    for layer_no, shape in enumerate(shapes, 1)
                ]
                for tower, shapes in network.layer_shapes(width).items()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights in the format that :meth:`from_table` loads."""
        units = [
            (tower, layer_no, unit_no, unit_weights.tolist(), float(bias))
            for tower, layers in self.layers.items()
            for layer_no, (weights, biases) in enumerate(layers, 1)
            for unit_no, (unit_weights, bias) in enumerate(zip(weights, biases), 1)
        ]
        return create_local_dataframe(
            spark,
            [(unit_id, *unit) for unit_id, unit in enumerate(units)],
            SCHEMAS["tower_units"],
        )

    def embed(self, entities: DataFrame) -> DataFrame:
        """Compute rows (entity, entity_id, embedding) from rows (entity, entity_id, id_embedding, features)."""
        layers = self.layers

        @arrow_udf("array<double>")
        def embed_batch(
            towers: pa.Array, id_embeddings: pa.Array, features: pa.Array
        ) -> pa.Array:
            embeddings = np.zeros((len(towers), len(layers["customer"][-1][1])))
            for tower in pc.unique(towers).to_pylist():
                mask = pc.equal(towers, tower).to_numpy(zero_copy_only=False)
                inputs = to_matrix(id_embeddings.filter(mask)), to_matrix(
                    features.filter(mask)
                )
                embeddings[mask] = network.forward_pass(layers[tower], *inputs)[-1]
            return from_matrix(normalize_rows(embeddings))

        return entities.select(
            "entity",
            "entity_id",
            embed_batch("entity", "id_embedding", "features").alias("embedding"),
        )


@dataclass(frozen=True)
class TowerModel:
    """Trained towers. ``inputs`` has rows (entity, entity_id, id_embedding, features), with standardized features."""

    weights: TowerWeights
    inputs: DataFrame
    epoch_losses: list[float]


def with_tower_features(
    entities: DataFrame, behaviour: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add ``features`` for each (entity, entity_id), using zeros for a customer or article that has none."""

    def join_features(tower: str, table: DataFrame) -> DataFrame:
        feature_names = TOWER_FEATURES[tower]
        features_df = table.select(
            col(f"{tower}_id").alias("entity_id"), *feature_names
        )
        joined_df = entities.filter(col("entity") == tower).join(
            features_df, "entity_id", "left"
        )
        return joined_df.select(
            *entities.columns, feature_vector(feature_names).alias("features")
        )

    return join_features("customer", behaviour).unionByName(
        join_features("article", sales)
    )


def tower_pairs(
    purchases: DataFrame, index: DataFrame, behaviour: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build one positive pair per purchase, with the index and unscaled features of both customer and article."""
    entities = with_tower_features(index, behaviour, sales)
    pairs = purchases.withColumn("copy", monotonically_increasing_id())
    for tower in ("article", "customer"):
        lookup_df = get_entity_index(entities, tower).withColumnRenamed(
            "features", f"{tower}_features"
        )
        pairs = salted_join(
            pairs, lookup_df, [f"{tower}_id"], "copy", counted=purchases
        )
    return pairs.select(
        "customer_idx", "article_idx", "customer_features", "article_features"
    )


def fit_towers(
    feedback: DataFrame,
    index: DataFrame,
    behaviour: DataFrame,
    sales: DataFrame,
    settings: TowerSettings,
    checkpoint_dir: str | None = None,
) -> TowerModel:
    """Train on every purchase, given as rows (customer_idx, article_idx, n_purchases).

    An interrupted fit with the same rows and settings resumes from the last round saved in ``checkpoint_dir``.
    """
    spark = feedback.sparkSession
    checkpoint = IterationCheckpoint(feedback.sparkSession, checkpoint_dir)
    (pairs, n_shards), scaled_behaviour, scaled_sales = run_concurrently(
        spark,
        partial(deal_into_shards, feedback, settings),
        partial(_log_standardize, behaviour, "customer"),
        partial(_log_standardize, sales, "article"),
    )
    entities = materialize(with_tower_features(index, scaled_behaviour, scaled_sales))
    dependencies, parameters = run_concurrently(
        spark,
        partial(materialize, _get_shard_dependencies(pairs, entities, settings)),
        partial(
            checkpoint.resume,
            lambda: materialize(_initialize_parameters(entities, settings)),
        ),
    )
    with CachedTiles(union_tile_inputs(pairs, dependencies), n_shards) as shards:
        schedule = materialize(
            shards.each(partial(_build_schedule, settings=settings), SCHEDULE_SCHEMA)
        )
        for round_number in range(
            checkpoint.done,
            0 if pairs.isEmpty() else settings.epochs * settings.merges_per_epoch,
        ):
            is_active, join_keys = col("wanted")[round_number], ["part", "idx"]
            # Force a sort-merge join: routing rows compress so well that Spark would broadcast millions of them.
            routing_df = (
                schedule.filter(is_active).select(*join_keys, "tile").hint("merge")
            )
            idle_df = (
                schedule.filter(~is_active)
                .groupBy(*join_keys)
                .agg(collect_list("share").alias("scales"))
                .hint("merge")
            )
            train_fn = partial(
                _train_shard, round_number=round_number, settings=settings
            )
            trained_df = shards.apply(
                routing_df.join(parameters, join_keys), train_fn, PARAMETER_SCHEMA
            )
            previous_losses = parameters.filter(col("part") == "loss")
            terms = union_tile_inputs(
                trained_df.unionByName(previous_losses),
                idle_df.join(parameters, join_keys),
            )
            with releasing_shuffles(spark):
                parameters = checkpoint.save(
                    sum_arrays_by_key(terms, join_keys, np.float32)
                )
    return _build_tower_model(parameters, entities, settings)


def _build_tower_model(
    parameters: DataFrame, entities: DataFrame, settings: TowerSettings
) -> TowerModel:
    width = settings.width

    @arrow_udf("array<float>")
    def extract_embeddings(states: pa.Array) -> pa.Array:
        return from_matrix(from_row_bytes(states, np.float32)[:, :width])

    dense_and_loss_df = parameters.filter(col("part").isin("dense", "loss"))
    dense = np.zeros((network.count_dense_rows(width), width))
    epoch_loss_sums = np.zeros((settings.epochs, 2))
    for part, idx, sums in collect_bounded(
        dense_and_loss_df, len(dense) + settings.epochs, "dense parameter rows"
    ):
        row = dense[idx] if part == "dense" else epoch_loss_sums[idx]
        row += np.frombuffer(sums, np.float32, len(row))
    entity_states = entities.join(
        parameters.withColumnRenamed("part", "entity"), ["entity", "idx"]
    )
    return TowerModel(
        TowerWeights(network.layer_views(dense)),
        entity_states.select(
            "entity",
            "entity_id",
            extract_embeddings("sums").alias("id_embedding"),
            "features",
        ),
        [total / max(n_pairs, 1) for total, n_pairs in epoch_loss_sums.tolist()],
    )


def _log_standardize(table: DataFrame, tower: str) -> DataFrame:
    """Standardize log(1 + feature). Raw counts span orders of magnitude and would dominate the id embedding."""
    feature_names = TOWER_FEATURES[tower]
    log_df = table.select(
        f"{tower}_id", *[log1p(name).alias(name) for name in feature_names]
    )
    scaler = FeatureScaler.fit(log_df, feature_names)
    return log_df.withColumns({name: scaler.z_score(name) for name in feature_names})


def deal_into_shards(
    feedback: DataFrame, settings: TowerSettings
) -> tuple[DataFrame, int]:
    """Partition purchases into shards. Return rows (tile, customer_idx, article_idx, n) and the number of shards.

    Most customers stay in one shard, so their embedding is shuffled once. A heavy buyer's purchases, including
    repeat purchases of one article, are salted across as many consecutive shards as needed to avoid skew.
    """
    feedback = materialize(
        feedback.select("customer_idx", "article_idx", "n_purchases")
    )
    n_pairs = feedback.agg(F.sum("n_purchases")).first()[0] or 1
    n_shards = max(
        math.ceil(n_pairs / PAIRS_PER_SHARD),
        min(MIN_SHARDS, math.ceil(n_pairs / (8 * settings.batch_size))),
    )
    salts_needed = ceil(
        F.sum("n_purchases") / (MAX_CUSTOMER_SHARE * n_pairs / n_shards)
    )
    salt_counts = feedback.groupBy("customer_idx").agg(
        least(salts_needed, lit(n_shards)).alias("lanes")
    )
    n_purchases = col("n_purchases")
    n_salts = coalesce("lanes", lit(1))
    offset = col("turn")
    salt = (hash_block("article_idx", n_salts) + offset) % n_salts
    sharded_df = (
        feedback.join(salt_counts.filter(col("lanes") > 1), "customer_idx", "left")
        .withColumn("turn", explode(sequence(lit(0), least(n_purchases, n_salts) - 1)))
        .select(
            ((hash_block("customer_idx", n_shards) + salt) % n_shards).alias("tile"),
            "customer_idx",
            "article_idx",
            ceil((n_purchases - offset) / n_salts).alias("n"),
        )
    )
    return materialize(sharded_df), n_shards


def _get_shard_dependencies(
    pairs: DataFrame, entities: DataFrame, settings: TowerSettings
) -> DataFrame:
    """Return the parameter rows each shard needs, with its ``share`` of their steps and its update's merge weight.

    A row used by n pairs in a round moves about 1 - exp(-n / CONVERGENCE_STEPS) of the way to convergence. Shard
    updates are scaled so that their combined progress matches training all those pairs in one shard. The same rule thus
    sums the updates of a rarely used row and averages those of a frequently used one, such as a dense layer's,
    regardless of the number of shards.
    """
    parts = (
        lit("customer"),
        "customer_idx",
        lit("article"),
        "article_idx",
        lit("dense"),
        lit(0).cast("long"),
    )
    steps = F.sum("n") / settings.merges_per_epoch
    usage_df = pairs.select("tile", "n", stack(lit(3), *parts).alias("part", "idx"))
    usage_df = usage_df.groupBy("tile", "part", "idx").agg(steps.alias("steps"))

    def estimate_progress(n_steps: Column) -> Column:
        return -expm1(-n_steps / CONVERGENCE_STEPS)

    change_weight = (
        (estimate_progress(F.sum("steps")) / F.sum(estimate_progress(col("steps"))))
        .cast("float")
        .alias("change_weight")
    )
    merge_weights = usage_df.groupBy("part", "idx").agg(
        F.sum("steps").alias("all_steps"), change_weight
    )
    features = entities.select(col("entity").alias("part"), "idx", "features")
    last_idx = when(
        col("part") == "dense", network.count_dense_rows(settings.width) - 1
    ).otherwise(col("idx"))
    share = (col("steps") / col("all_steps")).cast("float").alias("share")
    return usage_df.join(
        merge_weights.join(features, ["part", "idx"], "left"), ["part", "idx"]
    ).select(
        "tile",
        "part",
        explode(sequence("idx", last_idx)).alias("idx"),
        share,
        "change_weight",
        "features",
    )


def _initialize_parameters(entities: DataFrame, settings: TowerSettings) -> DataFrame:
    def init_weight(position: Column) -> Column:
        return (
            xxhash64(lit(settings.seed), "entity", "idx", position)
            * (INIT_SCALE / 2**63)
        ).cast("float")

    def add_optimiser_state(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = network.Adam.initial_state(to_matrix(batch["vector"], np.float32))
            yield batch.drop_columns("vector").append_column(
                "sums", to_row_bytes(state)
            )

    vector = transform(sequence(lit(1), lit(settings.width)), init_weight)
    dense = network.init_dense_params(
        settings.width, settings.temperature, settings.seed
    )
    dense_rows = [("dense", idx, row) for idx, row in enumerate(dense.tolist())]
    vectors = entities.select(
        col("entity").alias("part"), "idx", vector.alias("vector")
    ).union(
        create_local_dataframe(
            entities.sparkSession,
            dense_rows,
            "part string, idx long, vector array<float>",
        )
    )
    return vectors.mapInArrow(add_optimiser_state, PARAMETER_SCHEMA)


class _Shard:
    """One shard's training data.

    ``needs`` holds its parameter dependencies, sorted by ``PARAMETER_SORT_KEYS``. For each tower, ``places`` holds
    the position in ``needs`` of the row that each pair uses.
    """

    def __init__(self, rows: pa.Table, settings: TowerSettings):
        is_pair = pc.is_null(rows["part"])
        self.settings = settings
        self.tile = rows["tile"][0].as_py()
        self.needs = rows.filter(pc.invert(is_pair)).sort_by(PARAMETER_SORT_KEYS)
        pairs = rows.select(["customer_idx", "article_idx", "n"]).filter(is_pair)
        pairs = pairs.sort_by(
            [("customer_idx", "ascending"), ("article_idx", "ascending")]
        )
        self._purchases = np.repeat(np.arange(len(pairs)), pairs["n"].to_numpy())
        self.places = {}
        self.features = {}
        for tower in TOWER_FEATURES:
            tower_rows = np.flatnonzero(pc.equal(self.needs["part"], tower).to_numpy())
            positions = np.searchsorted(
                self.needs["idx"].to_numpy()[tower_rows],
                pairs[f"{tower}_idx"].to_numpy(),
            )
            self.places[tower] = tower_rows[positions]
            self.features[tower] = to_matrix(
                self.needs["features"].take(tower_rows), np.float32
            )[positions]

    def batches(self, round_number: int) -> list[np.ndarray]:
        """Return the pair indices of each mini-batch in a round."""
        batch_size = self.settings.batch_size
        rounds_per_epoch = self.settings.merges_per_epoch
        epoch, round_in_epoch = divmod(round_number, rounds_per_epoch)
        order = np.random.default_rng(
            [self.settings.seed, epoch, self.tile]
        ).permutation(self._purchases)
        return [
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)[
                round_in_epoch::rounds_per_epoch
            ]
        ]

    def wanted(self, batches: list[np.ndarray]) -> np.ndarray:
        """Return a mask over ``needs`` that selects the dense layers and the embeddings these batches use."""
        is_active = pc.equal(self.needs["part"], "dense").to_numpy().copy()
        for pair_indices in batches:
            for positions in self.places.values():
                is_active[positions[pair_indices]] = True
        return is_active


def _build_schedule(rows: pa.Table, settings: TowerSettings) -> pa.Table:
    """Return a shard's parameter dependencies, with ``wanted`` flagging the rounds that use each one."""
    shard = _Shard(rows, settings)
    is_active = np.zeros(
        (len(shard.needs), settings.epochs * settings.merges_per_epoch), bool
    )
    for round_number in range(is_active.shape[1]):
        is_active[:, round_number] = shard.wanted(shard.batches(round_number))
    return shard.needs.select(["part", "idx", "tile", "share"]).append_column(
        "wanted", from_matrix(is_active)
    )


def _train_shard(
    rows: pa.Table, parameters: pa.Table, round_number: int, settings: TowerSettings
) -> pa.Table:
    """Train one shard for one round. Return its merge term for each parameter row it received, plus a loss row."""
    shard, (epoch, round_in_epoch) = _Shard(rows, settings), divmod(
        round_number, settings.merges_per_epoch
    )
    batches = shard.batches(round_number)
    is_active = shard.wanted(batches)
    dependencies = shard.needs.filter(is_active)
    state_indices = is_active.cumsum() - 1
    state = from_row_bytes(parameters.sort_by(PARAMETER_SORT_KEYS)["sums"], np.float32)
    initial, adam = (
        network.Adam(array, settings.learning_rate, settings.weight_decay)
        for array in (state, state.copy())
    )
    dense_rows = np.arange(
        len(dependencies) - network.count_dense_rows(settings.width), len(dependencies)
    )

    rng = np.random.default_rng([settings.seed, epoch, shard.tile, round_in_epoch + 1])
    loss_sums = np.zeros(2)
    for pair_indices in batches:
        embedding_rows, batch = {
            tower: state_indices[positions[pair_indices]]
            for tower, positions in shard.places.items()
        }, {}
        for tower, features in shard.features.items():
            keep_mask = (
                rng.random((len(pair_indices), network.HIDDEN_UNITS), np.float32)
                >= settings.dropout
            )
            batch[tower] = (
                adam.values[embedding_rows[tower]],
                features[pair_indices],
                keep_mask / np.float32(1 - settings.dropout),
            )
        loss, dense_gradient, id_gradients = network.loss_and_gradients(
            adam.values[dense_rows], batch
        )
        updated_rows = [dense_rows, *[embedding_rows[tower] for tower in id_gradients]]
        adam.step(
            np.concatenate(updated_rows),
            np.vstack([dense_gradient, *id_gradients.values()]),
        )
        loss_sums += loss * len(pair_indices), len(pair_indices)

    terms = dependencies.select(["part", "idx"]).append_column(
        "sums", to_row_bytes(_compute_merge_terms(initial, adam, dependencies))
    )
    loss_row = pa.table(
        [["loss"], [epoch], [loss_sums.astype(np.float32).tobytes()]],
        schema=terms.schema,
    )
    return pa.concat_tables([terms, loss_row])


def _compute_merge_terms(
    initial: network.Adam, final: network.Adam, dependencies: pa.Table
) -> np.ndarray:
    """Compute a shard's terms of the merged state: value updates are weighted, moments averaged and steps summed."""
    share, change_weight = (
        dependencies[name].to_numpy()[:, None] for name in ("share", "change_weight")
    )
    values = share * initial.values + change_weight * (final.values - initial.values)
    steps = share * initial.steps + (final.steps - initial.steps)
    return np.hstack(
        [values, share * final.mean, share * final.square, steps], dtype=np.float32
    )
