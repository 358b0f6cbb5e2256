"""Train the two-stage model, save it to a directory and load it back."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

import shelfwise
from shelfwise.operators import als, ranker, recency, towers
from shelfwise.operators.features import FeatureTables, get_ranker_feature_names
from shelfwise.operators.forest import Forest, compute_feature_importance
from shelfwise.operators.history import PurchaseHistory
from shelfwise.operators.popularity import OVERALL_GROUP
from shelfwise.operators.ranking_set import (
    EmptyRankingSetError,
    describe_labels,
    with_holdout_flag,
    label_candidates,
)
from shelfwise.operators.recommender import Ranker, Recommender
from shelfwise.operators.segments import Centroids
from shelfwise.plans.data import RetailData
from shelfwise.plans.tables import DerivedTables, stage
from shelfwise.session import run_concurrently
from shelfwise.settings import DEFAULTS, Settings
from shelfwise.sources.bucketed import BucketedTable
from shelfwise.sources.files import FileStore
from shelfwise.sources.inputs import Snapshot
from shelfwise.sources.outputs import OutputFolder, VersionedTable
from shelfwise.sources.workspace import (
    materialize,
    get_shared_folder,
    create_local_dataframe,
)

ARTIFACTS = (
    "id_index",
    "user_history",
    "user_features",
    "item_features",
    "user_affinities",
    "covisitation",
    "popularity_global",
    "popularity_by_segment",
    "recency_cooccurrence",
    "tfidf_vectors",
    "als_fit",
    "tower_fit",
    "segment_fit",
    "ranker",
)
# Stages needed to serve from the model directory alone, and auxiliary tables written by other stages.
SERVING_STAGES = (
    "catalog",
    "customer_ages",
    "pairs",
    "latest_purchases",
    "content_neighbors",
)
SIDE_TABLES = (
    "tower_units",
    "tower_inputs",
    "tower_losses",
    "segment_centres",
    "segment_scaling",
    "ranker_rounds",
)
RETRIEVER_STAGES = (
    "als_fit",
    "tower_fit",
    "popularity_global",
    "popularity_by_segment",
    "recency_cooccurrence",
)
FEATURE_TABLES = ("user_features", "user_affinities", "catalog")
# Bucketing column of each table that is joined by customer at serving time.
CUSTOMER_KEYS = {
    **dict.fromkeys(
        (
            "pairs",
            "latest_purchases",
            "customer_ages",
            "user_features",
            "user_affinities",
        ),
        "customer_id",
    ),
    **dict.fromkeys(("als_fit", "tower_fit"), "entity_id"),
}
ROUNDS_SCHEMA = "n_trees int, train_ndcg double, holdout_ndcg double, is_best boolean, split_features array<string>"
RECIPE_FILE = "recipe.json"
MANIFEST_FILE = "manifest.json"


def _fingerprint(document: dict) -> str:
    return hashlib.sha256(json.dumps(document, sort_keys=True).encode()).hexdigest()[
        :20
    ]


def _get_stage_table(folder: OutputFolder, name: str) -> VersionedTable:
    if name in CUSTOMER_KEYS:
        return BucketedTable(folder.spark, f"{folder.path}/{name}", CUSTOMER_KEYS[name])
    return folder.table(name)


def _build_retrieval_recommender(
    get_table: Callable[[str], DataFrame], settings: Settings
) -> Recommender:
    """Build a retrieval-only recommender with all five retrievers from a model's tables."""
    overall_df = (
        get_table("popularity_global")
        .filter(col("rank").isNotNull())
        .withColumn("age_group", lit(OVERALL_GROUP))
    )
    return Recommender(
        settings,
        articles=get_table("catalog"),
        profiles=get_table("customer_ages"),
        history=PurchaseHistory(get_table("pairs"), get_table("latest_purchases")),
        popularity=get_table("popularity_by_segment")
        .unionByName(overall_df)
        .drop("rank"),
        neighbors=get_table("content_neighbors"),
        age_groups=get_table("user_features").select("customer_id", "age_group"),
        cooccurrence=recency.build_search_graph(get_table("recency_cooccurrence")),
        factors=get_table("als_fit"),
        embeddings=get_table("tower_fit"),
    )


def _build_two_stage_recommender(
    get_table: Callable[[str], DataFrame], settings: Settings
) -> Recommender:
    forest = Forest.from_table(
        get_table("ranker"), get_ranker_feature_names(settings.ranker)
    )
    ranking_stage = Ranker(forest, FeatureTables(*map(get_table, FEATURE_TABLES)))
    return replace(
        _build_retrieval_recommender(get_table, settings), ranker=ranking_stage
    )


class SavedModel:
    """A model loaded from a self-contained directory. The manifest is written last and must be present."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.folder = OutputFolder(spark, "model", model_dir)
        file_store = FileStore(spark)
        if not file_store.exists(f"{self.folder.path}/{MANIFEST_FILE}"):
            raise FileNotFoundError(f"{model_dir} holds no complete model")
        self.manifest = file_store.read_json(f"{self.folder.path}/{MANIFEST_FILE}")
        self.settings = Settings.from_dict(self.manifest["settings"])
        missing_tables = [
            name
            for name in self.manifest["tables"]
            if not self.folder.table(name).versions()
        ]
        if missing_tables:
            raise FileNotFoundError(
                f"the model in {model_dir} lacks the tables {missing_tables}"
            )

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a table listed in the manifest."""
        return _get_stage_table(self.folder, name).latest()

    def together(self, *names: str) -> list[DataFrame]:
        """Read several tables, with the same interface as :meth:`Trainer.together`."""
        return list(map(self.table, names))

    def retrieval(self) -> Recommender:
        """Return a recommender with the five retrievers and no ranker."""
        return _build_retrieval_recommender(self.table, self.settings)

    def recommender(self) -> Recommender:
        """Return the two-stage recommender (retrieval and ranking)."""
        return _build_two_stage_recommender(self.table, self.settings)

    def publish_lists(self, data: RetailData, output: str | None = None) -> DataFrame:
        """Publish recommendations for all customers, replacing those in ``output`` or the model directory."""
        table = (
            OutputFolder(data.spark, "lists", output).table("lists")
            if output
            else self._own_lists(data)
        )
        return table.publish(self.recommender().recommend(data.customers).rows())

    def lists(self, data: RetailData) -> DataFrame:
        """Return the recommendations saved with the model for these exact inputs, publishing them if missing."""
        table = self._own_lists(data)
        return table.latest() if table.versions() else self.publish_lists(data)

    def lists_of(self, customers_df: DataFrame, data: RetailData) -> DataFrame:
        """Return :meth:`lists` for the given distinct customers. If none are published, compute only theirs."""
        table = self._own_lists(data)
        if table.versions():
            return table.latest().join(customers_df, "customer_id")
        return self.recommender().recommend(customers_df).rows()

    def _own_lists(self, data: RetailData) -> VersionedTable:
        return self.folder.table(f"lists-{_fingerprint(data.signature())}")

    def inventory(self) -> DataFrame:
        """Return (artifact, n_rows) for each saved artifact. For the ranker, ``n_rows`` is the number of trees."""

        def count_rows(name: str) -> DataFrame:
            n_rows = count_distinct("tree_id") if name == "ranker" else count("*")
            return self.table(name).agg(
                lit(name).alias("artifact"), n_rows.alias("n_rows")
            )

        return reduce(DataFrame.union, map(count_rows, ARTIFACTS))

    def save(self, model_dir: str) -> None:
        """Copy the model to another directory, which must not contain a different model."""
        target = OutputFolder(self.folder.spark, "model", model_dir)
        _register_recipe(
            target,
            {key: value for key, value in self.manifest.items() if key != "tables"},
        )

        def copy_table(name: str) -> None:
            _get_stage_table(target, name).write_once(0, partial(self.table, name))

        run_concurrently(
            target.spark,
            *[partial(copy_table, name) for name in self.manifest["tables"]],
        )
        _publish_manifest(target, self.manifest)


def _register_recipe(folder: OutputFolder, recipe: dict) -> None:
    """Record or validate a directory's inputs and settings, so that stages of different models are never mixed."""
    file_store = FileStore(folder.spark)
    path = f"{folder.path}/{RECIPE_FILE}"
    if not file_store.exists(path):
        file_store.write_json(path, recipe)
    elif file_store.read_json(path) != recipe:
        raise ValueError(
            f"{folder.path} belongs to a model with other inputs or settings; choose a new folder"
        )


def _publish_manifest(folder: OutputFolder, manifest: dict) -> None:
    file_store = FileStore(folder.spark)
    path = f"{folder.path}/{MANIFEST_FILE}"
    if not file_store.exists(path):
        file_store.write_json(path, manifest)


class Trainer(DerivedTables):
    """Fits the model stage by stage, checkpointing each so that a restart builds only the missing stages.

    Without a ``model_dir``, the directory name is a hash of the inputs and settings, so jobs that request
    the same model share one fit. It is created under ``parent``, which defaults to the shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | Snapshot,
        settings: Settings = DEFAULTS,
        model_dir: str | None = None,
        parent: str | None = None,
    ):
        super().__init__(spark, data_dir, settings)
        recipe = {
            "library": shelfwise.__version__,
            "inputs": self.signature(),
            "settings": asdict(settings),
        }
        self.recipe = json.loads(json.dumps(recipe))
        self._unsaved: dict[str, DataFrame] = {}
        model_dir = (
            model_dir
            or f"{parent or get_shared_folder(spark)}/model-{_fingerprint(self.recipe)}"
        )
        self.folder = OutputFolder(spark, "model", model_dir)
        _register_recipe(self.folder, self.recipe)

    def stores(self, name: str) -> bool:
        return True

    def keep(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage from the model directory, building and saving it first if it is missing."""
        return _get_stage_table(self.folder, name).write_once(
            0, lambda: self._unsaved.setdefault(name, build_fn())
        )

    def train(self) -> SavedModel:
        """Run all stages, then publish the manifest to mark the model as complete."""
        self.check_columns()
        self.together(*ARTIFACTS, *SERVING_STAGES)
        _publish_manifest(
            self.folder,
            {**self.recipe, "tables": [*ARTIFACTS, *SERVING_STAGES, *SIDE_TABLES]},
        )
        return SavedModel(self.spark, self.folder.path)

    def retrieval(self) -> Recommender:
        """Return a recommender with the five retrievers, fitting any stages that they still need."""
        self.check_columns()
        self.together(*RETRIEVER_STAGES, *SERVING_STAGES, "user_features")
        return _build_retrieval_recommender(partial(getattr, self), self.settings)

    def recommender(self) -> Recommender:
        """Return the two-stage recommender. Tables built by this trainer use their query plans, not saved copies."""

        def get_fitted_table(name: str) -> DataFrame:
            saved_df = getattr(self, name)
            return (
                materialize(self._unsaved[name]) if name in self._unsaved else saved_df
            )

        return _build_two_stage_recommender(get_fitted_table, self.settings)

    @stage
    def customer_ages(self) -> DataFrame:
        return self.profiles

    @stage
    def als_fit(self) -> DataFrame:
        """Fit ALS and return (entity, entity_id, factors) rows."""
        return als.fit_factors(
            self.feedback,
            self.id_index,
            self.settings.als,
            f"{self.folder.path}/als_iterations",
        )

    @stage
    def tower_fit(self) -> DataFrame:
        """Fit the two-tower model, save its weights, inputs and losses, and return (entity, entity_id, embedding)."""
        input_dfs = self.together("feedback", "id_index", "behaviour", "article_sales")
        model = towers.fit_towers(
            *input_dfs, self.settings.towers, f"{self.folder.path}/tower_iterations"
        )
        losses_df = create_local_dataframe(
            self.spark,
            list(enumerate(model.epoch_losses, 1)),
            "epoch int, mean_loss double",
        )
        self.folder.report(tower_epoch_losses=model.epoch_losses)
        self.folder.table("tower_losses").publish(losses_df)
        self.folder.table("tower_units").publish(model.weights.to_table(self.spark))
        embeddings_df = model.weights.embed(
            self.folder.table("tower_inputs").publish(model.inputs)
        )
        return embeddings_df.withColumn(
            "embedding", col("embedding").cast("array<float>")
        )

    @stage
    def segment_fit(self) -> DataFrame:
        """Fit k-means, save the scaler and centroids, and return each training customer's segment."""
        customers_df, scaler = self.standardized
        centroids = Centroids.fit(customers_df, self.settings.segments)
        self.folder.table("segment_scaling").publish(scaler.to_table(self.spark))
        self.folder.table("segment_centres").publish(centroids.to_table(self.spark))
        return centroids.assign(customers_df).select(
            "customer_id", "segment_id", "centre", "squared_distance"
        )

    @stage
    def ranker(self) -> DataFrame:
        """Fit the ranker and return its tree nodes. Only this stage reads validation purchases, as labels."""
        customers_df = materialize(
            self.buyers("val").join(self.buyers("train"), "customer_id")
        )
        if customers_df.isEmpty():
            raise EmptyRankingSetError
        retrieval = self.retrieval()
        features = FeatureTables(*self.together(*FEATURE_TABLES))
        settings = self.settings.ranker
        feature_names = get_ranker_feature_names(self.settings.ranker)
        labelled_df = materialize(
            label_candidates(
                retrieval.candidates(customers_df),
                features,
                self.truth("val"),
                feature_names,
            )
        )
        iterations_dir = f"{self.folder.path}/ranker_iterations"
        if settings.early_stopping:
            forest, curve = ranker.fit_with_early_stopping(
                with_holdout_flag(labelled_df), settings, iterations_dir
            )
            round_rows = _build_round_rows(curve.grown, curve.points, curve.best)
        else:
            forest = ranker.fit_ranker(labelled_df, settings, iterations_dir)
            round_rows = _build_round_rows(
                forest, [(None, None)] * (settings.trees + 1), settings.trees
            )
        self.folder.table("ranker_rounds").publish(
            create_local_dataframe(self.spark, round_rows, ROUNDS_SCHEMA)
        )
        nodes_df = forest.to_table(self.spark)
        top_features = {
            row.feature_name: row.importance
            for row in compute_feature_importance(nodes_df, feature_names).head(10)
        }
        self.folder.report(
            ranking_set=describe_labels(labelled_df), most_used_features=top_features
        )
        return nodes_df


def _build_round_rows(
    forest: Forest, ndcg_history: list[tuple], best_n_trees: int
) -> list[tuple]:
    """Build one ``ROUNDS_SCHEMA`` row per boosting round, from zero trees to the last tree trained."""
    rounds = enumerate(zip(ndcg_history, [[], *forest.split_features()], strict=True))
    return [
        (n_trees, *metrics, n_trees == best_n_trees, features)
        for n_trees, (metrics, features) in rounds
    ]


def load_model_or_trainer(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> SavedModel | Trainer:
    """Load the complete model in ``model_dir`` regardless of its training data, or return an on-demand trainer."""
    if model_dir and FileStore(spark).exists(f"{model_dir}/{MANIFEST_FILE}"):
        return SavedModel(spark, model_dir)
    return Trainer(spark, data_dir, settings, model_dir)


def load_or_train(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> SavedModel:
    """Load the complete model in ``model_dir`` regardless of its training data, or train one if there is none."""
    model = load_model_or_trainer(spark, data_dir, settings, model_dir)
    return model if isinstance(model, SavedModel) else model.train()
