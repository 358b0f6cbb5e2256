"""Two-stage recommender: retrieve and fuse candidates, then rank and diversify them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct

from shelfwise.operators import cold_start
from shelfwise.operators.content import content_candidates
from shelfwise.operators.diversity import (
    cap_categories,
    category,
    maximal_marginal_relevance,
    with_category,
)
from shelfwise.operators.embeddings import best_articles, clip_cosine_scores
from shelfwise.operators.features import FeatureTables, assemble_features
from shelfwise.operators.forest import Forest, ranker_order
from shelfwise.operators.fusion import (
    repartition_by_customer,
    fuse_sources,
    union_source_votes,
)
from shelfwise.operators.history import PurchaseHistory
from shelfwise.operators.interactions import CUSTOMER_ARTICLE_KEYS, filter_by_entity
from shelfwise.operators.link_pruning import HubGraph
from shelfwise.operators.ordering import collect_sorted_list, position
from shelfwise.operators.popularity import PopularLists
from shelfwise.operators.recency import recency_candidates
from shelfwise.operators.short_ids import SurrogateKeys
from shelfwise.session import run_concurrently
from shelfwise.settings import Settings
from shelfwise.sources.workspace import materialize, materialize_with_cleanup

REQUEST_COLUMNS = ["customer_id", "n"]
ENTRY_COLUMNS = ["rank", "article_id", "score", "source_list"]
SHORTLIST_COLUMNS = [*CUSTOMER_ARTICLE_KEYS, "source_list", "score", "place"]


@dataclass(frozen=True)
class Recommendations:
    """``requests`` has rows (customer_id, n, is_cold_start); ``entries`` has one row per recommended article.

    ``pool`` has the candidates (customer_id, n, place, article_id, score) that warm customers' entries were selected from.
    """

    requests: DataFrame
    entries: DataFrame
    pool: DataFrame

    def rows(self) -> DataFrame:
        """Return rows (customer_id, rank, article_id, score, source_list, is_cold_start), for requests of one size."""
        return self.entries.select("customer_id", *ENTRY_COLUMNS, "is_cold_start")

    def lists(self) -> DataFrame:
        """Return one row (customer_id, n, is_cold_start, entries) per request; ``entries`` may be empty."""
        lists = self.entries.groupBy(*REQUEST_COLUMNS).agg(
            collect_sorted_list("rank", struct(*ENTRY_COLUMNS)).alias("entries")
        )
        return self.requests.join(lists, REQUEST_COLUMNS, "left").withColumn(
            "entries", coalesce("entries", array())
        )

    def lists_with_pools(self) -> DataFrame:
        """Return :meth:`lists` with a ``pool`` of (article_id, score), best first; empty for cold-start customers."""
        pools = self.pool.groupBy(*REQUEST_COLUMNS).agg(
            collect_sorted_list("place", struct("article_id", "score")).alias("pool")
        )
        return (
            self.lists()
            .join(pools, REQUEST_COLUMNS, "left")
            .withColumn("pool", coalesce("pool", array()))
        )


@dataclass(frozen=True)
class Ranker:
    """A trained forest and its feature tables."""

    forest: Forest
    features: FeatureTables

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add all features and ``rank_score`` to fused candidates."""
        with_features = self.features.attach(candidates)
        return with_features.withColumn(
            "rank_score",
            self.forest.score(assemble_features(with_features, self.forest.features)),
        )

    def shortlist(self, candidates: DataFrame, length: int) -> DataFrame:
        """Return each customer's top ``length`` fused candidates, with ``category``, ``score`` and ``place``."""
        scored = self.score(candidates)
        rank = position(["customer_id"], ranker_order())
        ranked = scored.withColumns(
            {"category": category(), "score": col("rank_score"), "place": rank}
        )
        return ranked.filter(col("place") <= length)


@dataclass(frozen=True)
class Recommender:
    """The tables and models used to generate recommendations. A retriever or ranker that is None is skipped.

    ``popularity`` has rows (age_group, article_id, score), including the group ``all``, and ``age_groups``
    has rows (customer_id, age_group) for the customers seen in training. With a ``relevance_weight``,
    lists are diversified by maximal marginal relevance over the ``embeddings`` instead of by the category cap.
    """

    settings: Settings
    articles: DataFrame
    profiles: DataFrame
    history: PurchaseHistory
    popularity: DataFrame
    neighbors: DataFrame
    age_groups: DataFrame
    cooccurrence: HubGraph | None = None
    factors: DataFrame | None = None
    embeddings: DataFrame | None = None
    ranker: Ranker | None = None
    relevance_weight: float | None = None

    def candidates(self, customers: DataFrame) -> DataFrame:
        """Return fused candidates for materialized ``customers``. Only popularity can return past purchases."""
        retrievers = self._retrievers(
            customers, self.history.of(customers).materialized()
        )
        sources = {"popularity": retrievers.pop("popularity")()}
        # Materialize one retriever at a time, so their shuffle files and intermediate tables never pile up on disk.
        sources |= {
            name: materialize_with_cleanup(customers.sparkSession, retrieve)
            for name, retrieve in retrievers.items()
        }
        return fuse_sources(sources, self.settings.fusion)

    def votes(self, customers: DataFrame) -> DataFrame:
        """Return all retrievers' candidates for materialized ``customers``, before fusion and truncation."""
        return union_source_votes(
            self._retrieve(customers, self.history.of(customers).materialized())
        )

    def _retrieve(
        self,
        customers: DataFrame,
        history: PurchaseHistory,
        popular_lists: PopularLists | None = None,
    ) -> dict[str, DataFrame]:
        retrievers = self._retrievers(customers, history, popular_lists)
        return dict(
            zip(
                retrievers,
                run_concurrently(customers.sparkSession, *retrievers.values()),
            )
        )

    def _retrievers(
        self,
        customers: DataFrame,
        history: PurchaseHistory,
        popular_lists: PopularLists | None = None,
    ) -> dict[str, Callable[[], DataFrame]]:
        settings, customers = self.settings, customers.select("customer_id")

        def retrieve_popular() -> DataFrame:
            lists = popular_lists or PopularLists(
                self.popularity, settings.popularity.candidates
            )
            # Repartition before joining the lists to shuffle one row per customer instead of one per article.
            audience = repartition_by_customer(
                customers.distinct().join(self.age_groups, "customer_id", "left")
            )
            return lists.for_audience(audience, settings.popularity.candidates)

        retrievers = {
            "popularity": retrieve_popular,
            "content": partial(
                content_candidates,
                history.latest,
                history.bought,
                self.neighbors,
                settings.content.candidates,
            ),
        }
        if self.cooccurrence is not None:
            retrievers["recency"] = partial(
                recency_candidates, history.bought, self.cooccurrence, settings.recency
            )
        if self.factors is not None:
            retrievers["als"] = partial(
                best_articles, self.factors, history.bought, settings.als.candidates
            )
        if self.embeddings is not None:
            tower_settings = settings.towers
            search = partial(
                best_articles,
                self.embeddings,
                history.bought,
                tower_settings.candidates,
                tower_settings.indexed,
            )
            retrievers["two_tower"] = lambda: clip_cosine_scores(search())
        return retrievers

    def recommend(
        self, requests: DataFrame, precomputed_candidates: DataFrame | None = None
    ) -> Recommendations:
        """Generate final lists for rows (customer_id, n); without a column ``n``, lists have the default size.

        Cold-start customers get a blend of content and popularity. For warm customers, the top 2n candidates are
        reduced to n with a cap per product type. Already fused ``precomputed_candidates`` replace retrieval;
        a warm customer who has none falls back to the overall best sellers.
        """
        settings = self.settings
        n = col("n") if "n" in requests.columns else lit(settings.lists.size)
        distinct_requests = requests.select("customer_id", n.alias("n")).distinct()
        purchase_counts = self.history.bought.groupBy("customer_id").agg(
            F.sum("n_purchases").alias("n_train")
        )
        audience = materialize(
            cold_start.with_profile_age_group(distinct_requests, self.profiles)
            .join(purchase_counts, "customer_id", "left")
            .fillna({"n_train": 0})
            .withColumn("is_cold_start", col("n_train") < settings.lists.warm_from)
        )
        spark = requests.sparkSession
        max_n = audience.agg(F.max("n")).first()[0] or 0
        cold_requests = audience.filter("is_cold_start")
        warm_requests = audience.filter("NOT is_cold_start").select(*REQUEST_COLUMNS)
        popular_lists, (cold_history, warm_history) = run_concurrently(
            spark,
            partial(
                PopularLists,
                self.popularity,
                max(max_n, settings.popularity.candidates),
            ),
            partial(
                self.history.split,
                audience if precomputed_candidates is None else cold_requests,
                "is_cold_start",
            ),
        )
        cold_entries, (warm_entries, pool) = run_concurrently(
            spark,
            partial(
                cold_start.cold_lists,
                cold_requests,
                cold_history,
                self.neighbors,
                popular_lists,
                settings,
            ),
            partial(
                self._warm_lists,
                warm_requests,
                warm_history,
                precomputed_candidates,
                popular_lists,
                max_n,
            ),
        )
        cold_entries = cold_entries.drop("source_name").withColumns(
            {"source_list": lit(""), "is_cold_start": lit(True)}
        )
        entries = cold_entries.unionByName(
            warm_entries.withColumn("is_cold_start", lit(False))
        )
        return Recommendations(
            audience.select(*REQUEST_COLUMNS, "is_cold_start"), entries, pool
        )

    def _warm_lists(
        self,
        warm_requests: DataFrame,
        history: PurchaseHistory,
        precomputed_candidates: DataFrame | None,
        popular_lists: PopularLists,
        max_n: int,
    ) -> tuple[DataFrame, DataFrame]:
        if precomputed_candidates is None:
            fused = fuse_sources(
                self._retrieve(warm_requests, history, popular_lists),
                self.settings.fusion,
            )
            return self._picked(fused, warm_requests, max_n)
        entries, pool = self._picked(precomputed_candidates, warm_requests, max_n)
        unmatched_requests = warm_requests.join(
            precomputed_candidates.filter(col("fusion_rank") == 1),
            "customer_id",
            "left_anti",
        )
        fallback = popular_lists.overall_for(unmatched_requests, col("n"))
        return (
            entries.unionByName(
                fallback.withColumn("source_list", lit("")).select(
                    *REQUEST_COLUMNS, *ENTRY_COLUMNS
                )
            ),
            pool,
        )

    def _picked(
        self, candidates: DataFrame, warm_requests: DataFrame, max_n: int
    ) -> tuple[DataFrame, DataFrame]:
        """Shortlist each customer's top candidates by ranker score or fusion rank, then apply :meth:`_diversified`."""
        if self.ranker is not None:
            scored = self.ranker.shortlist(candidates, 2 * max_n)
            return self._diversified(
                scored.select(*SHORTLIST_COLUMNS, "category"), warm_requests
            )
        # Limit per customer, so that one large request does not lengthen every other customer's shortlist.
        rank_limits = warm_requests.groupBy("customer_id").agg(
            (2 * F.max("n").cast("long")).alias("reach")
        )
        top_candidates = candidates.filter(col("fusion_rank") <= 2 * max_n).join(
            rank_limits, "customer_id"
        )
        top_candidates = top_candidates.filter(col("fusion_rank") <= col("reach"))
        top_candidates = top_candidates.withColumnsRenamed(
            {"fused_score": "score", "fusion_rank": "place"}
        ).select(*SHORTLIST_COLUMNS)
        surrogate_keys = SurrogateKeys(warm_requests)
        # Materializing the shortlist releases the retrieval and fusion shuffle files before it is shuffled by article.
        shortlist = with_category(
            materialize(surrogate_keys.shorten(top_candidates)), self.articles
        )
        return tuple(
            map(
                surrogate_keys.restore,
                self._diversified(shortlist, surrogate_keys.shorten(warm_requests)),
            )
        )

    def _diversified(
        self, shortlist: DataFrame, warm_requests: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return each request's n diversified articles with their ``rank``, and its pool of the top 2n candidates."""
        in_pool = col("place") <= 2 * col("n").cast("long")
        pool = shortlist.join(warm_requests, "customer_id").filter(in_pool)
        if self.relevance_weight is None:
            # Whether a candidate passes the cap does not depend on n, so the cap is applied once per customer.
            capped = cap_categories(
                shortlist, "place", self.settings.lists.max_per_category
            )
            selected = capped.join(warm_requests, "customer_id").filter(
                in_pool & (col("rank") <= col("n"))
            )
        else:
            pool = materialize(pool)
            article_embeddings = filter_by_entity(self.embeddings, "article")
            ranked_pool = pool.withColumnRenamed("place", "rank")
            selected = maximal_marginal_relevance(
                ranked_pool,
                article_embeddings,
                self.relevance_weight,
                self.settings.towers.width,
            )
        return selected.select(*REQUEST_COLUMNS, *ENTRY_COLUMNS), pool
