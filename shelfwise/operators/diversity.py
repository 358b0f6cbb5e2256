"""Diversity re-ranking to limit near-duplicate articles in recommendation lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from shelfwise.functions.arrays import flatten_values, list_lengths, normalize_rows
from shelfwise.functions.vectors import EMBEDDING_WIDTH, is_valid_embedding
from shelfwise.operators.ordering import position
from shelfwise.session import wide_partitions

UNKNOWN_CATEGORY = "unknown"
LIST_KEYS = ["customer_id", "n"]
LIST_BATCH_SIZE = 128


def category(unknown: str = UNKNOWN_CATEGORY) -> Column:
    """Return the article's product type, or ``unknown`` if it is null."""
    return coalesce("product_type_name", lit(unknown))


def with_category(
    rows: DataFrame, articles: DataFrame, unknown: str = UNKNOWN_CATEGORY
) -> DataFrame:
    """Add each row's :func:`category` by joining to ``articles``."""
    joined = rows.join(
        articles.select("article_id", "product_type_name"), "article_id", "left"
    )
    return joined.select(*rows.columns, category(unknown).alias("category"))


def cap_categories(
    candidates: DataFrame, order_col: str, max_per_category: int
) -> DataFrame:
    """Keep the first ``max_per_category`` rows per customer and ``category`` by ``order_col``, and assign ``rank``."""
    return (
        candidates.repartition("customer_id")
        .withColumn("_in_category", position(["customer_id", "category"], [order_col]))
        .filter(col("_in_category") <= max_per_category)
        .drop("_in_category")
        .withColumn("rank", position(["customer_id"], [order_col]))
    )


def maximal_marginal_relevance(
    candidates: DataFrame,
    vectors: DataFrame,
    relevance_weight: float,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Select ``n`` candidates per list, trading off relevance against similarity to those already selected.

    ``candidates`` has rows (customer_id, n, rank, article_id, score, ...) and ``vectors`` has rows
    (article_id, embedding). Returns the selected rows, with ``rank`` set to the selection order. Articles
    without a valid embedding have zero similarity to all others, and lists of at most ``n`` keep their order.

    Implements MMR (Carbonell and Goldstein, 1998). Greedy selection is sequential, so each list, already
    truncated by retrieval, is processed within a single task.
    """
    fields = [
        "article_id",
        *[
            name
            for name in candidates.columns
            if name not in (*LIST_KEYS, "article_id")
        ],
    ]
    lists = (
        candidates.join(
            vectors.filter(is_valid_embedding("embedding", width)), "article_id", "left"
        )
        .repartition(wide_partitions(candidates.sparkSession), *LIST_KEYS)
        .groupBy(*LIST_KEYS)
        .agg(sort_array(collect_list(struct(*fields, "embedding"))).alias("entries"))
    )

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), LIST_BATCH_SIZE):
                yield _select_mmr_batch(
                    batch.slice(start, LIST_BATCH_SIZE), fields, relevance_weight, width
                )

    return lists.mapInArrow(
        rerank_partition, candidates.select(*LIST_KEYS, *fields).schema
    ).select(*candidates.columns)


def _select_mmr_batch(
    lists: pa.RecordBatch, fields: list[str], relevance_weight: float, width: int
) -> pa.RecordBatch:
    entries = lists["entries"].flatten()
    lengths = list_lengths(lists["entries"])
    n_to_select = np.minimum(lists["n"].to_numpy(), lengths)[:, None]
    available = np.arange(lengths.max()) < lengths[:, None]
    entry_idx = (
        np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
        + (np.cumsum(lengths) - lengths)[:, None]
    )
    embeddings = np.zeros((len(entries), width))
    has_embedding = pc.is_valid(entries.field("embedding")).to_numpy(
        zero_copy_only=False
    )
    embeddings[has_embedding] = flatten_values(entries.field("embedding")).reshape(
        -1, width
    )
    unit_vectors = normalize_rows(embeddings)[entry_idx]
    relevance = _normalize_relevance(entries.field("score").to_numpy()[entry_idx])
    rank_priority = -entries.field("rank").to_numpy()[entry_idx]

    list_idx, max_similarity, selections = (
        np.arange(len(lists)),
        np.zeros(available.shape),
        [],
    )
    for _ in range(max(n_to_select.max(), 1)):
        mmr_scores = np.round(
            relevance_weight * relevance - (1 - relevance_weight) * max_similarity, 9
        )
        best_idx = np.where(
            available,
            np.where(lengths[:, None] > n_to_select, mmr_scores, rank_priority),
            -np.inf,
        ).argmax(axis=1)
        available[list_idx, best_idx] = False
        max_similarity = np.maximum(
            max_similarity,
            (unit_vectors @ unit_vectors[list_idx, best_idx][:, :, None])[:, :, 0],
        )
        selections.append(entry_idx[list_idx, best_idx])

    list_idx, positions = np.nonzero(np.arange(len(selections)) < n_to_select)
    selected = entries.take(np.column_stack(selections)[list_idx, positions])
    columns = {name: lists[name].take(list_idx) for name in LIST_KEYS} | {
        name: selected.field(name) for name in fields
    }
    return pa.record_batch(columns | {"rank": (positions + 1).astype(np.int32)})


def _normalize_relevance(scores: np.ndarray) -> np.ndarray:
    """Divide scores by the list's maximum. If it is not positive, min-max scale instead to preserve their order."""
    max_score = scores.max(axis=1, keepdims=True)
    min_score = scores.min(axis=1, keepdims=True)
    offset = np.where(max_score > 0, 0, min_score)
    return np.divide(
        scores - offset,
        max_score - offset,
        out=np.ones(scores.shape),
        where=max_score > offset,
    )
