"""Near-duplicate detection: sketching, LSH banding, verification on full shingle sets, and connected components.

Identical shingle sets are deduplicated first. In a bucket with more than a few members, each is compared only with one
leader, so a group of a million copies costs a million comparisons. Buckets that still span several components are
resolved exactly by :mod:`shelfwise.llm.crowded_buckets`; bucket sizes are never capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    length,
    min_by,
    posexplode,
    shiftleft,
    sort_array,
    struct,
)

from shelfwise.llm.components import connected_components, with_component
from shelfwise.llm.crowded_buckets import remaining_links
from shelfwise.llm.expressions import text_or_empty
from shelfwise.llm.sketches import SKETCH_SCHEMA, SimilaritySettings
from shelfwise.llm.staging import prepare_id_filter, stage
from shelfwise.llm.text_arrays import chunks
from shelfwise.operators.lookup import salted_join_with_counts, salted_join
from shelfwise.operators.ordering import top_k

# Buckets up to this size are compared pairwise, so they need no second pass.
SMALL_BUCKET = 4


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Null texts,
    texts without words and rows with a null id match nothing and are kept. Rows that share an id are treated as one
    document, matched through any of its texts; each still gets its own output row. Long texts are not truncated.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = stage(
        texts.mapInArrow(
            lambda batches: similarity.sketch_batches(batches), SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    first_aggs = [first(column).alias(column) for column in ("n_shingles", "bands")]
    unique_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("count"), *first_aggs
        )
    )
    canonical_ids = unique_sketches.filter(col("count") > 1).select(
        "digest", col("doc_id").alias("original")
    )
    exact_duplicates = salted_join_with_counts(
        valid_sketches.select("digest", "doc_id"),
        canonical_ids,
        ["digest"],
        "doc_id",
        unique_sketches,
    )

    members = stage(_find_bucket_members(unique_sketches))
    candidate_texts = stage(
        texts.join(
            prepare_id_filter(stage(members.select("doc_id").distinct())),
            "doc_id",
            "semi",
        ).distinct()
    )
    edges = _confirmed(stage(_candidate_pairs(members)), candidate_texts, similarity)
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "original"))
    )

    large_bucket_members = with_component(
        members.filter(col("count") > SMALL_BUCKET).select("bucket", "doc_id"),
        components,
    )
    missing_edges = remaining_links(large_bucket_members, candidate_texts, similarity)
    if not missing_edges.isEmpty():
        components = connected_components(components.union(missing_edges))
    groups = with_component(sketches.select("doc_id", "n_shingles"), components)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate to one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    Rows with a null id are always kept. If several rows share the kept id, the one with the longest text is retained.
    """
    id_counts = (
        find_near_duplicate_groups(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stage(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_rows = documents.join(
        prepare_id_filter(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_id_rows = documents.join(
        prepare_id_filter(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "semi",
    )
    versions = repeated_id_rows.select("doc_id", struct("*").alias("row"))
    longest_rows = top_k(
        versions, ["doc_id"], [length("row.text").desc(), col("row.text")], 1
    ).select("row.*")
    return unique_rows.union(longest_rows).to(documents.schema)


def _find_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, and the bucket's ``count`` and ``leader``, for buckets with several members.

    The leader has the fewest shingles: when members share a common core and each adds its own words, it is the most
    similar to all the others.
    """
    members = unique_sketches.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    leader_sort_key = shiftleft("n_shingles", 32) + F.hash("doc_id")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("count"), min_by("doc_id", leader_sort_key).alias("leader")
    )
    shared_buckets = stage(buckets.filter(col("count") > 1))
    return salted_join_with_counts(
        members.drop("n_shingles"), shared_buckets, ["bucket"], "doc_id", shared_buckets
    )


def _candidate_pairs(members: DataFrame) -> DataFrame:
    """Return distinct (``leader``, ``doc_id``) candidate pairs, fewer than ``SMALL_BUCKET`` per bucket member."""
    is_small = col("count") <= SMALL_BUCKET
    small_buckets = (
        members.filter(is_small)
        .groupBy("bucket")
        .agg(sort_array(collect_list("doc_id")).alias("ids"))
    )
    small_bucket_pairs = small_buckets.select(
        "ids", posexplode("ids").alias("place", "doc_id")
    ).select(explode(F.slice("ids", 1, col("place"))).alias("leader"), "doc_id")
    large_bucket_pairs = members.filter(~is_small).select("leader", "doc_id")
    return (
        small_bucket_pairs.union(large_bucket_pairs)
        .filter(col("leader") != col("doc_id"))
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_leader_shingles = lru_cache(maxsize=1)(similarity.shingles)
        for chunk in chunks(batches):
            text_pairs = zip(
                chunk["leader_text"].to_pylist(), chunk["text"].to_pylist()
            )
            is_match = [
                similarity.links(
                    get_leader_shingles(leader_text), similarity.shingles(text)
                )
                for leader_text, text in text_pairs
            ]
            yield chunk.select(["leader", "doc_id"]).filter(pa.array(is_match))

    leader_texts = texts.select(
        col("doc_id").alias("leader"), col("text").alias("leader_text")
    )
    pairs_with_texts = salted_join(
        pairs.join(texts, "doc_id"), leader_texts, ["leader"], "doc_id", counted=pairs
    )
    return pairs_with_texts.mapInArrow(verify_pairs, "leader long, doc_id long")
