"""Exact fallback for large buckets whose members still span multiple components.

Such buckets usually come from a passage shared by many otherwise different documents. A document can only link to
another component if enough of its shingles occur in other components, so a single aggregation by shingle prunes the
rest. The remaining candidates are grouped into neighbourhoods connected by shared buckets and compared in bounded-size
tiles. A neighbourhood's largest component is never compared with itself, and each tile returns only edges that merge
components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
)

from shelfwise.functions.arrays import to_list_array
from shelfwise.llm.components import connected_components, with_component
from shelfwise.llm.sketches import SimilaritySettings
from shelfwise.llm.staging import stage
from shelfwise.llm.text_arrays import chunks
from shelfwise.operators.lookup import salted_join_with_counts
from shelfwise.operators.tiles import hash_block
from shelfwise.session import wide_partitions

# Target block size in characters. A fixed per-document overhead limits how many tiny documents share a block.
BLOCK_CHARACTERS = 1_000_000
CHARACTERS_PER_DOCUMENT = 1000
MATRIX_COLUMNS = 2048


def remaining_links(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return enough edges to merge all components that are connected by a similar pair within a bucket.

    ``members`` has ``bucket``, ``doc_id`` and ``component_id``; ``texts`` has ``doc_id`` and ``text``.
    """
    members = _filter_multi_component_groups(stage(members), "bucket")
    candidates = stage(
        members.select("doc_id", "component_id").distinct().join(texts, "doc_id")
    )
    if not candidates.isEmpty():
        candidates = stage(
            candidates.join(
                _find_linkable_documents(candidates, similarity), "doc_id", "semi"
            )
        )
    if candidates.isEmpty():
        return candidates.select("doc_id", "component_id")

    members = stage(
        _filter_multi_component_groups(
            stage(members.drop("first").join(candidates, "doc_id", "semi")), "bucket"
        )
    )
    neighbourhoods = connected_components(members.select("doc_id", "first"))
    documents = stage(
        with_component(
            candidates.join(members, "doc_id", "semi"), neighbourhoods, "neighbourhood"
        )
    )
    tile = ["neighbourhood", "low", "high"]
    tiles = (
        _assign_tiles(documents)
        .repartition(wide_partitions(texts.sparkSession), *tile)
        .groupBy(*tile)
    )
    return stage(
        tiles.applyInArrow(
            lambda rows: _find_tile_links(rows, similarity), "a long, b long"
        )
    )


def _filter_multi_component_groups(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple components, adding the minimum ``doc_id`` per key as ``first``."""
    groups = rows.groupBy(key).agg(
        count("*").alias("count"),
        F.min("doc_id").alias("first"),
        (F.min("component_id") < F.max("component_id")).alias("mixed"),
    )
    mixed_groups = stage(groups.filter("mixed"))
    return salted_join_with_counts(
        rows, mixed_groups.select(key, "first"), [key], "doc_id", mixed_groups
    )


def _find_linkable_documents(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ids of documents whose fraction of shingles shared with other components meets the threshold."""

    def hash_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingle_sets = similarity.hashed_sets(chunk["text"])
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                [len(hashes) for hashes in shingle_sets],
            )
            yield chunk.select(["doc_id", "component_id"]).append_column(
                "shingles", shingles
            )

    shingled = documents.mapInArrow(
        hash_shingles, "doc_id long, component_id long, shingles array<long>"
    )
    postings = (
        shingled.withColumn("size", size("shingles"))
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )
    shared_counts = (
        _filter_multi_component_groups(postings, "shingle")
        .groupBy("doc_id", "size")
        .count()
    )
    return shared_counts.filter(
        100 * col("count") >= similarity.percent * col("size").cast("long")
    )


def _assign_tiles(documents: DataFrame) -> DataFrame:
    """Replicate each document to every tile of its block. A tile is a (``low``, ``high``) block pair in a neighbourhood.

    The largest component's blocks are numbered last and never appear as ``low``.
    """
    weight = F.sum(length("text") + CHARACTERS_PER_DOCUMENT).alias("weight")
    component_stats = documents.groupBy("neighbourhood", "component_id").agg(
        weight, count("*").alias("count")
    )
    layouts = stage(
        component_stats.groupBy("neighbourhood").agg(
            F.sum("count").alias("count"),
            F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
            ceil(F.max("weight") / BLOCK_CHARACTERS).alias("large_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / BLOCK_CHARACTERS).alias(
                "other_blocks"
            ),
        )
    )
    in_largest = col("component_id") == col("largest")
    other_blocks = col("other_blocks")
    large_blocks = col("large_blocks")
    block = when(
        in_largest, other_blocks + hash_block("doc_id", large_blocks)
    ).otherwise(hash_block("doc_id", other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest, other_blocks).otherwise(other_blocks + large_blocks) - 1,
    )
    return (
        salted_join_with_counts(
            documents, layouts, ["neighbourhood"], "doc_id", layouts
        )
        .select(
            *documents.columns,
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _find_tile_links(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return a spanning forest of the similarity edges between a tile's two blocks, as pairs of component ids."""
    texts = tile["text"].combine_chunks()
    blocks = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingle_sets = similarity.hashed_sets(texts)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    is_similar = similarity.reached(
        _count_shared_shingles(shingle_sets, low_rows, high_rows),
        sizes[low_rows, None],
        sizes[high_rows],
    )

    components = tile["component_id"].to_numpy().copy()
    edges = []
    for row, match_mask in zip(low_rows, is_similar):
        candidates = high_rows[match_mask]
        while len(candidates := candidates[components[candidates] != components[row]]):
            candidate, candidates = candidates[0], candidates[1:]
            if similarity.links(
                *(similarity.shingles(texts[i].as_py()) for i in (row, candidate))
            ):
                edges.append((components[row], components[candidate]))
                components[components == components[candidate]] = components[row]
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets indexed by ``rows`` and ``columns`` via incidence matrix products."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    set_ids = set_ids[is_shared]
    shared_ids = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    chunk_ids, offsets = np.divmod(shared_ids, MATRIX_COLUMNS)
    shared_counts = np.zeros((len(rows), len(columns)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(shingle_sets), MATRIX_COLUMNS), np.float32)
        incidence[set_ids[chunk_ids == chunk_id], offsets[chunk_ids == chunk_id]] = 1
        shared_counts += incidence[rows] @ incidence[columns].T
    return shared_counts
