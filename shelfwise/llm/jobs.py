"""Jobs that run the corpus operators on a data directory with production settings.

When an operator returns text or token ids, its job outputs their digests, which are small enough to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfwise.llm import tables
from shelfwise.llm.classifier import fit_quality_model
from shelfwise.llm.clustering import cluster_embeddings
from shelfwise.llm.decontamination import find_contamination
from shelfwise.llm.licenses import find_licenses
from shelfwise.llm.mixing import plan_mixture
from shelfwise.llm.near_duplicates import find_near_duplicate_groups
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality_rules import assess_quality
from shelfwise.llm.secret_scan import PATTERNS, find_secrets
from shelfwise.llm.sketches import SimilaritySettings
from shelfwise.llm.substrings import remove_repeated_spans
from shelfwise.llm.urls import UrlRule, filter_urls, is_thin_or_repetitive

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
QUALITY_SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per pattern, a digest of those matches, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return find_licenses(tables.documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, either by rule or because its path template yields low-quality pages."""
    return filter_urls(
        tables.pages(spark, data_dir), is_thin_or_repetitive(col("html")), URL_RULES
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition counts, its divergence from typical text, and whether it passes the filter."""
    return assess_quality(tables.documents(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    return find_near_duplicate_groups(
        tables.documents(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. 20% of the ids are held out of training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = (
        tables.labels(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    documents = tables.documents(spark, data_dir)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    scores = fit_quality_model(documents, train_labels).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and report the position of each document chunk."""
    checksum = crc32("ids").alias("ids_crc32")
    chunks = pack_documents(tables.documents(spark, data_dir))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mixture of 150% of the corpus, with at most two epochs per source."""
    return plan_mixture(
        tables.documents(spark, data_dir), SOURCE_WEIGHTS, budget=MIX_BUDGET
    ).shares()


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 13-word repeats of an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_spans(
        tables.documents(spark, data_dir), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the ids of the matched items."""
    contamination = find_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's cluster (of 16), squared distance, cluster and total inertia, and centroid digest."""
    clustering = cluster_embeddings(tables.embeddings(spark, data_dir))
    clusters = clustering.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(clustering.inertia).cast("long").alias("inertia"),
        _sha256_digest(col("centroid").cast("array<string>")).alias("centroid_sha256"),
    )
    enriched = clustering.members.join(broadcast(clusters), "cluster")
    return enriched.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def _sha256_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
