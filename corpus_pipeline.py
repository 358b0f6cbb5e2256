"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is written to
Parquet in the shared directory and read back, so losing an executor never triggers recomputation of an earlier stage.
All stages except the last preserve their input columns, including extra ones, and all accept an empty DataFrame.
Every stage processes the full text without truncation and treats null text as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfwise.llm import tables
from shelfwise.llm.jobs import MIX_BUDGET, SOURCE_WEIGHTS
from shelfwise.llm.mixing import plan_mixture
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality_rules import filter_by_quality
from shelfwise.llm.secret_scan import redact_secrets
from shelfwise.llm.staging import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and those that match none of the corpus languages."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present (null for null text)."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times, keeping its id, so each source (including null) reaches its target weight."""
    return plan_mixture(docs, SOURCE_WEIGHTS, budget=MIX_BUDGET).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates, into sequences and add a checksum to each segment."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = tables.documents(spark, sf_dir)
    *upstream_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    # The packing output is already backed by Parquet; staging it again would write every token id twice.
    return final_stage_fn(spark, docs, sf_dir)
