"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return _read_table(spark, data_dir, "labels")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return _read_table(spark, data_dir, "pages")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text embeddings: ``vec_id`` and ``embedding``."""
    return _read_table(spark, data_dir, "embeddings")
