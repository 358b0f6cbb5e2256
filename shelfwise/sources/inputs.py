"""Input table schemas and helpers for reading the tables from a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfwise.sources.files import FileStore

SCHEMAS = {
    "purchases": "t_dat date, customer_id string, article_id string, received_at timestamp_ntz",
    "articles": "article_id string, product_type_name string, colour_group_name string, section_name string",
    "customer_profiles": "customer_id string, age double",
    "export_lines": "line_id bigint, dataset string, file_name string, line_no int, line_text string",
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, customer_id string, "
        "customer_ids array<string>, article_id string, age_group string, list_size int"
    ),
    "candidate_feeds": "customer_id string, source_name string, source_rank int, article_id string, score double",
    "served_lists": (
        "list_id bigint, model_name string, customer_id string, list_size int, created_at timestamp_ntz, "
        "article_ids array<string>"
    ),
    "article_vectors": "article_id string, embedding array<float>",
    "customer_vectors": "customer_id string, embedding array<float>",
    "ranker_nodes": (
        "node_id bigint, tree_id bigint, node_depth int, is_leaf boolean, feature_name string, threshold double, "
        "left_id bigint, right_id bigint, node_value double"
    ),
    "tower_units": "unit_id bigint, tower string, layer_no int, unit_no int, weights array<float>, bias float",
    "segment_centres": (
        "segment_id bigint, z_purchase_count double, z_unique_items double, z_purchase_recency_days double, "
        "z_purchase_frequency double, z_color_diversity double"
    ),
}


def find_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return the table's ``.parquet`` path, else its ``.csv`` path, else None. Either may be a file or a directory."""
    file_store = FileStore(spark)
    paths = (
        f"{str(data_dir).rstrip('/')}/{table_name}.{extension}"
        for extension in ("parquet", "csv")
    )
    return next((path for path in paths if file_store.exists(path)), None)


def require_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path from :func:`find_table_path`, raising ``FileNotFoundError`` if the table is missing."""
    path = find_table_path(spark, data_dir, table_name)
    if path is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {table_name}.parquet nor {table_name}.csv"
        )
    return path


def load_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    glob_pattern: str | None = None,
) -> DataFrame:
    """Read the raw table at ``path``, or only the files that match ``glob_pattern``.

    CSV columns are matched by header and read as strings, so IDs keep their leading zeros.
    """
    if path.endswith(".csv"):
        return reader.csv(glob_pattern or path, header=True, escape='"')
    return reader.parquet(glob_pattern or path)


def conform_to_schema(
    df: DataFrame, table_name: str, columns: list[str] | None = None
) -> DataFrame:
    """Check that ``columns`` (default: all in the table's schema) exist, then select them cast to the schema types."""
    column_types = dict(column.split(" ") for column in SCHEMAS[table_name].split(", "))
    columns = columns or list(column_types)
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(
            f"table {table_name} lacks the required columns {missing_columns}"
        )
    return df.selectExpr(
        *[f"CAST({column} AS {column_types[column]}) AS {column}" for column in columns]
    )


@dataclass(frozen=True)
class DataFolder:
    """Input tables read directly from files in a directory."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return load_files(
            self.spark.read, require_table_path(self.spark, self.path, name)
        )

    def signature(self) -> dict[str, list]:
        """Return a fingerprint of the purchase, article and profile files for change detection."""
        paths = [
            find_table_path(self.spark, self.path, name)
            for name in ("purchases", "articles", "customer_profiles")
        ]
        return {path: FileStore(self.spark).signature(path) for path in paths if path}


@dataclass(frozen=True)
class Snapshot:
    """Input tables pinned to committed versions, so later loads do not affect them."""

    tables: dict[str, DataFrame]
    revisions: dict[str, str]

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def signature(self) -> dict[str, str]:
        """Return the revision IDs of the pinned versions."""
        return self.revisions
