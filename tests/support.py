"""Helpers for writing small test datasets and comparing results."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.settings import Settings
from shelfwise.sources.inputs import SCHEMAS
from shelfwise.statements import build_statement

FAST_SETTINGS = Settings.from_dict(
    {
        "als": {"factors": 8, "iterations": 3},
        "towers": {"epochs": 2},
        "ranker": {"trees": 10, "max_leaves": 7},
        "segments": {"starts": 2},
    }
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(data_dir, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows)


def run_reference_sql(data_dir: str, name: str, **overrides: pa.Table) -> list[dict]:
    """Run the named SQL statement on ``data_dir`` in DuckDB, optionally overriding its subqueries with Arrow tables."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for alias, table in overrides.items():
            conn.register(f"given_{alias}", table)
        result = conn.execute(
            build_statement(
                name, **{alias: f"SELECT * FROM given_{alias}" for alias in overrides}
            )
        )
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def reference_rank_scores(nodes: list[dict], candidates: list[dict]) -> pa.Table:
    """Rows (customer_id, article_id, rank_score), from walking each featured candidate down every tree."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = [node for node in nodes if node["node_depth"] == 0]

    def predict_tree(node: dict, row: dict) -> float:
        while not node["is_leaf"]:
            node = nodes_by_id[
                node[
                    (
                        "left_id"
                        if row[node["feature_name"]] <= node["threshold"]
                        else "right_id"
                    )
                ]
            ]
        return node["node_value"]

    scores = [sum(predict_tree(root, row) for root in roots) for row in candidates]
    return (
        to_arrow_table(candidates)
        .select(["customer_id", "article_id"])
        .append_column("rank_score", pa.array(scores))
    )


def collect_as_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_executions(spark) -> list:
    """Return the SQL executions recorded in the session's status store."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [executions.apply(i) for i in range(executions.size())]


def group_rows(
    rows: list[dict], key: str, order_by: str = "rank"
) -> dict[object, list[dict]]:
    """Group rows by ``key`` and sort each group by ``order_by``."""
    groups = {}
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups.setdefault(row[key], []).append(row)
    return groups


def brute_force_top_k(scores: dict[tuple[str, str], float], k: int) -> list[tuple]:
    """Return the top ``k`` (query, rank, target, score) rows per query, given the scores of all pairs."""
    by_query = defaultdict(list)
    for (query, target), score in scores.items():
        by_query[query].append((-float(f"{score:.8e}"), target, score))
    return [
        (query, rank, target, float(score))
        for query, entries in by_query.items()
        for rank, (_, target, score) in enumerate(sorted(entries)[:k], 1)
    ]


def _flatten_values(value) -> list:
    if isinstance(value, dict):
        return [leaf for item in value.items() for leaf in _flatten_values(item)]
    if isinstance(value, list | tuple):
        return [len(value), *[leaf for item in value for leaf in _flatten_values(item)]]
    return [value]


def _sort_key(row) -> tuple:
    leaves = _flatten_values(row)
    exact_values = [leaf for leaf in leaves if not isinstance(leaf, float)]
    return repr(exact_values), [leaf for leaf in leaves if isinstance(leaf, float)]


def assert_same_rows(actual: list, expected: list, tolerance: float = 1e-9) -> None:
    """Assert that rows and column names match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(((_sort_key(row), row) for row in rows), key=lambda pair: pair[0])
        for rows in (actual, expected)
    )
    for ((actual_exact, actual_floats), actual_row), (
        (expected_exact, expected_floats),
        expected_row,
    ) in zip(actual, expected):
        floats_match = all(
            math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-13)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert (
            actual_exact == expected_exact and floats_match
        ), f"got      {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)
