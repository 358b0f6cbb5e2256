"""Reference SQL for each job's output under the default settings, used to validate the jobs on small datasets.

The files live in the ``sql`` directories next to the jobs and target DuckDB, with the input tables registered as
views. A header line such as ``-- uses: a, b = c`` includes statement ``a`` as a CTE, and statement ``c`` as a
CTE aliased ``b``. The first definition of an alias applies to every statement in the query.
"""

from __future__ import annotations

from pathlib import Path

USES_HEADER = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the job or component ``name``."""
    return name in _SQL_FILES


def build_statement(name: str, **tables: str) -> str:
    """Build a self-contained query for ``name``. ``tables`` overrides the SQL of its dependencies by alias."""

    def resolve_statement(statement_name: str) -> str:
        sql_text = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        if not sql_text.startswith(USES_HEADER):
            return sql_text
        header, _, sql_text = sql_text.removeprefix(USES_HEADER).partition("\n")
        for dependency in header.replace(" ", "").split(","):
            alias, _, target_name = dependency.partition("=")
            if alias not in tables:
                tables[alias] = resolve_statement(target_name or alias)
        return sql_text

    tables["result"] = resolve_statement(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in tables.items())
        + "\nSELECT * FROM result"
    )
