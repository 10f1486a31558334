"""Reference SQL for validating query results against a second engine.

Each query's SQL is in ``sql/<name>.sql`` next to its module. It runs on DuckDB, against views
named after the tables in a data directory, and is not optimised for scale.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def duckdb_sql(query: Callable) -> str | None:
    """Return the query's reference SQL with the shared views, or None for approximate or model-based queries."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return with_shared_views(sql_file.read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared views (parsed lines, dated ratings, scores and genres) to a SQL statement."""
    views = (
        resources.files("cinetally.sources") / "sql" / "shared_views.sql"
    ).read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"
