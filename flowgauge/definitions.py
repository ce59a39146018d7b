"""Reference implementations of the queries in single-node DuckDB SQL.

The statements live in the ``sql`` folder next to each query's code. They favor readability over
scalability, which makes them an independent check on the Spark jobs. A ``{{name}}`` placeholder
expands to the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

QUERY_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in files("flowgauge").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and ML models cannot have one."""
    return name in _load_sql_statements()


def get_definition(name: str) -> str:
    """Return the named query as a self-contained SQL statement over the landed tables."""
    return expand_references(_load_sql_statements()[name])


def expand_references(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its definition as a subquery."""
    return QUERY_REFERENCE_PATTERN.sub(
        lambda match: f"(\n{get_definition(match[1])})", statement
    )
