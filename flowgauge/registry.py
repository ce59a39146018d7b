"""Registry of all queries that run on a folder of landed tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Every public function in these modules is a query that takes (spark, data_dir).
QUERY_MODULES = (
    "model.queries",
    "reports.queries",
    "audits.queries",
    "links.queries",
    "estimates.queries",
    "learning.queries",
    "sources.queries",
    "plans.queries",
    "streaming.queries",
    "lookups.tickets",
    "lookups.changes",
    "lookups.delivery",
    "lookups.portfolio",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by function name, in definition order."""
    modules = [import_module(f"flowgauge.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
