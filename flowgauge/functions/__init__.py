"""Column expressions that use only Spark built-ins and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters read its result without recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so through a generator, even over a single-element array.
    """
    return explode(array(expr))
