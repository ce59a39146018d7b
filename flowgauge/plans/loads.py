"""Split a landed feed into incremental loads by arrival time, to replay a scheduled job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from flowgauge.functions.calendar import day_of


def arrival_period(unit: str) -> Column:
    """Truncate ``loaded_at`` to the first day of its ``unit``: week, month, quarter or year."""
    return trunc(day_of("loaded_at"), unit)


def iter_loads_by_period(
    unit: str, feed: DataFrame, id_col: str
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a DataFrame and a label for each non-empty ``arrival_period``, oldest first.

    Parquet predicate pushdown does not support ``timestamp_ntz``. Sequence numbers roughly follow
    arrival order, so each load also filters on its ``id_col`` range to enable data skipping.
    """
    period = arrival_period(unit)
    id_ranges = feed.groupBy(period).agg(F.min(id_col), F.max(id_col))
    for start, min_id, max_id in sorted(id_ranges.collect()):
        yield feed.where(
            (period == start) & col(id_col).between(min_id, max_id)
        ), f"{unit}-{start}"
