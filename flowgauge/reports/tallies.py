"""Additive integer metrics used to derive every mean and percentage on the dashboard.

Integer sums are exact, so they can be rolled up or updated incrementally as tickets change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from flowgauge.functions.rounding import mean_of_tenths, percentage, tenths

ADDITIVE_METRICS = ("tickets", "completed", "cycle_tenths", "reworked")


def aggregate_ticket_metrics(
    tickets_df: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Group ticket-level rows by ``keys`` and compute ``ADDITIVE_METRICS`` and ``extra_aggs``."""
    return tickets_df.groupBy(*keys).agg(
        count("*").alias("tickets"),
        count("cycle_time_hours").alias("completed"),
        coalesce(F.sum(tenths("cycle_time_hours")), lit(0)).alias("cycle_tenths"),
        F.sum("is_rework").alias("reworked"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def avg_cycle_hours() -> Column:
    """Return a group's mean cycle time to one decimal, or null if it has no completed tickets."""
    return mean_of_tenths("cycle_tenths", "completed").alias("avg_cycle_hours")


def unrounded_cycle_hours() -> Column:
    """Return a group's mean cycle time at full precision."""
    return try_divide("cycle_tenths", col("completed") * 10).alias("avg_cycle_hours")


def rework_pct() -> Column:
    """Return the percentage of all tickets in a group, completed or not, that were reworked."""
    return percentage("reworked", "tickets").alias("rework_pct")


def rework_share() -> Column:
    """Return a group's rework rate as an unrounded fraction."""
    return try_divide("reworked", "tickets").alias("rework_share")
