"""Durations between ``timestamp_ntz`` values. Results are signed, and null if an input is null."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, datediff, expr, hour, lit

from flowgauge.functions import as_column
from flowgauge.functions.rounding import nearest_tenth

# Time units in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def moment(value: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration in microseconds."""
    # timestamp_diff converts through the session time zone and would mishandle DST gaps.
    return call_function(
        "div", as_column(end) - as_column(start), _microsecond_interval()
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add a number of microseconds to a timestamp."""
    return as_column(timestamp) + _microsecond_interval() * micros


def exact_hours(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded duration in hours."""
    return micros_between(start, end) / MICROS_PER_SECOND / 3600


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return hours rounded to one decimal: 9 minutes give 0.1, 15 give 0.2 and 27 give 0.5."""
    return nearest_tenth(exact_hours(start, end))


def clock_hours(start: Column | str, end: Column | str) -> Column:
    """Count the clock-hour boundaries crossed: 10:59 to 11:01 is 1."""
    days = datediff(as_column(end).cast("date"), as_column(start).cast("date"))
    return days.cast("long") * 24 + hour(end) - hour(start)


def total_hours(micros: Column | str) -> Column:
    """Aggregate microseconds into unrounded hours, summing as decimal to avoid 64-bit overflow."""
    return (
        F.sum(as_column(micros).cast("decimal(28,0)")).cast("double") / MICROS_PER_HOUR
    )
