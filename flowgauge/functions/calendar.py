"""Calendar expressions for days, months, fixed-length sprints and working hours."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, greatest, least, lit, pmod, substring_index

from flowgauge.functions import as_column
from flowgauge.functions.durations import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_WEEK,
    micros_between,
    moment,
    add_micros,
)
from flowgauge.functions.rounding import floor_div

REFERENCE_MONDAY = datetime(1970, 1, 5)


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the UTC month as a string, such as ``2024-03``."""
    return substring_index(day_of(timestamp).cast("string"), "-", 2)


def period_of(
    timestamp: Column | str, period_micros: int, origin: datetime = REFERENCE_MONDAY
) -> Column:
    """Return the index of a timestamp's fixed-length period, counted from ``origin``."""
    return floor_div(micros_between(moment(origin), timestamp), period_micros)


@dataclass(frozen=True)
class SprintCadence:
    """Consecutive fixed-length sprints. Sprint ``first_number`` starts at ``origin``."""

    origin: datetime = datetime(2024, 1, 8, 9)
    days: int = 14
    first_number: int = 88

    def __post_init__(self) -> None:
        if self.days <= 0:
            raise ValueError(f"a sprint lasts at least one day: {self.days}")

    def period(self, timestamp: Column | str) -> Column:
        """Return the sprint index from the origin, negative before it. Starts are inclusive."""
        return period_of(timestamp, self.days * MICROS_PER_DAY, self.origin)

    def name(self, period: Column) -> Column:
        """Return the period's sprint name."""
        return concat(lit("Sprint "), (period + self.first_number).cast("string"))

    def start(self, period: Column) -> Column:
        """Return the period's start timestamp."""
        return add_micros(moment(self.origin), period * (self.days * MICROS_PER_DAY))


@dataclass(frozen=True)
class WorkingWeek:
    """Working hours in UTC, defined by weekdays (0 is Monday) and opening and closing hours."""

    weekdays: frozenset[int] = frozenset(range(5))
    opens: float = 9
    closes: float = 17

    def __post_init__(self) -> None:
        if not 0 <= self.opens < self.closes <= 24 or not set(self.weekdays) <= set(
            range(7)
        ):
            raise ValueError(f"not a working week: {self}")

    def hours_between(self, start: Column | str, end: Column | str) -> Column:
        """Return unrounded working hours between two timestamps, negative if ``end`` is earlier."""
        return (self._worked_until(end) - self._worked_until(start)) / MICROS_PER_HOUR

    def _worked_until(self, timestamp: Column | str) -> Column:
        """Return working microseconds since ``REFERENCE_MONDAY``, avoiding per-day iteration."""
        open_micros = round(self.opens * MICROS_PER_HOUR)
        shift_micros = round((self.closes - self.opens) * MICROS_PER_HOUR)
        elapsed_micros = micros_between(moment(REFERENCE_MONDAY), timestamp)
        week_offset = pmod(elapsed_micros, lit(MICROS_PER_WEEK))
        working_micros = floor_div(elapsed_micros, MICROS_PER_WEEK) * (
            shift_micros * len(self.weekdays)
        )
        for weekday in sorted(self.weekdays):
            shift_offset = week_offset - (weekday * MICROS_PER_DAY + open_micros)
            working_micros += least(greatest(shift_offset, lit(0)), lit(shift_micros))
        return working_micros
