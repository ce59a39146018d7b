"""Deterministic rounding, independent of row order and partitioning.

A single duration is rounded half-even on its binary value. Means and percentages are computed from
exact integer sums and rounded once, with ties away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, pmod, rint, signum, when

from flowgauge.functions import as_column

INTEGER_DECIMAL_TYPE = "decimal(32,0)"


def nearest_tenth(value: Column) -> Column:
    """Round a double's exact binary value to one decimal, ties to even, never returning -0.0.

    ``bround`` uses the shortest decimal representation instead, so it rounds 0.15, which is stored
    slightly low, up to 0.2. This function compares the value with the midpoint of the two adjacent
    tenths. Computing 20x as 16x + 4x loses no precision, so the comparison is exact.
    """
    floor_tenths = floor(value * 10)
    midpoint_sign = signum((value * 16 - (floor_tenths * 2 + 1)) + value * 4)
    return rint(floor_tenths + 0.5 + midpoint_sign / 4).cast("long") / 10


def tenths(value: Column | str) -> Column:
    """Convert a one-decimal double to an integer number of tenths."""
    return rint(as_column(value) * 10).cast("long")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding toward positive infinity."""
    return -floor_div(-dividend, divisor)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Round ``scale * numerator / denominator`` to one decimal, with ties away from zero.

    Inputs must be integers. The result is null unless the denominator is positive.
    """
    dividend = as_column(numerator).cast(INTEGER_DECIMAL_TYPE) * (20 * scale)
    divisor = as_column(denominator).cast(INTEGER_DECIMAL_TYPE)
    adjusted_dividend = when(dividend < 0, dividend - divisor).otherwise(
        dividend + divisor
    )
    return when(divisor > 0, call_function("div", adjusted_dividend, divisor * 2) / 10)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal."""
    return rounded_ratio(part, total, scale=100)


def mean_of_tenths(total: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` values that sum to ``total`` tenths, rounded to one decimal."""
    return rounded_ratio(total, as_column(count) * 10)


def rounded_mean(value: Column | str) -> Column:
    """Aggregate one-decimal values into a mean rounded to one decimal, ignoring nulls."""
    return mean_of_tenths(F.sum(tenths(value)), F.count(value))
