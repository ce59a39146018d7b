"""Daily time series built from deltas, which avoids exploding each input row by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence

from flowgauge.operators.frames import sum_columns


def compute_daily_running_totals(
    deltas_df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    last_day_col: str,
    delta_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals for every day from a group's first delta through its last day.

    ``day_col`` and ``last_day_col`` hold dates or integers; ``last_day_col`` is constant per group.
    Deltas are summed per day first, so a group never has more rows than there are days.
    """
    window = Window.partitionBy(*keys).orderBy(day_col)
    return (
        deltas_df.where(col(day_col) <= col(last_day_col))
        .groupBy(*keys, day_col, last_day_col)
        .agg(*sum_columns(*delta_cols))
        .withColumns({name: F.sum(name).over(window) for name in delta_cols})
        .withColumn(
            "held_until", coalesce(lead(day_col).over(window) - 1, last_day_col)
        )
        .select(
            *keys, explode(sequence(day_col, "held_until")).alias(day_col), *delta_cols
        )
    )
