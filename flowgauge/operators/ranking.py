"""Helpers for selecting, ranking and numbering ordered rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, plus any extra aggregates.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the
    shuffle. Rows that tie on ``order_by`` must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    grouped_df = df.groupBy(*keys).agg(latest, *aggregates)
    return grouped_df.select(*keys, "latest.*", *grouped_df.columns[len(keys) + 1 :])


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based position in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def with_row_number(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order.

    This runs in a single task, so use it on final reports with one row per squad, sprint or
    status, never on tickets or changes.
    """
    return report_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def percentiles_from_histogram(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's size and exact nearest-rank percentiles from counts per value."""
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum(count_col).over(group_window.orderBy(value_col)),
            "size": F.sum(count_col).over(group_window),
        }
    )

    def get_percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("size") * percent, col(value_col))
        )

    return cumulative_df.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col),
        *(get_percentile(percent).alias(name) for name, percent in percentiles.items()),
    )
