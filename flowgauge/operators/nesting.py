"""Count the intervals strictly contained in, or strictly enclosing, each interval of a group.

This avoids a pairwise self-join. A large group is sliced by start and, separately, by end. Any two
of its intervals then share a start slice, or else share an end slice, or else can be compared by
slice numbers alone. The first two cases are counted within each slice, and the third from the
totals of each (start slice, end slice) grid cell.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowgauge.operators.frames import sum_columns, union_all
from flowgauge.operators.histories import SLICE_COLUMN, with_slice_number
from flowgauge.sources.scratch import materialize

BOUND_COLUMNS = ["start", "end"]
CELL_COLUMNS = ["start_slice", "end_slice"]


def count_nested_intervals(
    intervals: DataFrame, key: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute ``<weight>_inside`` and ``<weight>_around`` per ``key``, ``start`` and ``end``.

    These sum each weight over the key's intervals that start later and end earlier, and over those
    that start earlier and end later, respectively. Bounds and weights must be non-null integers.
    The key must also be non-null; wrap a nullable key in a struct.
    """
    distinct_df = materialize(
        intervals.groupBy(key, *BOUND_COLUMNS).agg(*sum_columns(*weight_cols))
    )
    for slice_col, order_by in zip(CELL_COLUMNS, (BOUND_COLUMNS, BOUND_COLUMNS[::-1])):
        distinct_df = with_slice_number(distinct_df, key, order_by).withColumnRenamed(
            SLICE_COLUMN, slice_col
        )
    cells_df = distinct_df.groupBy(key, *CELL_COLUMNS).agg(*sum_columns(*weight_cols))
    partial_sums = [
        _with_nesting_sums(
            distinct_df, [key, "start_slice"], BOUND_COLUMNS, weight_cols
        ),
        _with_nesting_sums(
            distinct_df, [key, "end_slice"], ["start_slice", "end"], weight_cols
        ),
        distinct_df.drop(*weight_cols).join(
            _with_nesting_sums(cells_df, [key], CELL_COLUMNS, weight_cols),
            [key, *CELL_COLUMNS],
        ),
    ]
    total_cols = [
        f"{weight}_{side}" for weight in weight_cols for side in ("inside", "around")
    ]
    return (
        union_all(partial_sums)
        .groupBy(key, *BOUND_COLUMNS)
        .agg(*sum_columns(*total_cols))
    )


def _with_nesting_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bound_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the weight sums of each row's contained and enclosing intervals within its group."""

    def sum_enclosing_weights(
        starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        # As in a merge sort, each run's right half accumulates later-ending rows from its left half.
        by_start = np.lexsort((ends, starts))
        by_end_desc = np.argsort(ends[by_start], kind="stable")[::-1]
        totals = np.zeros_like(weights)
        for level in range(len(starts).bit_length()):
            merged = by_end_desc[np.argsort(by_end_desc >> (level + 1), kind="stable")]
            in_right_half = (merged >> level & 1)[:, None]
            left_weights = weights[by_start[merged]] * (1 - in_right_half)
            prefix_sums = left_weights.cumsum(axis=0) - left_weights
            run_start = merged >> (level + 1) << (level + 1)
            totals[by_start[merged]] += (
                prefix_sums - prefix_sums[run_start]
            ) * in_right_half
        return totals

    def add_group_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        starts, ends = pdf[list(bound_cols)].to_numpy(np.int64).T
        weights = pdf[list(weight_cols)].to_numpy(np.int64)
        for side, sign in {"inside": -1, "around": 1}.items():
            output_cols = [f"{weight}_{side}" for weight in weight_cols]
            pdf[output_cols] = sum_enclosing_weights(
                sign * starts, sign * ends, weights
            )
        return pdf

    placeholders = {
        f"{w}_{side}": lit(0).cast("long")
        for w in weight_cols
        for side in ("inside", "around")
    }
    return df.groupBy(*group_cols).applyInPandas(
        add_group_sums, df.withColumns(placeholders).schema.toNullable()
    )
