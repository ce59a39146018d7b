"""Bootstrap confidence interval for the cycle time gap between non-priority and priority tickets.

Cycle times have a resolution of a tenth of an hour, so a histogram fully describes each group, and
resampling with replacement is a multinomial draw over its counts. Sampling runs in two stages:
first across a fixed number of blocks of values, then within each block in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, pmod, when

from flowgauge.functions.rounding import tenths
from flowgauge.model.delivery import is_completed, with_any_priority
from flowgauge.operators.frames import create_local_df, sum_columns
from flowgauge.session import get_shuffle_partitions
from flowgauge.sources.scratch import materialize

RESAMPLE_BLOCKS = 64

RESULT_SCHEMA = (
    "priority_tickets bigint, other_tickets bigint, "
    "gap_hours double, low_hours double, high_hours double"
)


def priority_gap_interval(
    tickets: DataFrame,
    projects: DataFrame,
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with non-priority minus priority mean cycle time and its bootstrap CI."""
    spark = tickets.sparkSession
    histogram = materialize(
        with_any_priority(tickets.where(is_completed()), projects)
        .groupBy("on_priority", tenths("cycle_time_hours").alias("tenths"))
        .agg(F.count("*").alias("tickets"))
        .withColumn("block", pmod("tenths", lit(RESAMPLE_BLOCKS)))
    )
    total = F.sum(col("tenths") * col("tickets"))
    sizes, totals = np.zeros((2, 2, RESAMPLE_BLOCKS), dtype=np.int64)
    for row in (
        histogram.groupBy("on_priority", "block")
        .agg(*sum_columns("tickets"), total)
        .collect()
    ):
        on_priority = int(row.on_priority)
        block = row.block
        sizes[on_priority, block], totals[on_priority, block] = row[2:]

    n_other, n_priority = sizes.sum(axis=1).tolist()
    if not (n_other and n_priority):
        return create_local_df(
            spark, [(n_priority, n_other, None, None, None)], RESULT_SCHEMA
        )

    # Convert each group's total, in tenths of an hour, to its signed contribution to the gap.
    weights = np.array([0.1 / n_other, -0.1 / n_priority])
    gaps = _bootstrap_gaps(histogram, sizes, weights, resamples, seed)
    tail_probability = (1 - confidence) / 2
    return gaps.agg(
        lit(n_priority).cast("long").alias("priority_tickets"),
        lit(n_other).cast("long").alias("other_tickets"),
        lit(float(totals.sum(axis=1) @ weights)).alias("gap_hours"),
        percentile("gap", tail_probability).alias("low_hours"),
        percentile("gap", 1 - tail_probability).alias("high_hours"),
    )


def _bootstrap_gaps(
    histogram: DataFrame,
    sizes: np.ndarray,
    weights: np.ndarray,
    resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``gap`` for each resample. Per-block seeds keep task retries deterministic."""
    rng = np.random.default_rng(seed)
    draws = [
        rng.multinomial(group.sum(), group / group.sum(), resamples) for group in sizes
    ]

    def resample_block(key: tuple, value_counts: pd.DataFrame) -> pd.DataFrame:
        group, block = map(int, key)
        value_counts = value_counts.sort_values("tenths")
        rng = np.random.default_rng([seed, group, block + 1])
        draws_left = draws[group][:, block].copy()
        tickets_left = sizes[group, block]
        total = np.zeros(resamples, dtype=np.int64)
        for value, count in zip(value_counts["tenths"], value_counts["tickets"]):
            drawn = rng.binomial(draws_left, count / tickets_left)
            total = total + drawn * value
            draws_left = draws_left - drawn
            tickets_left = tickets_left - count
        return pd.DataFrame(
            {"on_priority": key[0], "resample": range(resamples), "total": total}
        )

    def gap_contribution(group: int) -> Column:
        return (
            F.sum(when(col("on_priority") == bool(group), col("total")))
            * weights[group]
        )

    num_partitions = min(get_shuffle_partitions(histogram.sparkSession), sizes.size)
    return (
        histogram.repartition(num_partitions, "on_priority", "block")
        .groupBy("on_priority", "block")
        .applyInPandas(
            resample_block, "on_priority boolean, resample bigint, total bigint"
        )
        .groupBy("resample")
        .agg((gap_contribution(0) + gap_contribution(1)).alias("gap"))
    )
