"""Approximate aggregations over the full changelog, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from flowgauge.functions.calendar import day_of, month_of
from flowgauge.functions.durations import exact_hours
from flowgauge.functions.text import project_key
from flowgauge.model.visits import is_closed, visits
from flowgauge.operators.frames import sum_columns
from flowgauge.sources.store import Store, Table
from flowgauge.workflow import STANDARD, Workflow

DWELL_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Log2 of the HyperLogLog (HLL) bucket count: at most 16 KB per sketch, 0.8% standard error.
SKETCH_BITS = 14

DAILY_ACTIVITY = Table(
    "daily_activity",
    {
        "project_key": "string",
        "activity_date": "date",
        "day_rows": "bigint",
        "tickets": "binary",
    },
)


def dwell_percentiles(
    changelog: DataFrame, workflow: Workflow = STANDARD, rank_error: float = 0.001
) -> DataFrame:
    """Estimate closed visits' duration percentiles per status and month, within ``rank_error``."""
    quantiles = list(DWELL_PERCENTILES.values())
    hours = exact_hours("entered_at", "left_at")
    estimates = percentile_approx(hours, quantiles, round(1 / rank_error))
    return (
        visits(changelog, workflow)
        .where(is_closed())
        .groupBy("status", month_of("entered_at").alias("entered_month"))
        .agg(
            count("*").alias("visits"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(DWELL_PERCENTILES)
            ),
        )
    )


def record_activity(store: Store, changelog_batch: DataFrame, batch_label: str) -> bool:
    """Store an HLL sketch of the tickets in a changelog batch, per project and day.

    Sketches are mergeable, so later batches can cover the same days. Return True for a new label.
    """
    group_keys = project_key().alias("project_key"), day_of("changed_at").alias(
        "activity_date"
    )
    daily_sketches = changelog_batch.groupBy(*group_keys).agg(
        count("*").alias("day_rows"),
        hll_sketch_agg("issue_key", SKETCH_BITS).alias("tickets"),
    )
    return store.apply_once(
        batch_label, lambda batch: batch.add(DAILY_ACTIVITY, daily_sketches)
    )


def active_tickets(store: Store, days: int = 14) -> DataFrame:
    """Estimate distinct tickets over the trailing ``days``, per project and activity date."""
    project_window = Window.partitionBy("project_key").orderBy(
        unix_date("activity_date")
    )
    trailing_window = project_window.rangeBetween(1 - days, 0)
    estimate = hll_sketch_estimate(hll_union_agg("tickets").over(trailing_window))
    return (
        store.read(DAILY_ACTIVITY)
        .groupBy("project_key", "activity_date")
        .agg(*sum_columns("day_rows"), hll_union_agg("tickets").alias("tickets"))
        .select(
            "project_key", "activity_date", "day_rows", estimate.alias("active_tickets")
        )
    )


def noisy_tickets(changelog: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the tickets that account for at least ``min_share`` of the changelog rows.

    A frequent-items sketch with ``2 / min_share`` counters finds candidates with no false
    negatives, regardless of row order. The small candidate set is broadcast to a second scan,
    which counts all other tickets as a single group.
    """
    sketch = changelog.stat.freqItems(["issue_key"], support=min_share / 2)
    candidates = broadcast(sketch.select(explode(sketch[0]).alias("candidate")))
    return (
        changelog.join(candidates, col("issue_key") == col("candidate"), "left")
        .groupBy(col("candidate").alias("issue_key"))
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .where(col("approx_rows") / col("total_rows") >= min_share)
        .dropna()
    )
