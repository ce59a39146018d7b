"""Cycle time reports: percentiles, trends, outliers, lead time and business hours.

``tickets`` are rows of ``ticket_facts``, exactly one per ticket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    grouping,
    inline,
    median,
    min_by,
    struct,
    try_divide,
    when,
)

from flowgauge.functions.calendar import WorkingWeek, day_of
from flowgauge.functions.durations import micros_between, total_hours
from flowgauge.model.changes import get_status_changes
from flowgauge.model.delivery import is_completed
from flowgauge.model.visits import (
    is_closed,
    build_ticket_histories,
    build_status_visits,
)
from flowgauge.operators.frames import sum_columns
from flowgauge.operators.ranking import percentiles_from_histogram, get_top_n_per_group
from flowgauge.operators.series import compute_daily_running_totals
from flowgauge.reports.tallies import (
    ADDITIVE_METRICS,
    rework_share,
    aggregate_ticket_metrics,
    unrounded_cycle_hours,
)
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow


def fast_vs_busy(tickets: DataFrame) -> DataFrame:
    """Classify squads by sprint throughput and mean cycle time relative to the all-squad medians."""
    completed = tickets.where(is_completed()).dropna(subset=["squad", "sprint"])
    squad_metrics = (
        aggregate_ticket_metrics(completed, "squad", "sprint")
        .groupBy("squad")
        .agg(
            *sum_columns(*ADDITIVE_METRICS),
            (F.sum("completed") / F.count("*")).alias("completed_per_sprint"),
        )
        .select("squad", "completed_per_sprint", unrounded_cycle_hours())
    )
    global_window = Window.partitionBy()
    is_busy = col("completed_per_sprint") > median("completed_per_sprint").over(
        global_window
    )
    is_fast = col("avg_cycle_hours") < median("avg_cycle_hours").over(global_window)
    category = (
        when(is_fast & is_busy, "fast and busy")
        .when(is_fast, "fast")
        .when(is_busy, "busy")
    )
    return squad_metrics.withColumn("verdict", category.otherwise("neither"))


def cycle_time_percentiles(
    tickets: DataFrame, percentiles: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Return exact cycle time percentiles per squad, plus an overall row flagged ``is_total``.

    Cycle times are rounded to tenths of an hour, so counting tickets per value gives a histogram
    whose size is bounded by the time range rather than the number of tickets.
    """
    histogram_keys = ["squad", "cycle_time_hours"]
    histogram = (
        tickets.where(is_completed())
        .groupBy(*histogram_keys)
        .count()
        .groupingSets([histogram_keys, ["cycle_time_hours"]], *histogram_keys)
        .agg(
            (grouping("squad") == 1).alias("is_total"),
            F.sum("count").alias("completed"),
        )
    )
    percentile_cols = {f"p{percent}_hours": percent for percent in percentiles}
    group_cols = ["is_total", "squad"]
    return percentiles_from_histogram(
        histogram, group_cols, "cycle_time_hours", "completed", percentile_cols
    )


def rolling_cycle_trend(tickets: DataFrame, days: int = 28) -> DataFrame:
    """Return metrics over a trailing ``days``-day window for each day in a squad's active period."""

    def make_delta(sign: int, offset_days: int) -> Column:
        day = (col("trend_date") + offset_days).alias("trend_date")
        return struct(
            day, *((col(name) * sign).alias(name) for name in ADDITIVE_METRICS)
        )

    deltas = (
        aggregate_ticket_metrics(
            tickets.where(is_completed()),
            "squad",
            day_of("done_at").alias("trend_date"),
        )
        .withColumn("last_day", F.max("trend_date").over(Window.partitionBy("squad")))
        .select(
            "squad", "last_day", inline(array(make_delta(1, 0), make_delta(-1, days)))
        )
    )
    rolling_totals = compute_daily_running_totals(
        deltas, ["squad"], "trend_date", "last_day", ADDITIVE_METRICS
    )
    return rolling_totals.select(
        "squad", "trend_date", "completed", unrounded_cycle_hours(), rework_share()
    )


def slowest_tickets(
    tickets: DataFrame,
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    count: int = 10,
) -> DataFrame:
    """Return each squad's ``count`` slowest tickets and the status where each spent the most time."""
    completed = tickets.where(is_completed()).select(
        "squad", "issue_key", "cycle_time_hours"
    )
    slowest_first = [desc("cycle_time_hours"), "issue_key"]
    slowest = materialize(
        get_top_n_per_group(completed, ["squad"], slowest_first, count, "slow_rank")
    )
    changes = get_status_changes(changelog, workflow).join(
        slowest, "issue_key", "left_semi"
    )
    longest_statuses = (
        build_status_visits(build_ticket_histories(changes, few=True))
        .where(is_closed() & col("status").isNotNull())
        .groupBy("issue_key", "status")
        .agg(*sum_columns("micros"))
        .groupBy("issue_key")
        .agg(min_by("status", struct(-col("micros"), "status")).alias("longest_status"))
    )
    return slowest.join(longest_statuses, "issue_key", "left").select(
        "squad", "slow_rank", "issue_key", "cycle_time_hours", "longest_status"
    )


def lead_vs_cycle_time(tickets: DataFrame) -> DataFrame:
    """Return mean lead time (created to resolved), backlog wait time and cycle time per squad."""

    def mean_hours(start: str, end: str) -> Column:
        return total_hours(micros_between(start, end)) / F.count("*")

    return (
        tickets.dropna(subset=["resolved", "started_at", "done_at"])
        .groupBy("squad")
        .agg(
            F.count("*").alias("tickets"),
            mean_hours("created", "resolved").alias("avg_lead_hours"),
            mean_hours("created", "started_at").alias("avg_queue_hours"),
            mean_hours("started_at", "done_at").alias("avg_cycle_hours"),
        )
        .withColumn("lead_to_cycle", try_divide("avg_lead_hours", "avg_cycle_hours"))
    )


def business_hours_cycle_time(
    ticket_milestones: DataFrame, week: WorkingWeek = WorkingWeek()
) -> DataFrame:
    """Return each completed ticket's cycle time in business hours."""
    hours = week.hours_between("started_at", "done_at").alias("business_hours")
    completed = ticket_milestones.dropna(subset=["started_at", "done_at"])
    return completed.select("issue_key", "started_at", "done_at", hours)
