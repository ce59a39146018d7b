"""Dashboard tables built from the delivery model. All results are unsorted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from flowgauge.functions.rounding import percentage, rounded_mean
from flowgauge.model.delivery import is_completed, is_priority, priority_bucket
from flowgauge.operators.frames import sum_columns
from flowgauge.reports.tallies import (
    ADDITIVE_METRICS,
    avg_cycle_hours,
    rework_pct,
    aggregate_ticket_metrics,
)

SQUAD_SUMMARY_COLUMNS = {
    "squad": "string",
    "tickets": "bigint",
    "avg_cycle_hours": "double",
    "completed": "bigint",
    "rework_pct": "double",
}


def squad_summary(model: DataFrame) -> DataFrame:
    """Return ticket counts, average cycle time and rework rate per squad."""
    return summarize_squad_totals(aggregate_ticket_metrics(model, "squad"))


def summarize_squad_totals(squad_totals: DataFrame) -> DataFrame:
    """Build the squad summary from metrics pre-aggregated by squad."""
    return squad_totals.select(
        "squad", "tickets", avg_cycle_hours(), "completed", rework_pct()
    )


def slowest_squad_first() -> list[Column]:
    """Return the squad summary's sort order: average cycle time descending, then squad."""
    return [desc_nulls_last("avg_cycle_hours"), asc_nulls_first("squad")]


def sprint_throughput(model: DataFrame) -> DataFrame:
    """Return completions and rework rate by squad and assigned sprint, regardless of finish date."""
    return aggregate_ticket_metrics(model, "sprint", "squad").select(
        "sprint", "squad", "completed", rework_pct()
    )


def priority_comparison(model: DataFrame) -> DataFrame:
    """Compare completed ticket counts and average cycle time for priority and other projects."""
    bucket_totals = aggregate_ticket_metrics(
        model.where(is_completed()), priority_bucket().alias("bucket")
    )
    return bucket_totals.select("bucket", "tickets", avg_cycle_hours())


def fastest_bucket_first() -> list[Column]:
    """Return the priority comparison's sort order: average cycle time ascending, then bucket."""
    return [asc("avg_cycle_hours"), asc("bucket")]


def kpi_tiles(model: DataFrame) -> DataFrame:
    """Compute two rows of KPIs in a single pass: without and with the priority filter."""

    def build_kpi_struct(priority_only: bool) -> Column:
        matches_filter = is_priority() if priority_only else lit(True)
        hours = when(matches_filter, col("cycle_time_hours"))
        rework_count = count_if(matches_filter & (col("is_rework") == 1))
        return struct(
            lit(priority_only).alias("priority_only"),
            rounded_mean(hours).alias("avg_cycle_hours"),
            count(hours).alias("completed"),
            percentage(rework_count, count_if(matches_filter)).alias("rework_pct"),
        )

    return model.agg(
        array(build_kpi_struct(False), build_kpi_struct(True)).alias("tiles")
    ).select(inline("tiles"))


def dashboard_cube(model: DataFrame) -> DataFrame:
    """Compute metrics for every combination of the squad, sprint and priority filters.

    The ``all_...`` flags distinguish a rolled-up dimension from an actual null value. Tickets are
    pre-aggregated, so the cube expands only the aggregated rows.
    """
    dimension_flags = {
        "squad": "all_squads",
        "sprint": "all_sprints",
        "bucket": "all_buckets",
    }
    grouping_exprs = [
        (grouping(name) == 1).alias(flag) for name, flag in dimension_flags.items()
    ]
    return (
        aggregate_ticket_metrics(
            model, "squad", "sprint", priority_bucket().alias("bucket")
        )
        .cube(*dimension_flags)
        .agg(*grouping_exprs, *sum_columns(*ADDITIVE_METRICS))
        .select(
            *dimension_flags.values(),
            *dimension_flags,
            "tickets",
            "completed",
            avg_cycle_hours(),
            rework_pct(),
        )
    )
