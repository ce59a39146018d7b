"""Workflow bottleneck, work-in-progress and status transition reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from flowgauge.functions.calendar import day_of
from flowgauge.functions.durations import MICROS_PER_HOUR, micros_between, total_hours
from flowgauge.functions.rounding import mean_of_tenths, percentage, tenths
from flowgauge.model.changes import (
    LOG_ORDER,
    STATUS_COLUMNS,
    latest_change_time,
    get_status_changes,
)
from flowgauge.model.visits import (
    is_closed,
    build_ticket_histories,
    visits,
    build_status_visits,
)
from flowgauge.operators.frames import sum_columns
from flowgauge.operators.histories import Histories
from flowgauge.operators.joins import prepare_for_skew_join
from flowgauge.operators.series import compute_daily_running_totals
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow


def _aggregate_time_per_status(
    time_in_status: DataFrame, *group_cols: str
) -> DataFrame:
    hours = col("hours_in_status")
    return (
        time_in_status.groupBy(*group_cols, "status")
        .agg(F.sum(tenths(hours)).alias("tenths"), count(hours).alias("n"))
        .where(col("n") > 0)
        .withColumn("avg_hours_in_status", mean_of_tenths("tenths", "n"))
    )


def bottleneck(time_in_status: DataFrame) -> DataFrame:
    """Return the mean duration and count ``n`` of closed visits per status."""
    return _aggregate_time_per_status(time_in_status).select(
        "status", "avg_hours_in_status", "n"
    )


def longest_wait_first() -> list[Column]:
    """Return the sort order for the bottleneck report."""
    return [desc("avg_hours_in_status"), asc_nulls_first("status")]


def bottleneck_share(time_in_status: DataFrame) -> DataFrame:
    """Return each status's percentage of the summed mean visit durations and of total hours."""

    def pct_of_total(amount: Column) -> Column:
        return percentage(amount, F.sum(amount).over(Window.partitionBy()))

    return _aggregate_time_per_status(time_in_status).select(
        "status",
        pct_of_total(tenths("avg_hours_in_status")).alias("pct_of_means"),
        pct_of_total(col("tenths")).alias("pct_of_hours"),
    )


def squad_bottleneck(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute ``bottleneck`` per squad, with ``extra_hours`` above each status's overall mean.

    This distinguishes shared bottlenecks from squad-specific ones. Only tickets in ``issues`` count.
    """
    histories = build_ticket_histories(get_status_changes(changelog, workflow))
    all_visits = build_status_visits(
        histories.join(issues.select("issue_key", "squad")), keep_copies=True
    )
    durations = all_visits.withColumn(
        "hours_in_status", workflow.hours("entered_at", "left_at")
    )
    status_window = Window.partitionBy("status")
    overall_mean = mean_of_tenths(
        F.sum("tenths").over(status_window), F.sum("n").over(status_window)
    )
    extra_hours = (tenths("avg_hours_in_status") - tenths(overall_mean)) / 10
    return _aggregate_time_per_status(durations, "squad").select(
        "squad", "status", "avg_hours_in_status", "n", extra_hours.alias("extra_hours")
    )


def aging_work(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return unfinished tickets with the age of their open visit as of the latest changelog entry.

    ``shorter_share`` is the exact fraction of closed visits to that status that took less time.
    It comes from a running count of closed visits over all visits sorted by duration.
    """
    is_open = ~is_closed()
    durations = materialize(
        visits(changelog, workflow)
        .where(~col("status").isin(workflow.closed))
        .groupBy(
            "status",
            micros_between(
                "entered_at", coalesce("left_at", latest_change_time(changelog))
            ).alias("age"),
            is_closed().alias("is_closed"),
            when(is_open, col("issue_key")).otherwise("").alias("issue_key"),
            when(is_open, col("entered_at")).alias("entered_at"),
        )
        .agg(count("left_at").alias("closed_visits"))
    )
    totals = durations.groupBy("status").agg(F.sum("closed_visits").alias("total"))
    share = try_divide("shorter", "total")
    return (
        Histories.of(durations, "status", ["age", "is_closed", "issue_key"])
        .accumulate({"shorter": (F.sum, col("closed_visits"))})
        .rows.where(~col("is_closed"))
        .join(prepare_for_skew_join(totals), "status")
        .join(issues.select("issue_key", "squad"), "issue_key")
        .withColumns(
            {"age_hours": col("age") / MICROS_PER_HOUR, "shorter_share": share}
        )
        .select(
            "issue_key", "squad", "status", "entered_at", "age_hours", "shorter_share"
        )
    )


def cumulative_flow(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return end-of-day ticket counts per squad and status.

    Each ticket's history is reduced to its last change per day, then converted to +1/-1 deltas
    on the status counts. This avoids exploding each ticket into a row for every unchanged day.
    """
    changes = get_status_changes(changelog, workflow).withColumn(
        "board_date", day_of("changed_at")
    )
    next_day = lead("board_date").over(
        Window.partitionBy("issue_key").orderBy("board_date")
    )
    entry_delta = struct("board_date", lit(1).alias("tickets"))
    exit_delta = struct(col("next_day").alias("board_date"), lit(-1).alias("tickets"))
    deltas = (
        changes.groupBy("issue_key", "board_date")
        .agg(max_by("to_status", struct(*LOG_ORDER)).alias("status"))
        .withColumn("next_day", next_day)
        .join(issues.select("issue_key", "squad"), "issue_key")
        .select("squad", "status", inline(array(entry_delta, exit_delta)))
        .withColumn("last_day", changes.agg(F.max("board_date")).scalar())
    )
    daily_counts = compute_daily_running_totals(
        deltas, ["squad", "status"], "board_date", "last_day", ["tickets"]
    )
    return daily_counts.where(col("tickets") > 0).select(
        "board_date", "squad", "status", "tickets"
    )


def transition_matrix(changelog: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Count deduplicated status transitions and flag whether the workflow expects each one."""
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_status"))
    return (
        get_status_changes(changelog, workflow)
        .groupBy(*STATUS_COLUMNS, "issue_key")
        .agg(count_distinct("change_id").alias("moves"))
        .groupBy(*STATUS_COLUMNS)
        .agg(*sum_columns("moves"), count("*").alias("tickets"))
        .withColumn("move_share", col("moves") / outgoing_total)
        .withColumn("is_expected", workflow.is_expected())
    )


def workflow_variants(changelog: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Group tickets by route: the sequence of statuses they entered, ordered by first entry.

    Histories are reduced to one row per status before ``collect_list`` to bound the array size.
    """
    ticket_statuses = (
        get_status_changes(changelog, workflow)
        .where(col("to_status").isNotNull())
        .groupBy("issue_key", "to_status")
        .agg(
            F.min(struct(*LOG_ORDER)).alias("first_entry"),
            F.max("changed_at").alias("last_at"),
            (F.min("change_id") < F.max("change_id")).alias("is_revisited"),
        )
    )
    sorted_entries = sort_array(collect_list(struct("first_entry", "to_status")))
    routes = ticket_statuses.groupBy("issue_key").agg(
        array_join(sorted_entries["to_status"], " > ").alias("route"),
        bool_or("is_revisited").alias("is_looping"),
        micros_between(F.min("first_entry.changed_at"), F.max("last_at")).alias("span"),
    )
    return routes.groupBy("route").agg(
        count("*").alias("tickets"),
        count_if("is_looping").alias("looping_tickets"),
        (total_hours("span") / count("*")).alias("avg_span_hours"),
    )
