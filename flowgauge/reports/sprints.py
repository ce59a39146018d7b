"""Sprint reports: velocity, burndown, spillover and scope changes.

``tickets_df`` is the output of ``ticket_facts``, with exactly one row per ticket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from flowgauge.functions.durations import (
    MICROS_PER_DAY,
    MICROS_PER_WEEK,
    micros_between,
)
from flowgauge.functions.rounding import ceil_div, floor_div, rounded_ratio
from flowgauge.model.changes import (
    get_field_changes,
    get_first_completions,
    first_entry,
)
from flowgauge.model.delivery import is_completed, ticket_facts
from flowgauge.model.visits import build_ticket_histories
from flowgauge.operators.joins import with_active_sprint
from flowgauge.operators.series import compute_daily_running_totals
from flowgauge.workflow import STANDARD, Workflow


def velocity(tickets_df: DataFrame) -> DataFrame:
    """Sum completed story points per sprint and squad. Null estimates are skipped, not zeroed."""
    return (
        tickets_df.where(is_completed())
        .groupBy("sprint", "squad")
        .agg(
            F.sum("story_points").alias("points"),
            count("story_points").alias("pointed_tickets"),
        )
        .withColumn("avg_points", rounded_ratio("points", "pointed_tickets"))
    )


def weekly_throughput(throughput_df: DataFrame, sprints_df: DataFrame) -> DataFrame:
    """Convert ``sprint_throughput`` to a weekly rate; null if the sprint duration is unknown."""
    weekly_rate = rounded_ratio(
        "completed", micros_between("starts_at", "ends_at"), scale=MICROS_PER_WEEK
    )
    return throughput_df.join(sprints_df, "sprint", "left").select(
        "sprint", "squad", "completed", weekly_rate.alias("completed_per_week")
    )


def sprint_spillover(
    issues_df: DataFrame,
    changelog_df: DataFrame,
    sprints_df: DataFrame,
    workflow: Workflow = STANDARD,
) -> DataFrame:
    """Count completed and overdue tickets by squad, assigned sprint and completion sprint."""
    completed_df = issues_df.join(
        get_first_completions(changelog_df, workflow), "issue_key"
    )
    is_overdue = col("done_at") >= col("ends_at")
    return (
        with_active_sprint(completed_df, "done_at", sprints_df, "finished_sprint")
        .join(sprints_df, "sprint", "left")
        .groupBy("squad", col("sprint").alias("recorded_sprint"), "finished_sprint")
        .agg(
            count("*").alias("tickets"),
            F.sum(is_overdue.cast("int")).alias("overdue_tickets"),
        )
    )


def sprint_burndown(
    issues_df: DataFrame,
    changelog_df: DataFrame,
    sprints_df: DataFrame,
    workflow: Workflow = STANDARD,
) -> DataFrame:
    """Return remaining tickets and points per sprint and squad, every 24 hours from sprint start.

    Each ticket contributes a positive delta at the first daily snapshot after its creation and a
    negative delta at the first after it closes, rather than one row per open day. A zero delta
    ensures that every series starts on day 0.
    """

    def next_snapshot_day(timestamp_col: str) -> Column:
        return ceil_div(micros_between("starts_at", timestamp_col), MICROS_PER_DAY)

    def build_delta(day: Column, sign: int) -> Column:
        return struct(
            day.cast("int").alias("day_no"),
            lit(sign).alias("remaining_tickets"),
            (coalesce("story_points", lit(0)).cast("long") * sign).alias(
                "remaining_points"
            ),
        )

    open_day = greatest(next_snapshot_day("created"), lit(0))
    close_day = when(
        isnotnull("closed_at"), greatest(next_snapshot_day("closed_at"), open_day)
    )
    deltas = array(
        build_delta(lit(0), 0), build_delta(open_day, 1), build_delta(close_day, -1)
    )
    last_day = (
        floor_div(micros_between("starts_at", "ends_at"), MICROS_PER_DAY)
        .cast("int")
        .alias("last_day")
    )
    deltas_df = (
        ticket_facts(
            issues_df, changelog_df, workflow, closed_at=first_entry(*workflow.closed)
        )
        .join(sprints_df, "sprint")
        .select("sprint", "squad", last_day, inline(deltas))
    )
    value_cols = ["remaining_tickets", "remaining_points"]
    return compute_daily_running_totals(
        deltas_df, ["sprint", "squad"], "day_no", "last_day", value_cols
    )


def sprint_scope_change(changelog_df: DataFrame, sprints_df: DataFrame) -> DataFrame:
    """Count the tickets committed to, added to, removed from and carried over from each sprint."""
    is_last_change = col("next_changed_at").isNull()

    def in_sprint_at(timestamp_col: str) -> Column:
        is_still_assigned = is_last_change | (
            col("next_changed_at") >= col(timestamp_col)
        )
        return bool_or((col("changed_at") < col(timestamp_col)) & is_still_assigned)

    is_during_sprint = (col("starts_at") <= col("changed_at")) & (
        col("changed_at") < col("ends_at")
    )
    memberships_df = (
        build_ticket_histories(get_field_changes(changelog_df, "sprint"), few=True)
        .with_next()
        .rows.join(sprints_df, col("to_status") == col("sprint"))
        .groupBy("sprint", "issue_key")
        .agg(
            in_sprint_at("starts_at").alias("at_start"),
            bool_or(is_during_sprint).alias("joined"),
            in_sprint_at("ends_at").alias("at_end"),
            bool_or(is_last_change).alias("stayed"),
        )
    )
    at_start, joined, at_end, stayed = map(
        col, ("at_start", "joined", "at_end", "stayed")
    )
    counts_df = memberships_df.groupBy("sprint").agg(
        count_if(at_start).alias("n_committed"),
        count_if(joined & ~at_start).alias("n_added"),
        count_if((at_start | joined) & ~at_end).alias("n_removed"),
        count_if(at_end & ~stayed).alias("n_carried"),
    )
    return sprints_df.select("sprint").join(counts_df, "sprint", "left").fillna(0)
