"""Review stage reports: SLA breaches, queue depth, overtaking and reviewer load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from flowgauge.functions.calendar import REFERENCE_MONDAY
from flowgauge.functions.durations import (
    MICROS_PER_HOUR,
    micros_between,
    moment,
    total_hours,
)
from flowgauge.model.changes import (
    LOG_ORDER,
    latest_change_time,
    milestones,
    get_status_changes,
)
from flowgauge.model.delivery import with_any_priority, with_assignee_names
from flowgauge.model.visits import (
    is_closed,
    build_ticket_histories,
    build_status_visits,
)
from flowgauge.operators.frames import sum_columns
from flowgauge.operators.histories import Histories
from flowgauge.operators.joins import (
    cross_join_sprints,
    join_active_sprints,
    prepare_for_skew_join,
)
from flowgauge.operators.nesting import BOUND_COLUMNS, count_nested_intervals
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow

REVIEW_TARGET_HOURS = 48


def _get_review_visits(
    tickets: DataFrame, changelog: DataFrame, workflow: Workflow
) -> DataFrame:
    """Return the review visits for the given tickets, including the ticket columns."""
    histories = build_ticket_histories(get_status_changes(changelog, workflow)).join(
        tickets
    )
    return build_status_visits(histories).where(col("status") == workflow.review)


def review_sla(
    issues: DataFrame,
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    target_hours: float = REVIEW_TARGET_HOURS,
) -> DataFrame:
    """Count reviews that exceeded ``target_hours`` per squad and sprint.

    Open reviews are measured up to the latest changelog entry, so stalled reviews are included.
    """
    duration = micros_between(
        "entered_at", coalesce("left_at", latest_change_time(changelog))
    )
    return (
        _get_review_visits(
            issues.select("issue_key", "squad", "sprint"), changelog, workflow
        )
        .withColumn(
            "excess", greatest(duration - round(target_hours * MICROS_PER_HOUR), lit(0))
        )
        .groupBy("squad", "sprint")
        .agg(
            count("*").alias("reviews"),
            count_if(~is_closed()).alias("open_reviews"),
            count_if(col("excess") > 0).alias("breaches"),
            total_hours("excess").alias("excess_hours"),
        )
    )


def review_queue_depth(
    issues: DataFrame,
    changelog: DataFrame,
    sprints: DataFrame,
    workflow: Workflow = STANDARD,
) -> DataFrame:
    """Return the peak and time-weighted mean number of tickets in review per squad and sprint.

    Queue depth is a running sum of +1/-1 deltas, netted per timestamp. A zero delta at each
    sprint's start captures the depth carried into that sprint.
    """

    def make_delta(time_col: str, delta: int) -> Column:
        return struct(col(time_col).alias("at"), lit(delta).alias("step"))

    reviews = _get_review_visits(
        issues.select("issue_key", "squad"), changelog, workflow
    )
    events = reviews.select(
        "squad", inline(array(make_delta("entered_at", 1), make_delta("left_at", -1)))
    )
    squad_sprints = cross_join_sprints(issues.select("squad").distinct(), sprints)
    deltas = (
        events.where(col("at").isNotNull())
        .unionByName(
            squad_sprints.select("squad", inline(array(make_delta("starts_at", 0))))
        )
        .groupBy("squad", "at")
        .agg(*sum_columns("step"))
        .select(struct("squad").alias("queue"), "at", "step")
    )
    queues = Histories.of(materialize(deltas), "queue", ["at"])
    depths = queues.accumulate({"depth": (F.sum, col("step"))}).rows

    # Weight the initial depth and each later delta by the time remaining in the sprint.
    depth_delta = when(col("at") == col("starts_at"), col("depth")).otherwise(
        col("step")
    )
    ticket_hours = total_hours(
        depth_delta.cast("decimal(18,0)") * micros_between("at", "ends_at")
    )
    return (
        join_active_sprints(depths, "at", sprints)
        .groupBy("queue.squad", "sprint", "starts_at", "ends_at")
        .agg(
            F.max("depth").alias("peak_wip"),
            min_by("at", struct(-col("depth"), "at")).alias("peak_at"),
            (
                ticket_hours
                / (micros_between("starts_at", "ends_at") / MICROS_PER_HOUR)
            ).alias("avg_wip"),
        )
        .drop("starts_at", "ends_at")
    )


def review_overtaking(
    issues: DataFrame,
    changelog: DataFrame,
    projects: DataFrame,
    workflow: Workflow = STANDARD,
) -> DataFrame:
    """For each closed review, count the reviews in its squad that it overtook and that overtook it.

    One review overtakes another if it starts strictly later and ends strictly earlier.
    """
    tickets = with_any_priority(issues, projects).select(
        "issue_key", "squad", "on_priority"
    )
    reviews = materialize(
        _get_review_visits(tickets, changelog, workflow)
        .where(is_closed())
        .select(
            "change_id",
            *tickets.columns,
            struct("squad").alias("queue"),
            micros_between(moment(REFERENCE_MONDAY), "entered_at").alias("start"),
            micros_between(moment(REFERENCE_MONDAY), "left_at").alias("end"),
        )
    )
    weights = {"any": lit(1), "priority": col("on_priority").cast("int")}
    counts = count_nested_intervals(
        reviews.withColumns(weights), "queue", list(weights)
    )
    return reviews.join(
        prepare_for_skew_join(counts), ["queue", *BOUND_COLUMNS]
    ).select(
        "change_id",
        "issue_key",
        "squad",
        col("on_priority").alias("priority_work"),
        col("any_around").alias("overtook"),
        col("any_inside").alias("overtaken_by"),
        col("priority_inside").alias("overtaken_by_priority"),
    )


def reviewer_load(
    changelog: DataFrame, assignees: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return closed review hours attributed to each ticket's assignee at the time.

    Status and assignee changes are combined into one history. Both values are constant between
    consecutive rows, so each interval is attributed to a single assignee.
    """
    is_assignee_change = col("is_handover")
    changes = changelog.where(col("field").isin(workflow.status_field, "assignee"))
    enters_review = workflow.canonical("to_status") == workflow.review
    status_entry = struct(*LOG_ORDER, enters_review.alias("review"))
    forward_fill_aggs = {
        "visit": (F.max, when(~is_assignee_change, status_entry)),
        "holder": (F.max, when(is_assignee_change, struct(*LOG_ORDER, "to_status"))),
    }
    intervals = (
        build_ticket_histories(
            changes, (col("field") == "assignee").alias("is_handover")
        )
        .accumulate(forward_fill_aggs)
        .with_next()
        .rows.where(col("visit.review") & (col("next_changed_at") > col("changed_at")))
        .select(
            "issue_key",
            col("visit.changed_at").alias("entered_at"),
            col("holder.to_status").alias("assignee_id"),
            micros_between("changed_at", "next_changed_at").alias("micros"),
        )
    )
    load = (
        intervals.join(
            _get_open_reviews(changelog, workflow),
            ["issue_key", "entered_at"],
            "left_anti",
        )
        .groupBy("assignee_id", "issue_key")
        .agg(*sum_columns("micros"))
        .groupBy("assignee_id")
        .agg(count("*").alias("tickets"), total_hours("micros").alias("review_hours"))
    )
    load_with_names = with_assignee_names(load, assignees)
    return load_with_names.select(
        "assignee_id", "assignee_name", "tickets", "review_hours"
    )


def _get_open_reviews(changelog: DataFrame, workflow: Workflow) -> DataFrame:
    """Return reviews entered at the time of a ticket's last status change (open or zero-length)."""
    last_review_at = F.max(when(col("to_status") == workflow.review, col("changed_at")))
    tickets = milestones(changelog, workflow, entered_at=last_review_at)
    return tickets.where(col("entered_at") == col("last_changed_at"))
