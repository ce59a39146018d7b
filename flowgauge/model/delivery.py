"""The ticket-level delivery model that the reports read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when, xxhash64

from flowgauge.functions.calendar import SprintCadence
from flowgauge.functions.text import project_key
from flowgauge.model.changes import milestones
from flowgauge.workflow import STANDARD, Workflow

MODEL_COLUMNS = {
    "issue_key": "string",
    "squad": "string",
    "sprint": "string",
    "issue_type": "string",
    "assignee_id": "string",
    "cycle_time_hours": "double",
    "is_rework": "int",
    "is_priority": "string",
}


def is_completed() -> Column:
    """Return whether a ticket counts as delivered, which requires both a start and a completion."""
    return col("cycle_time_hours").isNotNull()


def is_priority() -> Column:
    """Return whether the project is flagged as priority; false for unknown projects or nulls."""
    return col("is_priority").eqNullSafe("Yes")


def priority_bucket() -> Column:
    """Return the dashboard's priority label for a ticket."""
    return when(is_priority(), "Priority projects").otherwise("Non-priority")


def with_milestones(issues: DataFrame, ticket_milestones: DataFrame) -> DataFrame:
    """Left join milestones to tickets. ``is_rework`` defaults to 0 for tickets without history."""
    return issues.join(ticket_milestones, "issue_key", "left").fillna({"is_rework": 0})


def ticket_facts(
    issues: DataFrame,
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    **extra_aggs: Column,
) -> DataFrame:
    """Return exactly one row per ticket with its record, milestones and any ``extra_aggs``."""
    return with_milestones(issues, milestones(changelog, workflow, **extra_aggs))


def with_priority(tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``project_key`` and the portfolio's ``is_priority``, null for an unknown project.

    Duplicate project keys fan out the join. The extra rows are deliberately kept so that the
    reconciliation check can detect them.
    """
    flags = projects.select("project_key", "is_priority")
    return tickets.withColumn("project_key", project_key()).join(
        flags, "project_key", "left"
    )


def priority_crosswalk(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Map each ticket to its project and priority flag; see ``with_priority``."""
    return with_priority(issues, projects).select(
        "issue_key", "project_key", "is_priority"
    )


def with_any_priority(tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``on_priority``, true if any row for the project is flagged, without join fan-out."""
    priority_projects = (
        projects.where(is_priority()).select("project_key", "is_priority").distinct()
    )
    joined = with_priority(tickets, priority_projects)
    return joined.withColumn("on_priority", is_priority()).drop("is_priority")


def delivery_model(tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Return cycle time, rework and priority for each row of ``ticket_facts``."""
    return with_priority(tickets, projects).select(*MODEL_COLUMNS)


def with_assignee_names(df: DataFrame, assignees: DataFrame) -> DataFrame:
    """Append ``assignee_name``, null for a missing or unknown id."""
    # Salt null join keys to avoid skew from unassigned rows, which never match anyway.
    salt = when(isnull("assignee_id"), xxhash64(*df.columns).cast("string"))
    name_lookup = assignees.select(
        col("assignee_id").alias("listed_id"), "assignee_name"
    )
    join_condition = isnotnull("assignee_id") & (
        coalesce("assignee_id", salt) == col("listed_id")
    )
    return df.join(name_lookup, join_condition, "left").drop("listed_id")


def sprint_calendar(
    issues: DataFrame, cadence: SprintCadence = SprintCadence()
) -> DataFrame:
    """Return each ticket's calendar sprint at creation and whether its recorded sprint matches."""
    period = col("period")
    return issues.withColumn("period", cadence.period("created")).select(
        "issue_key",
        cadence.name(period).alias("calendar_sprint"),
        cadence.start(period).alias("starts_at"),
        cadence.start(period + 1).alias("ends_at"),
        col("sprint").eqNullSafe(cadence.name(period)).alias("matches_record"),
    )
