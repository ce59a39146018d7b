"""Status changes under canonical labels, and the milestones they give each ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, max_by, struct, when

from flowgauge.functions.text import normalize_label
from flowgauge.workflow import STANDARD, Workflow

# The order of a ticket's history. The tracker's sequence number breaks ties in time.
LOG_ORDER = ("changed_at", "change_id")

STATUS_COLUMNS = ("from_status", "to_status")


def get_status_changes(
    changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """The log's status rows, repeats included, with canonical labels on both sides."""
    rows = get_field_changes(changelog, workflow.status_field)
    return rows.withColumns({side: workflow.canonical(side) for side in STATUS_COLUMNS})


def canonical_changelog(
    changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """The status log as it is published, with column names that mark the labels as canonical."""
    return get_status_changes(changelog, workflow).select(
        "change_id",
        "issue_key",
        col("to_status").alias("to_status_canon"),
        col("from_status").alias("from_status_canon"),
        "changed_at",
    )


def apply_status_labels(changelog: DataFrame, status_labels: DataFrame) -> DataFrame:
    """Apply a (raw_label, canon_label) table of synonyms once to both sides of every row."""
    for side in STATUS_COLUMNS:
        changelog = (
            changelog.join(status_labels, col(side) == col("raw_label"), "left")
            .withColumn(side, coalesce("canon_label", side))
            .drop("raw_label", "canon_label")
        )
    return changelog


def build_label_suggestions(status_labels: DataFrame) -> DataFrame:
    """The ``suggested_label`` for each listed label's ``spelling`` without case and spaces."""
    alike = status_labels.groupBy(normalize_label("raw_label").alias("spelling"))
    return alike.agg(F.min("canon_label").alias("suggested_label"))


def get_field_changes(changelog: DataFrame, field: str) -> DataFrame:
    """The log's rows for one field; whatever the field, ``to_status`` is its new value."""
    return changelog.where(col("field") == field).drop("field")


def latest_change_time(changelog: DataFrame) -> Column:
    """The time of the log's latest change, of any field: "now" for work that is still open."""
    return changelog.agg(F.max("changed_at")).scalar()


def first_entry(*statuses: str) -> Column:
    """Aggregate: when one of the statuses was first entered."""
    return F.min(when(col("to_status").isin(*statuses), col("changed_at")))


def bounces(workflow: Workflow) -> Column:
    """Aggregate: how often work was sent back, counting repeated rows once."""
    return count_distinct(when(workflow.is_rework(), col("change_id")))


def milestones(
    changelog: DataFrame, workflow: Workflow = STANDARD, **extra: Column
) -> DataFrame:
    """One row per ticket with a status change, in one aggregate that also works on a stream.

    Columns: ``started_at`` and ``done_at`` (first entries, found independently), the
    ``cycle_time_hours`` between them, ``is_rework``, ``last_status``, ``last_changed_at`` and any
    ``extra`` aggregates over the ticket's status changes. Those left unused are never computed.
    """
    return (
        get_status_changes(changelog, workflow)
        .groupBy("issue_key")
        .agg(
            first_entry(workflow.start).alias("started_at"),
            first_entry(workflow.done).alias("done_at"),
            F.max(workflow.is_rework().cast("int")).alias("is_rework"),
            max_by("to_status", struct(*LOG_ORDER)).alias("last_status"),
            F.max("changed_at").alias("last_changed_at"),
            *(aggregate.alias(name) for name, aggregate in extra.items()),
        )
        .withColumn("cycle_time_hours", workflow.hours("started_at", "done_at"))
    )


def completions(changelog: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Every status row that enters the done status."""
    # Naming the raw labels lets the scan itself skip the other rows.
    raw_labels = [
        raw for raw, canon in workflow.synonyms.items() if canon == workflow.done
    ]
    candidates = changelog.where(col("to_status").isin(workflow.done, *raw_labels))
    return get_status_changes(candidates, workflow).where(
        col("to_status") == workflow.done
    )


def get_first_completions(
    changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """``done_at``, the first completion, of every ticket that has one."""
    by_ticket = completions(changelog, workflow).groupBy("issue_key")
    return by_ticket.agg(F.min("changed_at").alias("done_at"))


def cycle_time(ticket_milestones: DataFrame) -> DataFrame:
    """Hours from the first start to the first completion, for tickets that were ever done.

    A ticket done before it started has negative hours, and one that never started has null.
    """
    done = ticket_milestones.where(col("done_at").isNotNull())
    return done.select("issue_key", "started_at", "done_at", "cycle_time_hours")
