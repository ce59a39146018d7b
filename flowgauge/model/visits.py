"""Status visits: the intervals from a ticket entering a status until its next status change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from flowgauge.functions.durations import MICROS_PER_HOUR, micros_between
from flowgauge.model.changes import LOG_ORDER, get_status_changes
from flowgauge.operators.histories import Histories
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow


def build_ticket_histories(
    changes: DataFrame, *columns: Column | str, few: bool = False
) -> Histories:
    """Build ordered per-ticket histories with ``to_status`` and the given columns.

    Slicing the histories reads the input twice. Set ``few`` when the rows are a small subset of
    the data scanned, to materialize them first and avoid repeating the scan.
    """
    df = changes.select("issue_key", *LOG_ORDER, "to_status", *columns)
    return Histories.of(materialize(df) if few else df, "issue_key", LOG_ORDER)


def build_status_visits(
    histories: Histories, *, keep_copies: bool = False
) -> DataFrame:
    """Convert histories to visits with ``status``, ``entered_at``, ``left_at`` and ``micros``.

    ``left_at`` and ``micros`` are null for a ticket's last visit, which is still open. With
    ``keep_copies``, each duplicate row produces a zero-duration visit.
    """
    aliases = {
        "to_status": "status",
        "changed_at": "entered_at",
        "next_changed_at": "left_at",
    }
    intervals = histories.with_next(keep_copies=keep_copies).rows.withColumnsRenamed(
        aliases
    )
    return intervals.withColumn("micros", micros_between("entered_at", "left_at"))


def visits(
    changelog: DataFrame, workflow: Workflow = STANDARD, *, keep_copies: bool = False
) -> DataFrame:
    """Return every status visit in the changelog; see ``build_status_visits``."""
    histories = build_ticket_histories(get_status_changes(changelog, workflow))
    return build_status_visits(histories, keep_copies=keep_copies)


def is_closed() -> Column:
    """Return whether a visit has ended."""
    return col("left_at").isNotNull()


def sum_hours_where(condition: Column) -> Column:
    """Return an aggregate of unrounded hours in a ticket's closed visits matching ``condition``."""
    return coalesce(F.sum(when(condition, col("micros"))), lit(0)) / MICROS_PER_HOUR


def time_in_status(changelog: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Return the hours spent in the new status for each status change, including duplicates."""
    hours = workflow.hours("entered_at", "left_at").alias("hours_in_status")
    all_visits = visits(changelog, workflow, keep_copies=True)
    return all_visits.select("change_id", "issue_key", "status", hours)


def compute_stage_hours(
    changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute each ticket's work, review and other hours and flow efficiency from closed visits."""
    in_work = col("status").eqNullSafe(workflow.start)
    in_review = col("status").eqNullSafe(workflow.review)
    return (
        visits(changelog, workflow)
        .where(is_closed())
        .groupBy("issue_key")
        .agg(
            sum_hours_where(in_work).alias("work_hours"),
            sum_hours_where(in_review).alias("review_hours"),
            sum_hours_where(~in_work & ~in_review).alias("other_hours"),
            count_if(in_review).alias("review_visits"),
            try_divide(sum_hours_where(in_work), sum_hours_where(lit(True))).alias(
                "work_share"
            ),
        )
    )
