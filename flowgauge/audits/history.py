"""Status log audits: inconsistent histories, stale records, label drift and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from flowgauge.functions.text import normalize_label
from flowgauge.model.changes import (
    completions,
    get_field_changes,
    milestones,
    build_label_suggestions,
    get_status_changes,
)
from flowgauge.model.visits import build_ticket_histories
from flowgauge.operators.frames import sum_columns
from flowgauge.operators.joins import join_active_sprints
from flowgauge.workflow import STANDARD, Workflow


def changelog_integrity(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return tickets with anomalies between consecutive status rows or with no issue record."""
    is_duplicate = col("next_change_id") == col("change_id")
    anomalies = {
        "repeated_rows": is_duplicate,
        "chain_breaks": ~is_duplicate
        & ~col("next_from_status").eqNullSafe(col("to_status")),
        "tied_rows": ~is_duplicate & (col("next_changed_at") == col("changed_at")),
        "clock_reversals": col("next_change_id") < col("change_id"),
    }
    return (
        build_ticket_histories(get_status_changes(changelog, workflow), "from_status")
        .with_next("from_status", keep_copies=True)
        .rows.groupBy("issue_key")
        .agg(
            *(count_if(condition).alias(name) for name, condition in anomalies.items())
        )
        .join(
            issues.select("issue_key", lit(False).alias("is_orphan")),
            "issue_key",
            "left",
        )
        .fillna({"is_orphan": True})
        .where(col("is_orphan") | (greatest(*anomalies) > 0))
    )


def record_log_mismatch(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return tickets whose recorded status or resolution time differs from their latest change."""
    same_status = coalesce(col("record_status") == col("log_status"), lit(False))
    same_time = col("resolved").eqNullSafe(col("log_changed_at"))
    return (
        issues.join(milestones(changelog, workflow), "issue_key")
        .select(
            "issue_key",
            workflow.canonical("current_status").alias("record_status"),
            col("last_status").alias("log_status"),
            "resolved",
            col("last_changed_at").alias("log_changed_at"),
        )
        .withColumn("status_differs", ~same_status)
        .withColumn(
            "resolved_differs", col("log_status").eqNullSafe(workflow.done) & ~same_time
        )
        .where(col("status_differs") | col("resolved_differs"))
    )


def status_label_drift(
    issues: DataFrame,
    changelog: DataFrame,
    status_labels: DataFrame,
    workflow: Workflow = STANDARD,
) -> DataFrame:
    """Summarize raw status label usage per squad, with canonical labels from the synonym table.

    If an unmapped label differs from a mapped one only in case or whitespace, suggest the same
    canonical label.
    """
    usage_per_ticket = (
        get_field_changes(changelog, workflow.status_field)
        .where(col("to_status").isNotNull())
        .groupBy("issue_key", col("to_status").alias("raw_label"))
        .agg(
            count_distinct("change_id").alias("n_uses"),
            F.min("changed_at").alias("first_used"),
            F.max("changed_at").alias("last_used"),
        )
    )
    is_variant = col("canon_label").isNull() & (
        normalize_label("raw_label") == col("spelling")
    )
    return (
        usage_per_ticket.join(issues.select("issue_key", "squad"), "issue_key", "left")
        .groupBy("squad", "raw_label")
        .agg(
            *sum_columns("n_uses"),
            F.min("first_used").alias("first_used"),
            F.max("last_used").alias("last_used"),
        )
        .join(status_labels, "raw_label", "left")
        .join(build_label_suggestions(status_labels), is_variant, "left")
        .select(
            "squad", *usage_per_ticket.columns[1:], "canon_label", "suggested_label"
        )
    )


def late_row_restatement(
    changelog: DataFrame, sprints: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare each sprint's completed ticket count as of sprint close with its current count.

    A completion counts as the ticket's first from its load time until a completion with an earlier
    event time is loaded. A running minimum of load times therefore covers all sprints in one pass.
    """
    is_current = col("displaced_at").isNull()
    was_valid_at_close = (col("loaded_at") <= col("ends_at")) & (
        is_current | (col("displaced_at") > col("ends_at"))
    )
    candidates = (
        build_ticket_histories(completions(changelog, workflow), "loaded_at", few=True)
        .accumulate({"displaced_at": (F.min, col("loaded_at"))}, inclusive=False)
        .rows
    )
    counted_at_close = col("in_then")
    counted_now = col("in_now")
    counts = (
        join_active_sprints(candidates, "changed_at", sprints)
        .groupBy("sprint", "issue_key")
        .agg(
            bool_or(was_valid_at_close).alias("in_then"),
            bool_or(is_current).alias("in_now"),
        )
        .groupBy("sprint")
        .agg(
            count_if(counted_at_close).alias("finished_then"),
            count_if(counted_now).alias("finished_now"),
            count_if(counted_now & ~counted_at_close).alias("gained"),
            count_if(counted_at_close & ~counted_now).alias("lost"),
        )
    )
    return sprints.select("sprint").join(counts, "sprint", "left").fillna(0)
