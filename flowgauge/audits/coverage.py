"""Coverage audits: which tickets the metrics include or exclude, and how the rules affect them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, when

from flowgauge.functions.durations import clock_hours, elapsed_hours
from flowgauge.functions.rounding import rounded_mean
from flowgauge.functions.text import project_key, strict_project_key
from flowgauge.model.changes import first_entry, milestones, get_status_changes
from flowgauge.model.visits import build_ticket_histories
from flowgauge.operators.ranking import get_top_n_per_group
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow

# Exclusion audit outcomes for which a ticket has a cycle time.
COUNTED_OUTCOMES = ("negative", "done_then_dismissed", "clean")


def unmatched_projects(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Count tickets for each issue key prefix that has no matching project."""
    prefixes = issues.groupBy(project_key().alias("project_key")).agg(
        count("*").alias("tickets")
    )
    return prefixes.join(projects, "project_key", "left_anti")


def exclusion_audit(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Count tickets by squad and outcome. Each key in ``issues`` or the status log counts once."""
    is_dropped = col("last_status").isin(*workflow.dropped)
    never_done = col("done_at").isNull()
    outcome = (
        when(col("has_record").isNull(), "no_ticket")
        .when(col("last_changed_at").isNull(), "no_history")
        .when(is_dropped & never_done, "dismissed")
        .when(never_done, "in_flight")
        .when(col("started_at").isNull(), "no_start")
        .when(col("done_at") < col("started_at"), "negative")
        .when(is_dropped, "done_then_dismissed")
        .otherwise("clean")
    )
    return (
        issues.select("issue_key", "squad", lit(True).alias("has_record"))
        .join(milestones(changelog, workflow), "issue_key", "full")
        .withColumn("outcome", outcome)
        .groupBy(
            "squad",
            "outcome",
            col("outcome").isin(*COUNTED_OUTCOMES).alias("is_counted"),
        )
        .agg(count("*").alias("tickets"))
    )


def rule_parity(tickets: DataFrame) -> DataFrame:
    """Compare elapsed with clock hours, and default with strict project keys, for each squad."""
    elapsed = col("elapsed")
    boundary = col("boundary")
    return (
        tickets.withColumn("elapsed", elapsed_hours("started_at", "done_at"))
        .withColumn("boundary", clock_hours("started_at", "done_at"))
        .groupBy("squad")
        .agg(
            count(elapsed).alias("completed"),
            count_if(elapsed != boundary).alias("hours_differ"),
            rounded_mean(elapsed).alias("avg_elapsed_hours"),
            rounded_mean(boundary).alias("avg_boundary_hours"),
            count_if(project_key() != strict_project_key()).alias("prefix_differs"),
        )
    )


def trace_sample(
    issues: DataFrame,
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    per_group: int = 3,
) -> DataFrame:
    """Return the full status history of ``per_group`` tickets per squad and outcome (``fate``).

    Tickets are sampled by the hash of their key, so the sample is the same across runs and tools.
    """
    is_done = col("done_at").isNotNull()
    outcome = (
        when(is_done & (col("is_rework") == 1), "rework")
        .when(is_done, "normal")
        .when(col("dropped_at").isNotNull(), "dismissed")
        .otherwise("never_done")
    )
    outcomes = (
        milestones(changelog, workflow, dropped_at=first_entry(*workflow.dropped))
        .join(issues, "issue_key")
        .select("squad", outcome.alias("fate"), "issue_key")
    )
    sample = get_top_n_per_group(
        outcomes, ["squad", "fate"], [sha2("issue_key", 256)], per_group, "pick"
    )
    changes = get_status_changes(changelog, workflow).join(
        materialize(sample), "issue_key"
    )
    return (
        build_ticket_histories(changes, "squad", "fate", few=True)
        .with_next()
        .accumulate({"step_no": (F.sum, lit(1))})
        .rows.select(
            "squad",
            "fate",
            "issue_key",
            "step_no",
            col("to_status").alias("status"),
            col("changed_at").alias("entered_at"),
            col("next_changed_at").alias("left_at"),
        )
    )
