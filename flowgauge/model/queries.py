"""Queries that build the model layers from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.functions.sql_functions import register_functions
from flowgauge.model import changes, delivery, versions, visits
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow

# Synonyms come from the status_labels table. A transition back from testing also counts as rework.
TEST_STAGE_WORKFLOW = Workflow(
    synonyms={}, rework_moves=(("In Review", "Staging"), ("In Test", "Staging"))
)


def canonical_changelog(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return status changes with squad-specific labels mapped to canonical ones."""
    return changes.canonical_changelog(Tables(spark, data_dir).changelog, workflow)


def cycle_time(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute the hours from start of work to completion for each finished ticket."""
    return changes.cycle_time(
        changes.milestones(Tables(spark, data_dir).changelog, workflow)
    )


def time_in_status(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute the duration of each status visit."""
    return visits.time_in_status(Tables(spark, data_dir).changelog, workflow)


def rework_flag(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Flag whether each ticket with status history was ever sent back from review."""
    ticket_milestones = changes.milestones(Tables(spark, data_dir).changelog, workflow)
    return ticket_milestones.select("issue_key", "is_rework")


def priority_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket to its project and portfolio priority flag by key prefix."""
    tables = Tables(spark, data_dir)
    return delivery.priority_crosswalk(tables.issues, tables.projects)


def ticket_facts(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Join ticket records to their milestones, returning exactly one row per ticket."""
    tables = Tables(spark, data_dir)
    return delivery.ticket_facts(tables.issues, tables.changelog, workflow)


def delivery_model(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return cycle time, rework and priority for every ticket."""
    tickets = ticket_facts(spark, data_dir, workflow)
    return delivery.delivery_model(tickets, Tables(spark, data_dir).projects)


def configured_workflow(
    spark: SparkSession, data_dir: str, workflow: Workflow = TEST_STAGE_WORKFLOW
) -> DataFrame:
    """Compute ticket metrics using synonyms from the status_labels table and configured rules."""
    tables = Tables(spark, data_dir)
    relabelled = changes.apply_status_labels(tables.changelog, tables.status_labels)
    return changes.milestones(relabelled, workflow).select(
        "issue_key", "started_at", "done_at", "cycle_time_hours", "is_rework"
    )


def assignee_names(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the delivery model with assignee ids resolved to names."""
    model = delivery_model(spark, data_dir, workflow)
    return delivery.with_assignee_names(model, Tables(spark, data_dir).assignees)


def ticket_stage_hours(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute each ticket's hours in work, review and other stages."""
    return visits.compute_stage_hours(Tables(spark, data_dir).changelog, workflow)


def sprint_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-week calendar sprint in which each ticket was created."""
    return delivery.sprint_calendar(Tables(spark, data_dir).issues)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the update feed, keeping the latest record for each ticket."""
    return versions.get_latest_records(Tables(spark, data_dir).issue_updates)


def sql_function_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each ticket was open using the registered ``hours_between`` SQL function."""
    register_functions(spark)
    return spark.sql(
        """SELECT issue_key,
                  hours_between(created, resolved) AS open_hours,
                  hours_between(resolved, created) AS reversed_hours
           FROM {issues}""",
        issues=Tables(spark, data_dir).issues,
    )
