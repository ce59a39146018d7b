"""Breakdowns of the delivery model that the dashboard does not show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from flowgauge.functions.rounding import mean_of_tenths
from flowgauge.functions.text import strict_project_key
from flowgauge.model.delivery import is_completed, priority_bucket, with_assignee_names
from flowgauge.model.queries import priority_crosswalk, ticket_facts
from flowgauge.operators.ranking import with_row_number
from flowgauge.reports.incidents import count_incidents_per_ticket
from flowgauge.reports.tallies import (
    avg_cycle_hours,
    rework_pct,
    aggregate_ticket_metrics,
)
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def ticket_overview(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each ticket's cycle time, attributed incident count and assignee name."""
    tables = Tables(spark, data_dir)
    tickets = ticket_facts(spark, data_dir, workflow)
    with_incidents = tickets.join(
        count_incidents_per_ticket(tables.incidents), "issue_key", "left"
    )
    enriched = with_assignee_names(with_incidents, tables.assignees)
    return enriched.select(
        "issue_key", "cycle_time_hours", "incidents", "assignee_name"
    )


def ticket_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's bucket in the dashboard's priority filter."""
    bucket = priority_bucket().alias("bucket")
    return priority_crosswalk(spark, data_dir).select(
        "issue_key", "is_priority", bucket
    )


def cycle_time_by_type(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute the mean cycle time per issue type."""
    type_metrics = aggregate_ticket_metrics(
        ticket_facts(spark, data_dir, workflow), "issue_type"
    )
    return type_metrics.select("issue_type", "completed", avg_cycle_hours())


def rework_by_type(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute the percentage of tickets with rework per issue type."""
    type_metrics = aggregate_ticket_metrics(
        ticket_facts(spark, data_dir, workflow), "issue_type"
    )
    return type_metrics.select("issue_type", "tickets", rework_pct())


def hours_per_point(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute each squad's cycle hours per story point over completed, estimated tickets."""
    is_eligible = is_completed() & col("story_points").isNotNull()
    tickets = ticket_facts(spark, data_dir, workflow).where(is_eligible)
    squad_metrics = aggregate_ticket_metrics(
        tickets, "squad", points=F.sum("story_points")
    )
    rate = mean_of_tenths("cycle_tenths", "points").alias("hours_per_point")
    return squad_metrics.select("squad", "points", rate)


def slowest_projects(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Rank key prefixes by mean cycle time, slowest first. Malformed keys share an empty prefix."""
    prefix = strict_project_key().alias("project_key")
    project_metrics = aggregate_ticket_metrics(
        ticket_facts(spark, data_dir, workflow), prefix
    )
    report = project_metrics.select("project_key", "completed", avg_cycle_hours())
    return with_row_number(report, desc_nulls_last("avg_cycle_hours"), "project_key")
