"""Ad hoc queries that read only the issues table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from flowgauge.functions.durations import clock_hours, elapsed_hours
from flowgauge.functions.text import format_time, project_key, strict_project_key
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def ticket_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's team, type and estimate, using a board's display names as columns."""
    aliases = {
        "issue_key": "ticket",
        "squad": "team",
        "issue_type": "kind",
        "story_points": "points",
    }
    return Tables(spark, data_dir).issues.select(*aliases).withColumnsRenamed(aliases)


def resolved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that have a resolution timestamp."""
    resolved = Tables(spark, data_dir).issues.where(col("resolved").isNotNull())
    return resolved.select("issue_key", "squad", "resolved")


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved tickets sorted by squad, sprint and key."""
    sort_columns = ("squad", "sprint", "issue_key")
    unresolved = Tables(spark, data_dir).issues.where(col("resolved").isNull())
    return unresolved.select(*sort_columns, "current_status").orderBy(*sort_columns)


def current_stages(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each ticket's raw status label and the canonical stage it maps to."""
    stage = workflow.canonical("current_status").alias("stage")
    return Tables(spark, data_dir).issues.select("issue_key", "current_status", stage)


def key_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticket's project join key: its prefix, or the whole key if it has no hyphen."""
    return Tables(spark, data_dir).issues.select(
        "issue_key", project_key().alias("project_key")
    )


def strict_key_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticket's key prefix with strict parsing. Malformed keys get an empty prefix."""
    prefix = strict_project_key().alias("project_key")
    return Tables(spark, data_dir).issues.select("issue_key", prefix)


def lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's elapsed hours from creation to resolution, to one decimal place."""
    hours = elapsed_hours("created", "resolved").alias("lead_hours")
    return Tables(spark, data_dir).issues.select("issue_key", hours)


def clock_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clock-hour boundaries crossed between each ticket's creation and resolution."""
    hours = clock_hours("created", "resolved").alias("lead_hours")
    return Tables(spark, data_dir).issues.select("issue_key", hours)


def ticket_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticket's timestamps as strings in the tracker's export format."""
    formatted_times = [
        format_time(name).alias(name) for name in ("created", "resolved")
    ]
    return Tables(spark, data_dir).issues.select("issue_key", *formatted_times)


def bugs_per_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total tickets and bugs per squad."""
    bugs = count_if(col("issue_type") == "Bug").alias("bugs")
    return (
        Tables(spark, data_dir)
        .issues.groupBy("squad")
        .agg(count("*").alias("tickets"), bugs)
    )


def planned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket and story point totals per sprint and squad, regardless of completion."""
    by_sprint_squad = Tables(spark, data_dir).issues.groupBy("sprint", "squad")
    return by_sprint_squad.agg(
        count("*").alias("tickets"), F.sum("story_points").alias("points")
    )


def tickets_per_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per key prefix."""
    by_prefix = Tables(spark, data_dir).issues.groupBy(
        project_key().alias("project_key")
    )
    return by_prefix.agg(count("*").alias("tickets"))
