"""Ad hoc queries that join tickets, squads and incidents to the project portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, coalesce, count, lit

from flowgauge.functions.text import project_key, contains_prefix_pattern
from flowgauge.operators.frames import sum_columns
from flowgauge.reports.incidents import (
    count_incidents_per_ticket,
    count_distinct_incidents,
)
from flowgauge.reports.quality import NAME_NGRAM_SIZE, with_guessed_projects
from flowgauge.sources.tables import Tables

SPRINT_INTAKE_SQL = """
    WITH planned AS (SELECT sprint, count(*) AS tickets FROM {issues} GROUP BY sprint),
         unplanned AS (
             SELECT sprint, count(DISTINCT incident_id) AS incidents
             FROM {incidents}
             GROUP BY sprint
         )
    SELECT sprint, coalesce(tickets, 0) AS tickets, coalesce(incidents, 0) AS incidents
    FROM {sprints}
    LEFT JOIN planned USING (sprint)
    LEFT JOIN unplanned USING (sprint)
"""


def ticket_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket with its project's name and funding status, joined on the key prefix."""
    tables = Tables(spark, data_dir)
    tickets = tables.issues.select(
        "issue_key", "squad", project_key().alias("project_key")
    )
    joined = tickets.join(tables.projects, "project_key", "left")
    return joined.select(*tickets.columns, "project_name", "status")


def squad_project_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects matched to each squad by the name heuristic, or null if none match."""
    tables = Tables(spark, data_dir)
    return with_guessed_projects(
        tables.issues.select("squad").distinct(), tables.projects
    )


def name_guess_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the squad name heuristic matches each ticket's actual project."""
    is_match = contains_prefix_pattern("project_name", "squad", NAME_NGRAM_SIZE).alias(
        "is_hit"
    )
    return ticket_projects(spark, data_dir).select(
        "issue_key", "squad", "project_name", is_match
    )


def incident_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident row with the affected project's name and priority flag."""
    tables = Tables(spark, data_dir)
    joined = tables.incidents.join(tables.projects, "project_key", "left")
    return joined.select("incident_id", "project_key", "project_name", "is_priority")


def incidents_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and distinct incident count of each portfolio entry that has incidents."""
    tables = Tables(spark, data_dir)
    return (
        count_distinct_incidents(tables.incidents)
        .join(tables.projects, "project_key")
        .groupBy("project_id")
        .agg(any_value("project_name").alias("project_name"), *sum_columns("incidents"))
    )


def incidents_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents attributed to each ticket, including tickets with none."""
    tables = Tables(spark, data_dir)
    joined = tables.issues.join(
        count_incidents_per_ticket(tables.incidents), "issue_key", "left"
    )
    return joined.select("issue_key", coalesce("incidents", lit(0)).alias("incidents"))


def project_sprint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per key prefix and sprint, and join the incident counts (null if none)."""
    tables = Tables(spark, data_dir)
    by_project_sprint = tables.issues.groupBy(
        project_key().alias("project_key"), "sprint"
    )
    ticket_counts = by_project_sprint.agg(count("*").alias("tickets"))
    return ticket_counts.join(
        count_distinct_incidents(tables.incidents), ["project_key", "sprint"], "left"
    )


def sprint_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and incidents for each sprint in the sprints table, using Spark SQL."""
    tables = Tables(spark, data_dir)
    return spark.sql(
        SPRINT_INTAKE_SQL,
        issues=tables.issues,
        incidents=tables.incidents,
        sprints=tables.sprints,
    )
