"""Production incident reports: counts, spikes and preceding releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from flowgauge.functions.durations import MICROS_PER_HOUR, exact_hours, add_micros
from flowgauge.functions.text import project_key
from flowgauge.model.changes import get_first_completions
from flowgauge.operators.frames import sum_columns, union_all
from flowgauge.operators.histories import Histories
from flowgauge.operators.joins import cross_join_sprints
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow


def incident_counts(incidents: DataFrame, projects: DataFrame) -> DataFrame:
    """Count incident rows per sprint and project, matching the dashboard's logic.

    Each row, including duplicates, counts once per matching row in ``projects``. An unknown project
    keeps its ``incident_project_key`` but has a null ``project_key`` and name (``squad_proj``).
    """
    project_lookup = projects.groupBy("project_key").agg(
        F.min("project_name").alias("squad_proj"), count("*").alias("listings")
    )
    return (
        incidents.groupBy("sprint", col("project_key").alias("incident_project_key"))
        .count()
        .join(project_lookup, col("incident_project_key") == col("project_key"), "left")
        .withColumn("incidents", col("count") * coalesce("listings", lit(1)))
        .drop("count", "listings")
    )


def count_distinct_incidents(incidents: DataFrame) -> DataFrame:
    """Count distinct ``incidents`` per project key and sprint."""
    by_project_sprint = incidents.groupBy("project_key", "sprint")
    return by_project_sprint.agg(count_distinct("incident_id").alias("incidents"))


def count_squad_incidents(incidents: DataFrame, squad_projects: DataFrame) -> DataFrame:
    """Count distinct ``incidents`` per sprint on the projects each squad owns."""
    squad_incidents = count_distinct_incidents(incidents).join(
        squad_projects.distinct(), "project_key"
    )
    return squad_incidents.groupBy("sprint", "squad").agg(*sum_columns("incidents"))


def count_incidents_per_ticket(incidents: DataFrame) -> DataFrame:
    """Count distinct ``incidents`` for each ``issue_key`` referenced in ``caused_by``."""
    incident_causes = incidents.select(
        col("caused_by").alias("issue_key"), "incident_id"
    ).dropna()
    return incident_causes.groupBy("issue_key").agg(
        count_distinct("incident_id").alias("incidents")
    )


def incident_spikes(
    incidents: DataFrame,
    sprints: DataFrame,
    lookback: int = 3,
    min_incidents: int = 3,
    factor: float = 2,
) -> DataFrame:
    """Compare each project's incidents per sprint with its mean over the prior ``lookback`` sprints.

    A spike is a count of at least ``min_incidents`` that exceeds ``factor`` times that baseline.
    """
    counts = count_distinct_incidents(incidents)
    baseline_window = (
        Window.partitionBy("project_key")
        .orderBy("sprint_no")
        .rowsBetween(-lookback, -1)
    )
    is_spike = (col("incidents") >= min_incidents) & (
        col("incidents") > col("baseline") * factor
    )
    return (
        cross_join_sprints(incidents.select("project_key").dropna().distinct(), sprints)
        .join(counts, ["project_key", "sprint"], "left")
        .fillna({"incidents": 0})
        .withColumn("baseline", avg("incidents").over(baseline_window))
        .withColumn("is_spike", coalesce(is_spike, lit(False)))
        .select("project_key", "sprint", "incidents", "baseline", "is_spike")
    )


def incident_last_release(
    incidents: DataFrame,
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    recent_hours: float = 24,
) -> DataFrame:
    """Return each incident with its project's last completed ticket and recent release count.

    Releases and incidents are unioned into one timeline per project to avoid a range join. Each
    release increments the recent release count and decrements it ``recent_hours`` later.
    """
    is_release = col("step") == 1
    expires_at = add_micros("done_at", round(recent_hours * MICROS_PER_HOUR))
    releases = (
        get_first_completions(changelog, workflow)
        .withColumn("step", explode(lit([1, -1])))
        .select(
            project_key().alias("project_key"),
            when(is_release, col("done_at")).otherwise(expires_at).alias("at"),
            col("issue_key").alias("id"),
            "step",
        )
    )
    incident_events = incidents.select(
        "project_key", "opened_at", "incident_id", lit(0)
    ).distinct()
    events = materialize(releases.union(incident_events)).withColumn(
        "is_incident", col("step") == 0
    )
    running_aggs = {
        "recent": (F.sum, col("step")),
        "release": (F.max, when(is_release, struct("at", "id"))),
    }
    has_project = isnotnull("project_key")
    timelines = Histories.of(
        events.where(has_project), "project_key", ["at", "is_incident", "id"]
    )
    return (
        union_all([timelines.accumulate(running_aggs).rows, events.where(~has_project)])
        .where("is_incident")
        .select(
            col("id").alias("incident_id"),
            col("release.id").alias("released_key"),
            col("release.at").alias("released_at"),
            exact_hours("release.at", "at").alias("hours_since"),
            coalesce("recent", lit(0)).alias("recent_releases"),
        )
    )
