"""Quality reports: rework, reopened tickets and incidents compared with throughput.

``throughput`` is the result of ``sprint_throughput``; ``tickets`` are rows of ``ticket_facts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count_if,
    covar_pop,
    desc_nulls_last,
    isnotnull,
    lag,
    lit,
    rank,
    stddev_pop,
    try_divide,
    when,
)

from flowgauge.functions.durations import MICROS_PER_WEEK, exact_hours, micros_between
from flowgauge.functions.rounding import tenths
from flowgauge.model.changes import bounces, get_status_changes
from flowgauge.model.delivery import ticket_facts
from flowgauge.model.visits import build_ticket_histories
from flowgauge.operators.frames import sum_columns
from flowgauge.operators.joins import fuzzy_left_join
from flowgauge.reports.incidents import (
    count_incidents_per_ticket,
    incident_counts,
    count_squad_incidents,
)
from flowgauge.reports.tallies import (
    avg_cycle_hours,
    rework_share,
    aggregate_ticket_metrics,
)
from flowgauge.workflow import STANDARD, Workflow

# A squad matches a project if the project name contains the squad name's prefix of this length.
NAME_NGRAM_SIZE = 4

MIN_SPRINTS_TO_CORRELATE = 3
TOP_BOUNCE_BAND = 3


def with_guessed_projects(squad_rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Fuzzy left join squads to projects by name, returning one row per match or nulls if none."""
    names = projects.select("project_name", "project_key")
    return fuzzy_left_join(squad_rows, "squad", names, "project_name", NAME_NGRAM_SIZE)


def _post_release_incidents() -> Column:
    return coalesce("incidents", lit(0)).alias("post_release_incidents")


def throughput_quality(
    throughput: DataFrame, incidents: DataFrame, projects: DataFrame
) -> DataFrame:
    """Join throughput to sprint incident counts, with one row per project matched by squad name."""
    return (
        with_guessed_projects(throughput, projects)
        .join(incident_counts(incidents, projects), ["sprint", "project_key"], "left")
        .select(*throughput.columns, _post_release_incidents())
    )


def by_sprint_name() -> list[Column]:
    """Return the sort order for ``throughput_quality``. Sprint names sort lexicographically."""
    return [
        asc_nulls_first(name) for name in ("sprint", "squad", "post_release_incidents")
    ]


def throughput_quality_mapped(
    throughput: DataFrame, incidents: DataFrame, squad_projects: DataFrame
) -> DataFrame:
    """Join throughput to distinct incident counts for all projects mapped to the squad."""
    counts = count_squad_incidents(incidents, squad_projects)
    joined = throughput.join(counts, ["sprint", "squad"], "left")
    return joined.select(*throughput.columns, _post_release_incidents())


def volume_surge(quality: DataFrame, sprints: DataFrame) -> DataFrame:
    """Rank each squad's ``throughput_quality`` rows by sprint-over-sprint increase in completions."""
    sprint_window = Window.partitionBy("squad").orderBy("starts_at", "sprint")
    rank_window = Window.partitionBy("squad").orderBy(
        desc_nulls_last("completed_delta")
    )
    return (
        quality.groupBy("sprint", "squad", "completed", "rework_pct")
        .agg(*sum_columns("post_release_incidents"))
        .join(sprints, "sprint")
        .withColumn(
            "completed_delta", col("completed") - lag("completed").over(sprint_window)
        )
        .withColumn(
            "surge_rank", when(isnotnull("completed_delta"), rank().over(rank_window))
        )
        .drop("starts_at", "ends_at")
    )


def volume_quality_correlation(
    tickets: DataFrame,
    incidents: DataFrame,
    sprints: DataFrame,
    squad_projects: DataFrame,
) -> DataFrame:
    """Correlate each squad's weekly throughput with its rework and incident rates across sprints."""

    def per_week(count: Column) -> Column:
        return count / micros_between("starts_at", "ends_at") * MICROS_PER_WEEK

    def correlate_with_volume(metric: str) -> Column:
        has_variance = (F.min("volume") < F.max("volume")) & (
            F.min(metric) < F.max(metric)
        )
        stddev_product = stddev_pop("volume") * stddev_pop(metric)
        pearson = F.round(try_divide(covar_pop("volume", metric), stddev_product), 6)
        return when(has_variance & (F.count("*") >= MIN_SPRINTS_TO_CORRELATE), pearson)

    return (
        aggregate_ticket_metrics(
            tickets.where(col("squad").isNotNull()), "sprint", "squad"
        )
        .join(sprints.where(col("starts_at") < col("ends_at")), "sprint")
        .join(
            count_squad_incidents(incidents, squad_projects),
            ["sprint", "squad"],
            "left",
        )
        .select(
            "squad",
            per_week(col("completed")).alias("volume"),
            rework_share(),
            per_week(_post_release_incidents()).alias("incident_rate"),
        )
        .groupBy("squad")
        .agg(
            F.count("*").alias("n_sprints"),
            correlate_with_volume("rework_share").alias("rework_corr"),
            correlate_with_volume("incident_rate").alias("incident_corr"),
        )
    )


def rework_cost(
    issues: DataFrame,
    changelog: DataFrame,
    incidents: DataFrame,
    workflow: Workflow = STANDARD,
) -> DataFrame:
    """Return cycle time and escaped defects by bounce count, with a zero-bounce baseline per squad."""
    band = when(col("bounces") >= TOP_BOUNCE_BAND, f"{TOP_BOUNCE_BAND}+").otherwise(
        coalesce("bounces", lit(0)).cast("string")
    )
    tickets = ticket_facts(issues, changelog, workflow, bounces=bounces(workflow))
    tickets = tickets.join(count_incidents_per_ticket(incidents), "issue_key", "left")
    mean = tenths("avg_cycle_hours")
    baseline_mean = F.max(when(col("bounce_band") == "0", mean)).over(
        Window.partitionBy("squad")
    )
    bands = aggregate_ticket_metrics(
        tickets,
        "squad",
        band.alias("bounce_band"),
        escaped_tickets=F.count("incidents"),
    )
    report = bands.select(
        "squad",
        "bounce_band",
        "tickets",
        "completed",
        "escaped_tickets",
        avg_cycle_hours(),
    )
    return report.withColumn("extra_hours", (mean - baseline_mean) / 10)


def reopened_tickets(changelog: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Return tickets reopened after completion, with the hours excluded from their cycle time."""
    is_reopened = ~col("next_to_status").isin(workflow.closed)
    return (
        build_ticket_histories(get_status_changes(changelog, workflow))
        .with_next("to_status")
        .rows.where(col("to_status") == workflow.done)
        .groupBy("issue_key")
        .agg(
            count_if(is_reopened).alias("reopenings"),
            F.min("changed_at").alias("first_done_at"),
            F.max("changed_at").alias("last_done_at"),
            exact_hours(F.min("changed_at"), F.max("changed_at")).alias("hidden_hours"),
            bool_or(col("next_changed_at").isNull()).alias("is_done_again"),
        )
        .where(col("reopenings") > 0)
    )
