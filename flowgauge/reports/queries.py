"""Report entry points that read from a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.model.changes import milestones
from flowgauge.model.queries import delivery_model, ticket_facts, time_in_status
from flowgauge.operators.ranking import with_row_number
from flowgauge.reports import (
    dashboard,
    flow,
    incidents,
    quality,
    reviews,
    speed,
    sprints,
)
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def squad_summary(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return volume, cycle time and rework per squad, slowest first."""
    report = dashboard.squad_summary(delivery_model(spark, data_dir, workflow))
    return with_row_number(report, *dashboard.slowest_squad_first())


def sprint_throughput(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return completions and rework per sprint and squad."""
    return dashboard.sprint_throughput(delivery_model(spark, data_dir, workflow))


def priority_comparison(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare cycle time on priority projects with all other work, fastest first."""
    report = dashboard.priority_comparison(delivery_model(spark, data_dir, workflow))
    return with_row_number(report, *dashboard.fastest_bucket_first())


def kpi_tiles(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the dashboard KPIs with and without the priority filter."""
    return dashboard.kpi_tiles(delivery_model(spark, data_dir, workflow))


def dashboard_cube(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return dashboard metrics for every combination of squad, sprint and priority filter."""
    return dashboard.dashboard_cube(delivery_model(spark, data_dir, workflow))


def bottleneck(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the mean duration of closed visits per status, longest first."""
    report = flow.bottleneck(time_in_status(spark, data_dir, workflow))
    return with_row_number(report, *flow.longest_wait_first())


def bottleneck_share(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each status's percentage of the summed mean visit durations and of total hours."""
    return flow.bottleneck_share(time_in_status(spark, data_dir, workflow))


def squad_bottleneck(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare each squad's mean closed visit duration per status with the overall mean."""
    tables = Tables(spark, data_dir)
    return flow.squad_bottleneck(tables.issues, tables.changelog, workflow)


def aging_work(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return unfinished tickets with their time in current status, ranked against closed visits."""
    tables = Tables(spark, data_dir)
    return flow.aging_work(tables.issues, tables.changelog, workflow)


def cumulative_flow(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return end-of-day ticket counts per squad and status."""
    tables = Tables(spark, data_dir)
    return flow.cumulative_flow(tables.issues, tables.changelog, workflow)


def transition_matrix(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Count status transitions and flag whether the workflow expects each one."""
    return flow.transition_matrix(Tables(spark, data_dir).changelog, workflow)


def workflow_variants(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the status sequences that tickets follow and the mean duration of each."""
    return flow.workflow_variants(Tables(spark, data_dir).changelog, workflow)


def review_sla(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Count breaches of the 48-hour review SLA per squad and sprint, including open reviews."""
    tables = Tables(spark, data_dir)
    return reviews.review_sla(tables.issues, tables.changelog, workflow)


def review_queue_depth(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the peak and mean number of tickets concurrently in review per squad and sprint."""
    tables = Tables(spark, data_dir)
    return reviews.review_queue_depth(
        tables.issues, tables.changelog, tables.sprints, workflow
    )


def review_overtaking(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Count FIFO violations per review within each squad, including those by priority work."""
    tables = Tables(spark, data_dir)
    return reviews.review_overtaking(
        tables.issues, tables.changelog, tables.projects, workflow
    )


def reviewer_load(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return review hours attributed to each ticket's assignee at the time."""
    tables = Tables(spark, data_dir)
    return reviews.reviewer_load(tables.changelog, tables.assignees, workflow)


def fast_vs_busy(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Classify each squad as fast, busy, both or neither by cycle time and throughput."""
    return speed.fast_vs_busy(ticket_facts(spark, data_dir, workflow))


def cycle_time_percentiles(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return exact median and tail cycle time percentiles, per squad and overall."""
    return speed.cycle_time_percentiles(ticket_facts(spark, data_dir, workflow))


def rolling_cycle_trend(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each squad's completions, cycle time and rework over a rolling four-week window."""
    return speed.rolling_cycle_trend(ticket_facts(spark, data_dir, workflow))


def slowest_tickets(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each squad's ten slowest tickets and the status where each spent the most time."""
    tickets = ticket_facts(spark, data_dir, workflow)
    return speed.slowest_tickets(tickets, Tables(spark, data_dir).changelog, workflow)


def lead_vs_cycle_time(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare each squad's lead time (created to resolved) with its cycle time."""
    return speed.lead_vs_cycle_time(ticket_facts(spark, data_dir, workflow))


def business_hours_cycle_time(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return cycle time in business hours, excluding nights and weekends."""
    return speed.business_hours_cycle_time(
        milestones(Tables(spark, data_dir).changelog, workflow)
    )


def velocity(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return story points delivered per sprint and squad."""
    return sprints.velocity(ticket_facts(spark, data_dir, workflow))


def weekly_throughput(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return completions per week, so sprints of different lengths are comparable."""
    throughput = sprint_throughput(spark, data_dir, workflow)
    return sprints.weekly_throughput(throughput, Tables(spark, data_dir).sprints)


def sprint_spillover(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare each ticket's assigned sprint with the sprint in which it was completed."""
    tables = Tables(spark, data_dir)
    return sprints.sprint_spillover(
        tables.issues, tables.changelog, tables.sprints, workflow
    )


def sprint_burndown(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the tickets and story points remaining each day per squad and sprint."""
    tables = Tables(spark, data_dir)
    return sprints.sprint_burndown(
        tables.issues, tables.changelog, tables.sprints, workflow
    )


def sprint_scope_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work added to, removed from and carried over from each sprint after it started."""
    tables = Tables(spark, data_dir)
    return sprints.sprint_scope_change(tables.changelog, tables.sprints)


def incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count production incidents per sprint and project."""
    tables = Tables(spark, data_dir)
    return incidents.incident_counts(tables.incidents, tables.projects)


def incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sprints in which a project's incident count spikes above its rolling baseline."""
    tables = Tables(spark, data_dir)
    return incidents.incident_spikes(tables.incidents, tables.sprints)


def incident_last_release(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each incident with its project's last completed ticket as of the time it opened."""
    tables = Tables(spark, data_dir)
    return incidents.incident_last_release(tables.incidents, tables.changelog, workflow)


def throughput_quality(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return throughput, rework and incidents, fuzzy matching squads to projects by name."""
    tables = Tables(spark, data_dir)
    throughput = sprint_throughput(spark, data_dir, workflow)
    report = quality.throughput_quality(throughput, tables.incidents, tables.projects)
    return with_row_number(report, *quality.by_sprint_name())


def throughput_quality_mapped(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return throughput, rework and incidents, using the ``squad_projects`` mapping table."""
    tables = Tables(spark, data_dir)
    throughput = sprint_throughput(spark, data_dir, workflow)
    return quality.throughput_quality_mapped(
        throughput, tables.incidents, tables.squad_projects
    )


def volume_surge(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Rank each squad's sprints by throughput increase, with rework and incident metrics."""
    report = throughput_quality(spark, data_dir, workflow)
    return quality.volume_surge(report, Tables(spark, data_dir).sprints)


def volume_quality_correlation(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Correlate each squad's weekly throughput with its rework and incident rates."""
    tables = Tables(spark, data_dir)
    tickets = ticket_facts(spark, data_dir, workflow)
    return quality.volume_quality_correlation(
        tickets, tables.incidents, tables.sprints, tables.squad_projects
    )


def rework_cost(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return added cycle time and escaped defects by number of bounces from review."""
    tables = Tables(spark, data_dir)
    return quality.rework_cost(
        tables.issues, tables.changelog, tables.incidents, workflow
    )


def reopened_tickets(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return reopened tickets and the hours excluded by ending cycle time at first completion."""
    return quality.reopened_tickets(Tables(spark, data_dir).changelog, workflow)
