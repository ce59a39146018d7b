"""Query entry points that run the estimates on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.estimates import backlog, bootstrap, completion, regressions, sketches
from flowgauge.model.queries import ticket_facts
from flowgauge.sources.scratch import new_scratch_path
from flowgauge.sources.store import Store
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def approx_dwell_percentiles(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Estimate median and tail dwell times per status and month."""
    return sketches.dwell_percentiles(Tables(spark, data_dir).changelog, workflow)


def approx_active_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active tickets per project over a rolling two weeks, from stored daily sketches."""
    store = Store(spark, new_scratch_path(spark))
    sketches.record_activity(store, Tables(spark, data_dir).changelog, "backfill")
    return sketches.active_tickets(store)


def noisy_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changelog's heavy hitters (automation-driven tickets) using bounded memory."""
    return sketches.noisy_tickets(Tables(spark, data_dir).changelog)


def priority_gap_interval(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Estimate how much faster priority work is, with a 95% bootstrap confidence interval."""
    tickets = ticket_facts(spark, data_dir, workflow)
    return bootstrap.priority_gap_interval(tickets, Tables(spark, data_dir).projects)


def completion_survival(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute each squad's time-to-completion survival curve, including stalled tickets."""
    tables = Tables(spark, data_dir)
    return completion.completion_survival(tables.issues, tables.changelog, workflow)


def completion_odds(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute the probability that a ticket ends up done or dropped, per squad and status."""
    tables = Tables(spark, data_dir)
    return completion.completion_odds(tables.issues, tables.changelog, workflow)


def backlog_forecast(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Forecast the weeks each squad needs to clear its backlog, at 50, 85 and 95% confidence."""
    tables = Tables(spark, data_dir)
    return backlog.backlog_forecast(tables.issues, tables.changelog, workflow)


def cycle_time_drivers(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Estimate how priority affects cycle time, controlling for squad, size, type and rework."""
    tickets = ticket_facts(spark, data_dir, workflow)
    return regressions.cycle_time_drivers(tickets, Tables(spark, data_dir).projects)


def incident_rate_model(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare incidents per project and sprint with the count predicted from volume and rework."""
    tables = Tables(spark, data_dir)
    tickets = ticket_facts(spark, data_dir, workflow)
    return regressions.incident_rate_model(tickets, tables.incidents, tables.sprints)
