"""Tests for reports with non-default parameters and for consistent totals across reports."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowgauge import Tables
from flowgauge.audits import coverage
from flowgauge.lookups.tickets import open_backlog
from flowgauge.model.changes import get_status_changes
from flowgauge.model.delivery import delivery_model, ticket_facts
from flowgauge.model.visits import time_in_status
from flowgauge.reports import dashboard, flow, incidents, queries, reviews, speed
from flowgauge.sources.scratch import new_scratch_path
from flowgauge.streaming import defects, visits
from tests.support import assert_same_rows, run_sql_definition, rows_of


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def check(awkward_dir):
    """Return a helper that compares a DataFrame to a SQL definition with numbers substituted."""

    def assert_matches_sql(df, name, replacements):
        def replace_literals(sql):
            return re.sub(
                r"\b\d+\b", lambda m: str(replacements.get(int(m[0]), m[0])), sql
            )

        expected = run_sql_definition(name, awkward_dir, replace_literals)
        assert rows_of(expected) != rows_of(run_sql_definition(name, awkward_dir))
        assert_same_rows(df, expected)

    return assert_matches_sql


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_custom_review_target(spark, tables, check):
    report = reviews.review_sla(tables.issues, tables.changelog, target_hours=6)
    check(report, "review_sla", {48: 6})
    job = visits.review_alerts(tables.stream("changelog"), target_hours=6)
    check(job.catch_up(new_scratch_path(spark)), "stream_review_alerts", {48: 6})


def test_custom_trend_window(tables, check):
    tickets = ticket_facts(tables.issues, tables.changelog)
    check(speed.rolling_cycle_trend(tickets, days=3), "rolling_cycle_trend", {27: 2})


def test_custom_drill_down_ticket_limits(tables, check):
    tickets = ticket_facts(tables.issues, tables.changelog)
    check(
        speed.slowest_tickets(tickets, tables.changelog, count=2),
        "slowest_tickets",
        {10: 2},
    )
    sample = coverage.trace_sample(tables.issues, tables.changelog, per_group=1)
    check(sample, "trace_sample", {3: 1})


def test_custom_incident_thresholds(tables, check):
    spikes = incidents.incident_spikes(
        tables.incidents, tables.sprints, 5, 5, factor=1.5
    )
    check(spikes, "incident_spikes", {3: 5, 2: 1.5})
    releases = incidents.incident_last_release(
        tables.incidents, tables.changelog, recent_hours=168
    )
    check(releases, "incident_last_release", {24: 168})


@pytest.mark.parametrize("hours", [0, 2000])
def test_custom_escaped_defects_window(spark, tables, check, hours):
    streams = tables.stream("incidents"), tables.stream("changelog")
    defects_df = defects.escaped_defects(*streams, span_hours=hours).catch_up(
        new_scratch_path(spark)
    )
    check(defects_df, "stream_escaped_defects", {168: hours})


def test_label_normalization_is_idempotent(tables):
    normalized_df = get_status_changes(tables.changelog)
    assert_same_rows(
        get_status_changes(normalized_df.withColumn("field", lit("status"))),
        normalized_df,
    )


def test_closed_visit_count_excludes_last_status_change_per_ticket(spark, tables):
    changes = get_status_changes(tables.changelog)
    ticket_count = changes.select("issue_key").distinct().count()
    assert (
        total(queries.bottleneck(spark, tables.folder), "n")
        == changes.count() - ticket_count
    )


def test_completion_counts_match_across_reports(spark, awkward_dir):
    completed = total(queries.squad_summary(spark, awkward_dir), "completed")
    assert (
        total(queries.sprint_throughput(spark, awkward_dir), "completed") == completed
    )
    assert (
        total(queries.priority_comparison(spark, awkward_dir), "tickets") == completed
    )
    assert (
        total(queries.dashboard_cube(spark, awkward_dir), "completed") == 8 * completed
    )


def test_results_are_independent_of_row_order_and_partitioning(tables):
    def build_reports(changelog):
        model = delivery_model(ticket_facts(tables.issues, changelog), tables.projects)
        return dashboard.squad_summary(model), flow.bottleneck(
            time_in_status(changelog)
        )

    shuffled = tables.changelog.repartition(7, "to_status").sortWithinPartitions(
        "loaded_at"
    )
    assert list(map(rows_of, build_reports(shuffled))) == list(
        map(rows_of, build_reports(tables.changelog))
    )


def test_backlog_is_sorted_by_code_point_with_nulls_first(spark, awkward_dir):
    backlog_rows = open_backlog(spark, awkward_dir).toArrow().to_pylist()
    assert backlog_rows == run_sql_definition("open_backlog", awkward_dir).to_pylist()
