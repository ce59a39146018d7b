"""Tests for the metric definitions and dashboard against hand-calculated results."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from flowgauge import STANDARD, Workflow
from flowgauge.audits import queries as audits
from flowgauge.model import queries as model
from flowgauge.model.layers import Layers
from flowgauge.plans.queries import warehouse_views
from flowgauge.reports import queries as reports
from flowgauge.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at,
    land_all_tables,
    make_changelog,
    rows_of,
    ticket,
)

CHANGELOG = make_changelog(
    PAY_plain=[("Staging", 0), ("In Review", 8), ("Done", 66)],
    PAY_bounced=[
        ("Staging", 0),
        ("Code Review", 9),
        ("Staging", 11),
        ("Code Review", 16),
        ("Accepted", 55),
    ],
    PAY_stalled=[("Staging", 0), ("In Review", 12)],
    PAY_dismissed=[("Staging", 0), ("Dismissed", 8)],
    WEB_unstarted=[("Done", 5)],
    WEB_backwards=[("Done", 1), ("Staging", 3)],
    WEB_reopened=[("Staging", 0), ("Done", 0.75), ("Staging", 10), ("Done", 30)],
    NEW_tied=[("Staging", 4), ("Done", 4)],
    GONE_1=[("Staging", 0), ("Done", 2)],
)
# Add a redelivered duplicate row and a non-status change whose value looks like a status.
CHANGELOG += [
    CHANGELOG[0],
    (99_000, "PAY-stalled", "resolution", None, "Done", at(6), at(6)),
]

ISSUE_KEYS = sorted({row[1] for row in CHANGELOG} - {"GONE-1"} | {"WEB-untouched"})
SQUADS = {"PAY": "Payments", "WEB": "Web", "NEW": None}
ISSUES = [ticket(key, squad=SQUADS[key[:3]], sprint="Sprint 9") for key in ISSUE_KEYS]
PROJECTS = [
    ("P1", "Card payments", "PAY", "Funded", "Yes"),
    ("P2", "Web Shop", "WEB", "Funded", "No"),
    ("P3", "Cobweb Removal", "COB", "Paused", None),
]
INCIDENTS = [
    ("I1", "PAY", "Sprint 9", "P2", at(70), None),
    ("I2", "COB", "Sprint 9", "P2", at(70), None),
    ("I3", "COB", "Sprint 9", "P3", at(70), None),
    ("I4", "PAY", "Sprint 10", "P3", at(400), None),
]


@pytest.fixture(scope="module")
def traced(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("traced")
    return land_all_tables(
        data_dir,
        changelog=CHANGELOG,
        issues=ISSUES,
        projects=PROJECTS,
        incidents=INCIDENTS,
    )


def test_delivery_model(spark, traced):
    columns = ("issue_key", "cycle_time_hours", "is_rework", "is_priority")
    assert rows_of(model.delivery_model(spark, traced).select(*columns)) == [
        ("NEW-tied", 0.0, 0, None),
        ("PAY-bounced", 55.0, 1, "Yes"),
        ("PAY-dismissed", None, 0, "Yes"),
        ("PAY-plain", 66.0, 0, "Yes"),
        ("PAY-stalled", None, 0, "Yes"),
        ("WEB-backwards", -2.0, 0, "No"),
        ("WEB-reopened", 0.8, 0, "No"),
        ("WEB-unstarted", None, 0, "No"),
        ("WEB-untouched", None, 0, "No"),
    ]


def test_time_in_status_uses_entered_status_and_ignores_non_status_changes(
    spark, traced
):
    visits = model.time_in_status(spark, traced).where(
        "issue_key IN ('PAY-plain', 'PAY-stalled')"
    )
    assert [row[2:] for row in rows_of(visits)] == [
        *[("Staging", 0.0), ("Staging", 8.0), ("In Review", 58.0), ("Done", None)],
        *[("Staging", 12.0), ("In Review", None)],
    ]


def test_squad_summary_divides_rework_by_all_tickets(spark, traced):
    assert rows_of(reports.squad_summary(spark, traced)) == [
        (None, 1, 0.0, 1, 0.0, 2),
        ("Payments", 4, 60.5, 2, 25.0, 1),
        ("Web", 4, -0.6, 2, 0.0, 3),
    ]


def test_bottleneck_averages_closed_visits(spark, traced):
    assert rows_of(reports.bottleneck(spark, traced)) == [
        ("Done", 5.6, 2, 3),
        ("In Review", 33.0, 3, 1),
        ("Staging", 6.5, 10, 2),
    ]


def test_unmatched_projects_count_as_non_priority_and_appear_in_audit(spark, traced):
    assert rows_of(reports.priority_comparison(spark, traced)) == [
        ("Non-priority", 3, -0.4, 1),
        ("Priority projects", 2, 60.5, 2),
    ]
    assert rows_of(audits.unmatched_projects(spark, traced)) == [("NEW", 1)]


def test_squad_matching_two_project_names_is_reported_twice(spark, traced):
    assert rows_of(reports.throughput_quality(spark, traced)) == [
        ("Sprint 9", None, 1, 0.0, 0, 1),
        ("Sprint 9", "Payments", 2, 25.0, 1, 2),
        ("Sprint 9", "Web", 2, 0.0, 0, 3),
        ("Sprint 9", "Web", 2, 0.0, 2, 4),
    ]


def test_reconciliation_distinguishes_ever_done_from_reported_completed(spark, traced):
    assert rows_of(audits.reconciliation_gate(spark, traced)) == [
        ("completed_tickets", 7, 7, True, True),
        ("modeled_rows", 9, 9, True, True),
        ("project_keys", 3, 3, True, False),
        ("reported_completed", 7, 5, False, False),
    ]


@pytest.mark.parametrize(
    "layer",
    [
        "canonical_changelog",
        "cycle_time",
        "time_in_status",
        "rework_flag",
        "priority_crosswalk",
        "delivery_model",
    ],
)
def test_each_layer_matches_its_corresponding_query(spark, traced, layer):
    tables = Tables(spark, traced)
    layers = Layers.over(tables.issues, tables.changelog, tables.projects)
    assert_same_rows(getattr(layers, layer), getattr(model, layer)(spark, traced))


def test_model_matches_sql_views_with_clock_hour_rule(spark, traced):
    clock_model_df = model.delivery_model(
        spark, traced, replace(STANDARD, hour_rule="clock")
    )
    assert_same_rows(
        clock_model_df, warehouse_views(spark, traced).drop("review_hours")
    )


@pytest.mark.parametrize(
    "query",
    [model.delivery_model, warehouse_views, reports.review_sla, audits.exclusion_audit],
)
def test_workflow_config_supports_custom_status_labels(spark, traced, tmp_path, query):
    translations = {
        "status": "état",
        "Staging": "En cours",
        "In Review": "Revue",
        "Done": "C'est fait",
    }
    translations |= {
        "Code Review": "Relecture",
        "Accepted": "Livré",
        "Dismissed": "Abandon",
    }
    changelog = [
        tuple(translations.get(value, value) for value in row) for row in CHANGELOG
    ]
    rules = {
        "status_field": "état",
        "synonyms": {"Relecture": "Revue", "Livré": "C'est fait"},
        "start": "En cours",
        "review": "Revue",
        "done": "C'est fait",
        "dropped": ["Abandon"],
        "rework_moves": [["Revue", "En cours"]],
    }
    data_dir = land_all_tables(
        tmp_path, changelog=changelog, issues=ISSUES, projects=PROJECTS
    )
    translated = query(spark, data_dir, Workflow.from_json(json.dumps(rules)))
    assert_same_rows(translated, query(spark, traced))


@pytest.mark.parametrize(
    "rules", [{"hour_rule": "lunar"}, {"rework_moves": ["In Review"]}]
)
def test_workflow_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        Workflow(**rules)
