"""Tests for batch job quality checks, overwrites, idempotency and failure recovery."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from flowgauge.audits.reconciliation import ReconciliationError
from flowgauge.model.layers import Layers
from flowgauge.plans import (
    catalog,
    csv_run,
    extracts,
    handoffs,
    queries,
    refresh,
    upsert,
    warehouse,
)
from flowgauge.plans.loads import iter_loads_by_period
from flowgauge.sources.files import HadoopPath
from flowgauge.sources.outbox import Outbox
from flowgauge.sources.store import Store
from flowgauge.sources.tables import Tables
from tests.awkward import PROJECTS, generate_edge_case_tables
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    run_sql_definition,
    make_table_df,
    land,
    make_changelog,
    rows_of,
    stop,
)

# Synthetic exports with a superseded ticket record, a malformed line and a nonstandard header.
EXPORTS = {
    "site_issues.csv": [
        "issue_key,issue_type,current_status,priority,story_points,created,resolved,"
        "assignee_id,sprint,squad",
        "WEB-1,Story,Done,Low,3,2024-03-04T00:00:00Z,,u1,Sprint 9,Payments",
        "WEB-1,Story,Done,Low,3,2024-03-04T00:00:00Z,,u1,Sprint 9,Web",
        "PAY-1,Bug,Done,High,,2024-03-04T00:00:00Z,,,Sprint 9,Payments",
        "PAY-2,Bug,To Do,High,,2024-03-04T00:00:00Z,,,Sprint 10,Payments",
    ],
    "site_changelog.csv": [
        "issue_key,field,from_status,to_status,changed_at",
        "PAY-1,status,To Do,Staging,2024-03-04T01:00:00Z",
        "PAY-1,status,Staging,Accepted,2024-03-04T03:30:00Z",
        "PAY-2;status;To Do;Staging;2024-03-04T01:00:00Z",
        "WEB-1,status,To Do,Code Review,2024-03-04T01:00:00Z",
        "WEB-1,status,Code Review,Staging,2024-03-04T01:00:00Z",
        "WEB-1,status,Staging,Done,2024-03-05T01:00:00",
    ],
    "incidents.csv": ["incident_id,project_key,sprint,priority", "I1,PAY,Sprint 9,P2"],
    "projects.csv": [
        "id,project_name,project_key,status,is_priority",
        "P1,Payments,PAY,,Yes",
    ],
}


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, lines in EXPORTS.items():
        (folder / name).write_text("\r\n".join([*lines, ""]))
    return str(folder)


@pytest.fixture(scope="module")
def doubled_dir(tmp_path_factory):
    """Write source tables with a duplicate project key that fans out the join to tickets."""
    projects = [*PROJECTS, ("P9", "Payments again", "PAY", "Funded", "No")]
    return land(
        tmp_path_factory.mktemp("doubled"),
        {**generate_edge_case_tables(), "projects": projects},
    )


def read_published_lines(publication, name):
    files = sorted(Path(publication.folder_of(name)).glob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()]


def publish(spark, data_dir, output_dir):
    tables = Tables(spark, data_dir)
    layers = Layers.over(tables.issues, tables.changelog, tables.projects)
    return extracts.publish(layers, tables.incidents, str(output_dir))


def test_csv_run_writes_sorted_extracts_after_failed_run(spark, export_dir, tmp_path):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(extracts.flow, "bottleneck", stop)
        csv_run.run(spark, export_dir, str(tmp_path))
    assert Outbox(spark, str(tmp_path / "extracts")).names() == []

    publication = csv_run.run(spark, export_dir, str(tmp_path))
    assert {
        name: read_published_lines(publication, name) for name in publication.names()
    } == {
        "delivery_model": [
            "issue_key,squad,sprint,issue_type,assignee_id,cycle_time_hours,is_rework,is_priority",
            "PAY-2,Payments,Sprint 10,Bug,,,0,Yes",
            "PAY-1,Payments,Sprint 9,Bug,,2.5,0,Yes",
            "WEB-1,Web,Sprint 9,Story,u1,24.0,1,",
        ],
        "squad_summary": [
            "squad,tickets,avg_cycle_hours,completed,rework_pct",
            "Web,1,24.0,1,100.0",
            "Payments,2,2.5,1,0.0",
        ],
        "bottleneck": [
            "status,avg_hours_in_status,n",
            "Staging,13.3,2",
            "In Review,0.0,1",
        ],
        "throughput_quality": [
            "sprint,squad,completed,rework_pct,post_release_incidents",
            "Sprint 10,Payments,0,0.0,0",
            "Sprint 9,Payments,1,0.0,1",
            "Sprint 9,Web,1,100.0,0",
        ],
        "priority_comparison": [
            "bucket,tickets,avg_cycle_hours",
            "Priority projects,1,2.5",
            "Non-priority,1,24.0",
        ],
        "manifest": [
            "extract_name,is_published,n_rows,control_total",
            "delivery_model,true,3,26.5",
            "squad_summary,true,2,26.5",
            "bottleneck,true,2,13.3",
            "throughput_quality,true,3,1.0",
            "priority_comparison,true,2,26.5",
        ],
        "checks": [
            "check_name,expected,actual,is_match,is_blocking",
            "modeled_rows,3,3,true,true",
            "completed_tickets,2,2,true,true",
            "reported_completed,2,2,true,false",
            "project_keys,1,1,true,false",
        ],
    }


def test_reload_overwrites_named_tables(spark, export_dir, tmp_path, caplog):
    output_dir = str(tmp_path / "out")
    loaded = catalog.load_sources(spark, export_dir, output_dir, optional=["sprints"])
    catalog.register(loaded, "loaded_")
    assert "projects.csv has the header" in caplog.text
    assert rows_of(spark.sql("SELECT project_id, status FROM loaded_projects")) == [
        ("P1", None)
    ]
    assert rows_of(spark.table("loaded_quarantine").drop("line_id")) == [
        (
            "changelog",
            "site_changelog.csv",
            4,
            EXPORTS["site_changelog.csv"][3],
            "shape",
        )
    ]
    (tmp_path / "incidents.csv").write_text(
        "incident_id,project_key,sprint,priority\nI2,,,\n"
    )
    reloaded = catalog.load_sources(
        spark, str(tmp_path), output_dir, optional=catalog.SOURCE_TABLES
    )
    assert rows_of(catalog.summarize_load(reloaded)) == [
        ("incidents", 1, 1, 0, 3, None, None)
    ]


def test_missing_input_dir_fails_without_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder of exports"):
        csv_run.run(spark, str(tmp_path / "exprots"), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_failed_check_or_job_preserves_previous_publication(
    spark, awkward_dir, doubled_dir, tmp_path
):
    def snapshot_files():
        return {path: path.read_bytes() for path in tmp_path.glob("[!_]*/*.csv")}

    first_rows = extracts.read_as_text(publish(spark, awkward_dir, tmp_path)).toArrow()
    first_files = snapshot_files()
    with pytest.raises(ReconciliationError, match="modeled_rows"):
        publish(spark, doubled_dir, tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(extracts.flow, "bottleneck", stop)
        publish(spark, awkward_dir, tmp_path)
    assert snapshot_files() == first_files

    second_publication = publish(spark, awkward_dir, tmp_path)
    assert snapshot_files().keys().isdisjoint(first_files)
    assert_same_rows(extracts.read_as_text(second_publication), first_rows)


@pytest.mark.parametrize(
    "name",
    [
        "publish_extracts",
        "published_rows",
        "delivery_extract",
        "scheduled_refresh",
        "warehouse_views",
        "publication_changes",
        "shared_views",
    ],
)
def test_duplicate_project_key_fans_out_tickets_and_blocks_publication(
    spark, doubled_dir, name
):
    assert_same_rows(
        getattr(queries, name)(spark, doubled_dir),
        run_sql_definition(name, doubled_dir),
    )


def test_export_rerun_removes_stale_month_partitions(spark, tmp_path):
    for hours in ([0, 1000], [1000, 2000]):
        changelog = make_table_df(
            spark,
            "changelog",
            make_changelog(A_1=[("Staging", hour) for hour in hours]),
        )
        handoffs.export_changelog(changelog, str(tmp_path))
    output_dir = tmp_path / "changelog"
    partitions = {
        file.parent.name: file.read_text().splitlines()
        for file in output_dir.glob("*/*.csv")
    }
    assert {
        month: next(csv.DictReader(lines))["changed_at"]
        for month, lines in partitions.items()
    } == {
        "changed_month=2024-04": "2024-04-14T16:00:00Z",
        "changed_month=2024-05": "2024-05-26T08:00:00Z",
    }


def test_export_writes_month_partitions_without_sorting(spark, tmp_path):
    changelog = make_table_df(
        spark,
        "changelog",
        make_changelog(A_1=[("Staging", 1000 * (n % 3)) for n in range(9)]),
    )
    context = spark.sparkContext._jsc.sc()
    listener_class = spark._jvm.org.apache.spark.scheduler.EventLoggingListener
    listener_conf = context.conf().clone()
    listener_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_dir_uri = spark._jvm.java.net.URI(tmp_path.as_uri())
    listener = listener_class(
        "events", spark._jvm.scala.Option.empty(), log_dir_uri, listener_conf
    )
    original_conf = spark.conf.getAll
    listener.start()
    context.addSparkListener(listener)
    try:
        exported = handoffs.export_changelog(
            changelog.coalesce(1), str(tmp_path / "out")
        )
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    event_log = (tmp_path / "events").read_text()
    assert '"nodeName":"WriteFiles"' in event_log
    assert event_log.count('"nodeName":"Sort"') == 0
    assert sorted(exported.groupBy("changed_month").count().collect()) == [
        (month, 3) for month in ("2024-03", "2024-04", "2024-05")
    ]
    assert spark.conf.getAll == original_conf


def apply_loads_with_faults(store, loads, apply_load):
    """Apply loads in reverse, with a pre-commit failure, a replay and a relabeled duplicate."""
    (latest_load, latest_label), *earlier_loads = reversed(list(loads))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HadoopPath, "create", stop)
        apply_load(store, latest_load, latest_label)
    assert store.applied() == ["seed"]
    assert all(
        apply_load(store, load, label)
        for load, label in [(latest_load, latest_label), *earlier_loads]
    )
    assert not apply_load(store, latest_load, latest_label)
    assert apply_load(store, earlier_loads[0][0], "sent-again")


def test_refresh_handles_failed_replayed_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = Store(spark, str(tmp_path))
    assert refresh.seed(store, tables.issues, tables.projects)
    apply_loads_with_faults(
        store,
        iter_loads_by_period("month", tables.changelog, "change_id"),
        refresh.refresh,
    )
    assert not refresh.seed(store, tables.issues, tables.projects)
    assert_same_rows(
        refresh.read(store), run_sql_definition("scheduled_refresh", awkward_dir)
    )


def test_enrol_backfills_changes_for_late_arriving_tickets(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = Store(spark, str(tmp_path))
    refresh.seed(store, tables.issues.where("issue_type <> 'Bug'"), tables.projects)
    refresh.refresh(store, tables.changelog, "backfill")
    sources = tables.issues, tables.changelog, tables.projects
    assert (
        refresh.enrol(store, *sources)
        == tables.issues.where("issue_type = 'Bug'").count()
    )
    assert refresh.enrol(store, *sources) == 0
    assert_same_rows(
        refresh.read(store), run_sql_definition("scheduled_refresh", awkward_dir)
    )


def test_upsert_handles_failed_replayed_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = Store(spark, str(tmp_path))
    assert upsert.seed(store, tables.issues)
    apply_loads_with_faults(
        store,
        iter_loads_by_period("month", tables.issue_updates, "update_id"),
        upsert.upsert,
    )
    assert_same_rows(
        upsert.read(store), run_sql_definition("issue_upsert", awkward_dir)
    )


def test_redefined_views_match_sql_definitions(spark, empty_dir, awkward_dir):
    warehouse.define_views(Tables(spark, empty_dir))
    warehouse.define_views(Tables(spark, awkward_dir))
    layer_by_view = {
        "stg_changelog": "canonical_changelog",
        "int_cycle_time": "cycle_time",
        "int_time_in_status": "time_in_status",
        "int_rework": "rework_flag",
        "int_issue_priority": "priority_crosswalk",
        "vw_squad_delivery": "delivery_model",
    }
    assert tuple(layer_by_view) == warehouse.VIEWS
    for view, layer in layer_by_view.items():
        df = spark.sql(f"SELECT * FROM {view}").drop(
            "cycle_time_hours", "hours_in_status"
        )
        assert_same_rows(df, run_sql_definition(layer, awkward_dir).select(df.columns))
