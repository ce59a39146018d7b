"""Tests that incremental batches read only affected partitions and sync tracks every source."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from flowgauge import STANDARD, Tables
from flowgauge.cli import STREAM_JOBS
from flowgauge.functions import text
from flowgauge.plans import refresh, sync, upsert
from flowgauge.sources.files import HadoopPath
from flowgauge.sources.store import Snapshot, Store
from tests.support import (
    SimulatedJobFailure,
    at,
    make_table_df,
    make_status_history,
    land,
    land_all_tables,
    make_changelog,
    rows_of,
    stop,
    ticket,
)

N_TICKETS = 120
LONG_REVIEW = [("In Review", 0), ("Staging", 99)]
STREAMED = ["squad_summary", "board_counts", "time_in_status", "review_alerts"]

LARGE_BATCH = {
    "issues": [ticket(f"A-{n}") for n in range(N_TICKETS)],
    "changelog": make_changelog(**{f"A_{n}": LONG_REVIEW for n in range(N_TICKETS)}),
}
SMALL_BATCH = {
    "changelog": make_status_history(
        "A-77", ("In Review", 100), ("Done", 101), first_id=10**6
    ),
    "issue_updates": [(1, *ticket("A-77", squad="Q"), False, at(100), at(100))],
}


def run(name, tables, store, batch, label):
    changes, updates = (
        make_table_df(tables.spark, table, batch.get(table, []))
        for table in SMALL_BATCH
    )
    if name == "refresh":
        refresh.seed(store, tables.issues, tables.projects)
        refresh.refresh(store, changes, label)
    elif name == "upsert":
        upsert.seed(store, tables.issues)
        upsert.upsert(store, updates, label)
    elif name == "sync":
        sync.sync(store, label, changes=changes, updates=updates)
    else:
        STREAM_JOBS[name](tables, STANDARD).start(store.folder).awaitTermination()


def get_scanned_files(df):
    """Return the files assigned to scan tasks; ``inputFiles`` would also include pruned files."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    if scan.getClass().getSimpleName() != "FileSourceScanExec":
        return set()
    partitions = scan.inputRDD().partitions()
    return {
        file.toPath().toUri().getPath()
        for partition in partitions
        for file in partition.files()
    }


@pytest.mark.parametrize("name", ["refresh", "upsert", "sync", *STREAMED])
def test_small_batch_scans_only_affected_partition_once(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(text, "TICKETS_PER_BLOCK", 10)
    tables = Tables(spark, land_all_tables(tmp_path / "in", **LARGE_BATCH))
    store = Store(spark, str(tmp_path / "out"))
    run(name, tables, store, LARGE_BATCH, "large")
    stored_files = {
        str(file) for file in Path(store.folder).glob("*/*/ticket_block=*/**/*.parquet")
    }

    scan_counts = Counter()
    original_scan = Snapshot._scan

    def record_scan(*args):
        df = original_scan(*args)
        scan_counts.update(stored_files & get_scanned_files(df))
        return df

    monkeypatch.setattr(Snapshot, "_scan", record_scan)
    land(tmp_path / "in", SMALL_BATCH)
    run(name, tables, store, SMALL_BATCH, "small")
    assert set(scan_counts.values()) == {1}
    assert all("/ticket_block=7/" in file for file in scan_counts)
    assert len(scan_counts) <= len(stored_files) / 12


def test_sync_applies_issue_changelog_and_portfolio_changes(spark, tmp_path, caplog):
    store = Store(spark, str(tmp_path))

    def make_projects_df(*priority_flags):
        return make_table_df(
            spark,
            "projects",
            [("P", "Alpha", "A", None, flag) for flag in priority_flags],
        )

    def make_updates_df(*rows):
        records = [
            (n, *ticket(key, squad=squad), squad is None, at(n), at(n))
            for n, key, squad in rows
        ]
        return make_table_df(spark, "issue_updates", records)

    def sync_and_read(label, **sources):
        assert sync.sync(store, label, **sources)
        return rows_of(
            sync.read(store).drop("sprint", "issue_type", "assignee_id", "is_rework")
        )

    issues = make_table_df(
        spark, "issues", [ticket("A-1", squad="Old"), ticket("B-1", squad="Old")]
    )
    changes = make_table_df(
        spark, "changelog", make_changelog(A_2=[("Staging", 0), ("Done", 3)])
    )
    initial_rows = sync_and_read(
        "first", issues=issues, changes=changes, portfolio=make_projects_df("No")
    )
    assert initial_rows == [
        ("A-1", "Old", None, "No", 1),
        ("B-1", "Old", None, None, 1),
    ]

    updates = make_updates_df((5, "A-1", "New"), (6, "A-2", "New"), (7, "B-1", None))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HadoopPath, "create", stop)
        sync_and_read("moves", updates=updates)
    assert sync.read(store).where("squad = 'Old'").count() == 2
    updated_rows = sync_and_read(
        "moves", updates=updates, portfolio=make_projects_df("Yes")
    )
    assert updated_rows == [
        ("A-1", "New", None, "Yes", 2),
        ("A-2", "New", 3.0, "Yes", 1),
    ]
    assert not sync.sync(store, "moves", portfolio=make_projects_df())
    assert (
        sync_and_read(
            "repeats", changes=changes, updates=make_updates_df((1, "B-1", "Stale"))
        )
        == updated_rows
    )
    assert (sync.balance(store), caplog.text) == ((2, 2), "")

    fan_out_rows = sync_and_read(
        "doubled",
        updates=make_updates_df((8, "B-1", "Back")),
        portfolio=make_projects_df("No", None),
    )
    assert [row[-2:] for row in fan_out_rows] == [
        (None, 3),
        ("No", 3),
        (None, 2),
        ("No", 2),
        (None, 3),
    ]
    assert "5 rows stand for 3 tickets" in caplog.text
