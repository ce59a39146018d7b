"""Tests that batch jobs reuse intermediate results without changing how edge cases are handled."""

from __future__ import annotations

from datetime import date

import pytest

from flowgauge.plans import queries, refresh, sync
from flowgauge.sources import store as stores
from flowgauge.sources.store import Store
from flowgauge.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_table_df,
    make_status_history,
    land_all_tables,
    make_changelog,
    rows_of,
    count_input_rows,
    ticket,
)

# Large enough that the other tables' row counts are negligible by comparison.
LONG_CHANGELOG = make_status_history(
    "A-1", *((("Staging", "In Review")[n % 2], n) for n in range(3000))
)

# Synthetic edge cases: duplicate rows, a null label, a null key and a ticket missing from issues.
EDGE_CASE_CHANGELOG = [
    *make_changelog(A_1=[("Staging", 0), (None, 1), ("Accepted", 3)], Z_9=[("Done", 2)])
    * 2,
    *make_status_history(None, ("Staging", 0), ("Done", 5), first_id=9000),
]


def update(update_id, issue_key, squad):
    """Build an ``issue_updates`` row that sets a ticket's squad, or a delete if squad is None."""
    return (
        update_id,
        *ticket(issue_key, squad=squad),
        squad is None,
        at(update_id),
        at(update_id),
    )


def test_second_publication_does_not_rescan_changelog(spark, tmp_path):
    tables = {"issues": [ticket("A-1")], "issue_updates": [update(1, "A-1", "New")]}
    data_dir = land_all_tables(tmp_path / "in", changelog=LONG_CHANGELOG, **tables)
    one_publish_rows = count_input_rows(
        spark, lambda: queries.publish_extracts(spark, data_dir), tmp_path
    )
    two_publish_rows = count_input_rows(
        spark, lambda: queries.publication_changes(spark, data_dir), tmp_path
    )
    assert (
        len(LONG_CHANGELOG)
        <= one_publish_rows
        < two_publish_rows
        < one_publish_rows + len(LONG_CHANGELOG)
    )


def test_changelog_is_applied_when_only_second_publication_passes_reconciliation(
    spark, tmp_path
):
    data_dir = land_all_tables(
        tmp_path,
        issues=[ticket("A-1"), ticket("B-1")],
        changelog=[row for row in EDGE_CASE_CHANGELOG if row[1]],
        projects=[
            ("P1", "Beta", "B", None, "Yes"),
            ("P2", "Beta again", "B", None, None),
        ],
        issue_updates=[update(1, "B-1", None)] * 2,
    )
    changes = queries.publication_changes(spark, data_dir)
    assert ("delivery_model", "A-1|||Story||3.0|0|", 0, 1) in rows_of(changes)
    assert_same_rows(changes, run_sql_definition("publication_changes", data_dir))


def test_completion_with_null_key_blocks_both_publications(spark, tmp_path, caplog):
    tables = {"issues": [ticket("A-1")], "issue_updates": [update(1, "A-1", "New")]}
    data_dir = land_all_tables(tmp_path, changelog=EDGE_CASE_CHANGELOG, **tables)
    assert rows_of(queries.publication_changes(spark, data_dir)) == []
    assert caplog.text.count("completed_tickets: expected 2, got 3") == 2


@pytest.mark.parametrize("large_table_bytes", [stores.LARGE_TABLE_BYTES, 0])
def test_refresh_reads_input_batch_once(
    spark, tmp_path, monkeypatch, large_table_bytes
):
    monkeypatch.setattr(stores, "LARGE_TABLE_BYTES", large_table_bytes)
    data_dir = land_all_tables(
        tmp_path / "in",
        issues=[ticket("A-1"), ticket("B-1"), ticket("B-1"), ticket(None)],
        changelog=[
            *LONG_CHANGELOG,
            *EDGE_CASE_CHANGELOG,
            *make_status_history("B-1", ("Done", 1), first_id=8000),
        ],
        projects=[
            ("P1", "Alpha", "A", None, "Yes"),
            ("P2", "Alpha again", "A", None, None),
        ],
    )
    tables = Tables(spark, data_dir)
    store = Store(spark, str(tmp_path / "out"))
    refresh.seed(store, tables.issues, tables.projects)
    rows_read = count_input_rows(
        spark, lambda: refresh.refresh(store, tables.changelog, "all"), tmp_path
    )
    assert refresh.refresh(store, tables.changelog.limit(0), "empty")
    assert rows_of(
        refresh.read(store).drop("squad", "sprint", "issue_type", "assignee_id")
    ) == [
        (None, None, 0, None, None),
        ("A-1", 3.0, 1, None, date(2024, 7, 1)),
        ("A-1", 3.0, 1, "Yes", date(2024, 7, 1)),
        *[("B-1", None, 0, None, date(2024, 1, 1))] * 2,
    ]
    assert len(LONG_CHANGELOG) <= rows_read < 2 * len(LONG_CHANGELOG)


def test_initial_sync_skips_merge_and_its_segment_is_not_rewritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "SEGMENTS_PER_TIER", 3)
    data_dir = land_all_tables(
        tmp_path / "in", issues=[ticket(f"A-{n}") for n in range(1000)]
    )
    issues = Tables(spark, data_dir).issues
    store = Store(spark, str(tmp_path / "out"))
    rows_read = count_input_rows(
        spark, lambda: sync.sync(store, "first", issues=issues), tmp_path
    )
    [initial_segment] = store.current().segments[sync.TICKETS.name]
    for n, squad in enumerate(["Old", None, "New"]):
        updates = make_table_df(spark, "issue_updates", [update(n, "A-7", squad)])
        sync.sync(store, f"run-{n}", updates=updates)
    updated_df = (
        sync.read(store)
        .where("revisions > 1")
        .select("issue_key", "squad", "revisions")
    )
    assert (rows_of(updated_df), sync.balance(store)) == (
        [("A-7", "New", 4)],
        (1000, 1000),
    )
    # Rows are read once from the source and once from the store to reconcile the counts.
    assert 2000 <= rows_read < 3000
    assert [initial_segment] == store.current().segments[sync.TICKETS.name][:-1]


@pytest.mark.parametrize("starts_empty", [False, True])
def test_initial_and_incremental_sync_handle_edge_cases_identically(
    spark, tmp_path, starts_empty
):
    store = Store(spark, str(tmp_path))
    if starts_empty:
        assert sync.sync(store, "nothing")
        assert (rows_of(sync.read(store)), sync.balance(store)) == ([], (0, 0))
    sync.sync(
        store,
        "odd",
        issues=make_table_df(
            spark, "issues", [ticket("A-1"), ticket("A-1"), ticket("B-1"), ticket(None)]
        ),
        changes=make_table_df(spark, "changelog", EDGE_CASE_CHANGELOG),
        updates=make_table_df(spark, "issue_updates", [update(1, "B-1", None)] * 2),
        portfolio=make_table_df(
            spark,
            "projects",
            [("P", "Alpha", "A", None, flag) for flag in ("No", None)],
        ),
    )
    assert rows_of(
        sync.read(store).drop("squad", "sprint", "issue_type", "assignee_id")
    ) == [
        (None, 5.0, 0, None, 1),
        ("A-1", 3.0, 0, None, 1),
        ("A-1", 3.0, 0, "No", 1),
    ]
    assert sync.balance(store) == (2, 3)
