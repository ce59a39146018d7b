"""Tests that streams match batch results despite out-of-order rows, duplicates, failures and restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowgauge import STANDARD, Tables
from flowgauge.cli import STREAM_JOBS
from flowgauge.operators.histories import MIN_SLICE_ROWS_SETTING
from flowgauge.plans.catalog import QUARANTINE
from flowgauge.sources.store import Store
from flowgauge.sources.tables import MAX_BATCH_BYTES_SETTING, SCHEMAS
from flowgauge.streaming import drop_folder, status_log, visits
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_status_history,
    land,
    land_all_tables,
    rows_of,
    new_session_with_settings,
    stop,
)

EVENT_TIME_COLUMNS = {
    "changelog": "changed_at",
    "issue_updates": "updated_at",
    "incidents": "opened_at",
}


def split_into_micro_batches(tables, num_batches):
    """Split each feed into batches by event time, assigning about 20% of rows to a random batch."""
    rng = random.Random(2)
    batches = [{name: [] for name in EVENT_TIME_COLUMNS} for _ in range(num_batches)]
    for name, time_column in EVENT_TIME_COLUMNS.items():
        time_index = list(SCHEMAS[name]).index(time_column)
        for rank, row in enumerate(
            sorted(tables[name], key=lambda row: row[time_index])
        ):
            on_time_index = rank * num_batches // len(tables[name])
            batches[rng.choice([on_time_index] * 4 + [rng.randrange(num_batches)])][
                name
            ].append(row)
    return batches


def stop_before_commit(job, folder):
    failing_job = replace(job, step=lambda batch, df: stop(job.step(batch, df)))
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_job.catch_up(folder)


def stop_after_commit(job, folder):
    """Fail between the store commit and Spark's checkpoint commit, so the batch is replayed."""
    original_apply_once = Store.apply_once
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Store, "apply_once", lambda *args: original_apply_once(*args) and stop()
        )
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.catch_up(folder)


@pytest.mark.parametrize("name", [name for name in STREAM_JOBS if name != "csv_drop"])
def test_stream_matches_batch_definition_after_failures(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("flowgauge.sources.store.LARGE_TABLE_BYTES", 0)
    tables = generate_edge_case_tables(seed=1)
    data_dir = land_all_tables(
        tmp_path / "in", issues=tables["issues"], projects=tables["projects"]
    )
    session = new_session_with_settings(spark, {MIN_SLICE_ROWS_SETTING: "32"})
    job = STREAM_JOBS[name](Tables(session, data_dir), STANDARD)
    folder = str(tmp_path / "out")
    fault_injectors = [stop_before_commit, stop_after_commit, lambda job, folder: None]
    for micro_batch, inject_fault in zip(
        split_into_micro_batches(tables, len(fault_injectors)), fault_injectors
    ):
        land(Path(data_dir), micro_batch)
        inject_fault(job, folder)
        result_df = job.catch_up(folder)
    assert_same_rows(result_df, run_sql_definition(f"stream_{name}", data_dir))
    assert Store(spark, folder).applied()[-3:] == ["batch-0", "batch-1", "batch-2"]


def test_alert_is_raised_by_event_time_then_closed_then_retracted(spark, tmp_path):
    review_entry, on_time_exit, overdue_exit = make_status_history(
        "A-1", ("In Review", 0), ("Done", 48), ("Done", 60)
    )
    job = visits.review_alerts(
        Tables(spark, land_all_tables(tmp_path)).stream("changelog")
    )

    def ingest_and_get_alerts(*rows):
        land(tmp_path, {"changelog": rows})
        return [row[3:] for row in rows_of(job.catch_up(str(tmp_path / "out")))]

    def make_heartbeat_row(hour):
        return (100 + hour, "B-1", "priority", None, "Low", at(hour), at(hour))

    assert ingest_and_get_alerts(review_entry, make_heartbeat_row(48)) == []
    assert ingest_and_get_alerts(make_heartbeat_row(49)) == [(at(48), None)]
    assert ingest_and_get_alerts(overdue_exit) == [(at(48), at(60))]
    assert ingest_and_get_alerts(on_time_exit) == []


def test_late_change_rewrites_only_the_visit_it_splits(spark, tmp_path):
    rows = make_status_history("A-1", *[("Staging", hour) for hour in range(50)])
    late_row = rows.pop(10)
    job = visits.time_in_status(
        Tables(spark, land_all_tables(tmp_path)).stream("changelog")
    )
    for micro_batch in (rows, [late_row]):
        land(tmp_path, {"changelog": micro_batch})
        result_df = job.catch_up(str(tmp_path / "out"))
    assert {row.hours_in_status for row in result_df.collect()} == {1.0}
    all_versions_df = Store(spark, str(tmp_path / "out")).read(
        replace(visits.VISITS, key=())
    )
    assert all_versions_df.count() == len(rows) + 2


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2, tickets=40)
    for micro_batch in split_into_micro_batches(tables, 10):
        data_dir = land(tmp_path / "in", micro_batch)
    changelog_stream = Tables(
        new_session_with_settings(spark, {MAX_BATCH_BYTES_SETTING: "1"}), data_dir
    ).stream("changelog")
    result_df = visits.time_in_status(changelog_stream).catch_up(str(tmp_path / "out"))
    assert len(Store(spark, str(tmp_path / "out")).applied()) == 10
    assert_same_rows(result_df, run_sql_definition("stream_time_in_status", data_dir))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    job = status_log.changelog_ingest(
        Tables(spark, land_all_tables(tmp_path)).stream("changelog")
    )
    rows = make_status_history("A-1", ("Staging", 0), ("Accepted", 2000))
    query = job.start(str(tmp_path / "out"), every="1 second")
    try:
        for micro_batch in (rows[1:], rows):
            land(tmp_path, {"changelog": micro_batch})
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = Store(spark, str(tmp_path / "out")).read(status_log.STATUS_LOG)
    assert rows_of(stored_df.select("change_id", "changed_month")) == [
        (0, "2024-03"),
        (1, "2024-05"),
    ]


def test_csv_drop_loads_files_exactly_once_despite_failures(spark, tmp_path):
    # The malformed lines are synthetic test data.
    header = "issue_key,field,from_status,to_status,changed_at"
    valid_line = "A-1,status,,Done,2024-03-04T01:00:00Z"
    files = {
        "changelog_b.csv": [header, valid_line, "", valid_line],
        "changelog_a.csv": [header, header],
    }
    (tmp_path / "drop").mkdir()
    job = drop_folder.csv_drop(spark, str(tmp_path / "drop"))
    folder = str(tmp_path / "out")
    for (name, lines), inject_fault in zip(
        files.items(), [stop_before_commit, stop_after_commit]
    ):
        (tmp_path / "drop" / name).write_text("\n".join(lines))
        inject_fault(job, folder)
        load_summary_df = job.catch_up(folder)
    assert rows_of(load_summary_df) == [
        ("changelog_a.csv", 0, 1, None, None),
        ("changelog_b.csv", 2, 1, at(1), at(1)),
    ]
    quarantined_df = (
        Store(spark, folder).read(QUARANTINE).select("line_no", "line_text", "reason")
    )
    assert rows_of(quarantined_df) == [(2, header, "time"), (3, "", "shape")]
