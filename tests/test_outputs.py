"""Tests that each output has a stable path where standard readers see exactly its current rows."""

from __future__ import annotations

import csv
from itertools import count

import pytest

from flowgauge.model.layers import Layers
from flowgauge.plans import extracts, handoffs
from flowgauge.sources.files import HadoopPath
from flowgauge.sources.outbox import Outbox
from tests.support import SimulatedJobFailure, make_table_df, rows_of, stop, ticket


def read_csv_ids(folder):
    files = (file.read_text().splitlines() for file in folder.rglob("*.csv"))
    return sorted(int(row["id"]) for lines in files for row in csv.DictReader(lines))


def test_csv_export_has_no_duplicates_after_failure_and_rerun(spark, tmp_path):
    handoffs.export_csv(spark.range(3), str(tmp_path), "table")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(HadoopPath, "move_to", stop)
        handoffs.export_csv(spark.range(9), str(tmp_path), "table")
    assert read_csv_ids(tmp_path / "table") == [0, 1, 2]
    handoffs.export_csv(spark.range(2), str(tmp_path), "table")
    assert read_csv_ids(tmp_path / "table") == [0, 1]
    assert spark.read.csv(str(tmp_path / "table"), header=True).count() == 2
    assert read_csv_ids(tmp_path / "_superseded") == [0, 1, 2]


@pytest.mark.parametrize("renames", range(6))
def test_output_replacement_is_all_or_nothing_after_recovery(spark, tmp_path, renames):
    outbox = Outbox(spark, str(tmp_path))
    original_move = HadoopPath.move_to
    move_counter = count()

    def publish(content, *names):
        with outbox.replacing() as staging:
            for name in names:
                HadoopPath(spark, f"{staging.folder_of(name)}/file").create(content)

    publish(b"old", "a", "b")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            HadoopPath,
            "move_to",
            lambda *args: (
                original_move(*args) if next(move_counter) < renames else stop()
            ),
        )
        publish(b"new", "a", "b")
    publish(b"other", "c")
    contents = {(tmp_path / name / "file").read_text() for name in "ab"}
    assert contents == {"new" if renames else "old"}


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "theirs.csv").write_text("id\n7\n")
    with pytest.raises(FileExistsError, match="someone else"):
        handoffs.export_csv(spark.range(3), str(tmp_path), "table")
    assert read_csv_ids(tmp_path / "table") == [7]


def test_change_report_shows_old_and_new_versions_of_updated_row(spark, tmp_path):
    changelog, projects, incidents = (
        make_table_df(spark, table, [])
        for table in ("changelog", "projects", "incidents")
    )

    def publish_and_get_changes(assignee):
        issues = make_table_df(spark, "issues", [ticket("A-1", assignee_id=assignee)])
        layers = Layers.over(issues, changelog, projects)
        publication = extracts.publish(
            layers, incidents, str(tmp_path), report_changes=True
        )
        return rows_of(extracts.read_metadata(publication, extracts.CHANGES))

    assert {row[2:] for row in publish_and_get_changes("u")} == {(0, 1)}
    assert publish_and_get_changes("v") == [
        ("delivery_model", "A-1|||Story|u||0|", 1, 0),
        ("delivery_model", "A-1|||Story|v||0|", 0, 1),
    ]
