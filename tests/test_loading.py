"""Tests for CSV validation, anomaly reporting and header mapping, using synthetic exports."""

from __future__ import annotations

import pytest

from flowgauge.plans import catalog, csv_run
from flowgauge.sources.exports import read_lines
from flowgauge.sources.records import (
    BYTE_ORDER_MARK,
    SOURCES,
    RefusedExports,
    as_text_table,
)
from flowgauge.sources.scratch import ScratchFolder
from tests.support import rows_of

HEADERS_ONLY = {f"{source.name}.csv": ",".join(source.fields) for source in SOURCES}


def drop(folder, files):
    folder.mkdir()
    for name, text in files.items():
        if text is not None:
            (folder / name).write_text(text, "utf-8")
    return str(folder)


@pytest.mark.parametrize(
    "files, reason",
    [
        ({"changelog.csv": None}, "no file of changelog"),
        ({"changelog.csv": ""}, "no file of changelog"),
        (
            dict.fromkeys(HEADERS_ONLY),
            "no file of issues, changelog, incidents, projects",
        ),
        ({"all_projects_changelog.csv": "x"}, "could hold changelog or projects"),
        ({"sprints2.csv": "sprint,end"}, "sprints2.csv lacks or repeats start"),
        ({"sprints2.csv": "sprint,start,end,END"}, "lacks or repeats end"),
        ({"sprints2.csv": '"sprint,start,end'}, "lacks or repeats sprint, start, end"),
    ],
)
def test_invalid_export_is_rejected_before_any_write(spark, tmp_path, files, reason):
    input_dir = drop(tmp_path / "in", HEADERS_ONLY | files)
    with pytest.raises(RefusedExports, match=reason):
        csv_run.run(spark, input_dir, str(tmp_path / "out"), by_header=True)
    assert not (tmp_path / "out").exists()


def test_loader_maps_columns_by_file_header_and_reports_anomalies(spark, tmp_path):
    reordered_header = (
        f'{BYTE_ORDER_MARK}Priority,"note",SPRINT,project_key,incident_id'
    )
    files = {
        "incidents.csv": "incident_id,project_key,sprint,priority\nI1,A,S,P1",
        "Incidents [2].csv": f'{reordered_header}\nP2,x,"S, late",,I2\nP3,x,S,A,\nP4,S,A,I4',
        "notes.txt": "no export",
    }
    input_dir = drop(tmp_path / "in", HEADERS_ONLY | files)
    loaded = catalog.load_sources(
        spark, input_dir, str(tmp_path / "out"), by_header=True
    )
    assert rows_of(catalog.read_as_text(loaded)) == [
        ("incidents", "I1|A|S|P1"),
        ("incidents", "I2||S, late|P2"),
    ]
    rejected = loaded.read(catalog.QUARANTINE).select("line_text", "reason")
    assert rows_of(rejected) == [("P3,x,S,A,", "key"), ("P4,S,A,I4", "shape")]
    mismatched_headers = (
        loaded.read(catalog.HEADERS)
        .where("NOT as_declared")
        .select("file_name", "unknown")
    )
    assert rows_of(mismatched_headers) == [("Incidents [2].csv", ["note"])]
    assert rows_of(loaded.read(catalog.UNMATCHED_FILES)) == [("notes.txt",)]


@pytest.mark.parametrize("other", ["b,a\n2,1", "a,b,c\n1,2,3"])
def test_text_scan_rejects_inconsistent_headers(spark, tmp_path, other):
    input_dir = drop(tmp_path / "in", {"issues1.csv": "a,b\n1,2", "issues2.csv": other})
    with pytest.raises(RefusedExports, match="issues1.csv has .* issues2.csv has"):
        as_text_table(read_lines(input_dir, ScratchFolder(spark)), [])
