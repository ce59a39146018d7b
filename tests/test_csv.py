"""Tests for reading raw exports and writing CSV. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flowgauge.operators.frames import create_local_df
from flowgauge.operators.histories import MIN_SLICE_ROWS_SETTING
from flowgauge.sources import csv_output
from flowgauge.sources.csv_output import read_csv, write_csv
from flowgauge.sources.exports import read_lines, restore_files
from flowgauge.sources.positions import with_file_positions, with_file_metadata
from flowgauge.sources.records import (
    INCIDENTS,
    ISSUES,
    get_valid_rows,
    as_text_table,
    headers,
)
from flowgauge.sources.scratch import ScratchFolder, new_scratch_path
from tests.support import make_table_df, rows_of, new_session_with_settings


def make_export_lines_df(spark, source, lines):
    rows = [(n, source.name, "export.csv", n, text) for n, text in enumerate(lines, 1)]
    return make_table_df(spark, "export_lines", rows)


def table_strategy(alphabet):
    return st.lists(
        st.tuples(*[st.text(alphabet, max_size=6)] * 3), min_size=60, max_size=60
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(table_strategy('a ,;"\\\t#é🚚'))
def test_parses_stdlib_csv_output_losslessly(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("x", 'y,"', "z"), *rows])
    df = as_text_table(
        make_export_lines_df(spark, ISSUES, buffer.getvalue().splitlines()), []
    )
    assert df.columns == ["x", 'y,"', "z"]
    assert rows_of(df) == sorted(rows)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(table_strategy('a ,"\\\n\r\0\t#é🚚'))
def test_write_csv_round_trips_with_spark_and_stdlib_readers(spark, rows):
    output_dir = new_scratch_path(spark)
    columns = dict.fromkeys("xyz", "string")
    write_csv(
        create_local_df(spark, rows, "x string, y string, z string").coalesce(1),
        output_dir,
    )
    assert rows_of(read_csv(spark, output_dir, columns).fillna("")) == sorted(rows)
    with next(Path(output_dir).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert list(map(tuple, csv.reader(file))) == [("x", "y", "z"), *rows]


def test_rejection_reason_is_first_failed_validation(spark):
    timestamp = "2024-03-05T07:08:09Z"
    cases = {
        f'A-1,Bug, Done ,"",-03,{timestamp},,,,"Risk, ""Trust"""': None,
        "": "shape",
        f"A-1,Bug,Done,,1,{timestamp},,,": "shape",
        f'A-1,Bu"g,Done,,1,{timestamp},,,,': "shape",
        f'A-1, "Bug",Done,,1,{timestamp},,,,': "shape",
        f'A-1,"Bug"s,Done,,1,{timestamp},,,,': "shape",
        '"",Bug,Done,,many,never,,,,': "key",
        "A-1,Bug,Done,,many,,,,,": "time",
        f"A-1,Bug,Done,,1,{timestamp},2024-02-30T00:00:00Z,,,": "time",
        f"A-1,Bug,Done,,2147483648,{timestamp},,,,": "points",
    }
    parsed = ISSUES.parse(make_export_lines_df(spark, ISSUES, ["header", *cases]))
    assert dict(parsed.select("line_text", "reason").collect()) == cases
    created = datetime(2024, 3, 5, 7, 8, 9)
    assert rows_of(get_valid_rows(parsed).select(*ISSUES.columns)) == [
        ("A-1", "Bug", " Done ", None, -3, created, None, None, None, 'Risk, "Trust"')
    ]


def test_long_quoted_field_is_not_truncated(spark):
    line = 'I1,"' + 'a"",' * 200_000 + '",,'
    parsed = INCIDENTS.parse(make_export_lines_df(spark, INCIDENTS, ["header", line]))
    assert get_valid_rows(parsed).first().project_key == 'a",' * 200_000


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    body = [f"I{n},é,,P{n % 4}" if n % 9 else "" for n in range(3000)]
    header = ",".join(INCIDENTS.fields)
    (tmp_path / "a incidents+1%.csv").write_text(
        "\r\n".join([header, *body]), "utf-8-sig"
    )
    (tmp_path / "incidents" / "may").mkdir(parents=True)
    (tmp_path / "incidents" / "may" / "b.csv").write_text("id,key\nI,x,y,z\n")
    (tmp_path / "readme.txt").write_text("no export")
    small_split_session = new_session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    )
    lines = read_lines(str(tmp_path), ScratchFolder(small_split_session))
    expected = [("a incidents+1%.csv", *line) for line in enumerate([header, *body], 1)]
    expected += [("b.csv", 1, "id,key"), ("b.csv", 2, "I,x,y,z")]
    assert rows_of(lines) == [
        (n, "incidents", *line) for n, line in enumerate(expected, 1)
    ]
    assert [row[-1] for row in rows_of(headers(lines))] == [True, False]


def test_restore_splits_large_file_into_ordered_parts_with_headers(spark, tmp_path):
    session = new_session_with_settings(spark, {MIN_SLICE_ROWS_SETTING: "50"})
    body = [f"I{n},,,\r" if n % 7 else "" for n in range(900)]
    restore_files(
        make_export_lines_df(session, INCIDENTS, ["own header", *body]),
        str(tmp_path / "out"),
    )
    lines = (
        read_lines(str(tmp_path / "out"), ScratchFolder(session))
        .orderBy("line_id")
        .collect()
    )
    assert [line.line_text for line in lines if line.line_no > 1] == body
    assert {line.file_name for line in lines} == {"export.csv"}
    first_header, *other_headers = [
        line.line_text for line in lines if line.line_no == 1
    ]
    assert first_header == "own header"
    assert len(other_headers) > 10 and set(other_headers) == {
        ",".join(INCIDENTS.fields)
    }


def test_write_csv_preserves_sort_order_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_output, "ROWS_PER_FILE", 40)
    session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    write_csv(session.range(1000, 0, -1).orderBy("id"), str(tmp_path / "out"))
    written_df = read_csv(session, str(tmp_path / "out"), {"id": "bigint"})
    assert len(written_df.inputFiles()) >= 25
    indexed_df = with_file_positions(
        with_file_metadata(written_df), ScratchFolder(session)
    )
    assert indexed_df.where(col("id") == col("position")).count() == 1000


def test_empty_output_has_header_and_header_mismatch_raises(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path / "out"))
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == ["id\n"]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "out"), {"key": "bigint"}).collect()
