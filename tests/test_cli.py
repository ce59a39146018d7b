"""Tests for CLI command dispatch, output and exit codes."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from flowgauge import cli
from flowgauge.plans import refresh, upsert
from flowgauge.registry import all_queries
from flowgauge.sources.store import Store
from tests.support import at, land, land_all_tables, make_changelog, ticket


@pytest.fixture
def data(tmp_path):
    return land_all_tables(
        tmp_path / "data",
        issues=[ticket("A-1", squad="Alpha")],
        changelog=make_changelog(A_1=[("Staging", 0.9), ("Done", 2.1)]),
        projects=[("P1", "Alpha", "A", None, "Yes")],
        issue_updates=[(1, *ticket("A-2"), False, at(1), at(1))],
        export_lines=[(7, "incidents", "may.csv", 2, "I1,A,,P1")],
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert cli.main(list(map(str, args)), spark) == exit_code
        return "".join(capsys.readouterr())

    return run_cli


def test_list_describes_every_query_in_one_line(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_guide_matches_query_docstrings():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", guide, re.MULTILINE))
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_query_shows_or_saves_results_using_workflow_config(
    spark, run, data, out, tmp_path
):
    assert "|Alpha|1      |1.2 " in run("query", "squad_summary", data)
    assert "|A-1 " in run("query", "key_prefixes", data)
    (tmp_path / "rules.json").write_text('{"hour_rule": "clock"}')
    run(
        "--workflow",
        tmp_path / "rules.json",
        "query",
        "cycle_time",
        data,
        "--save",
        out,
    )
    assert spark.read.parquet(out).first().cycle_time_hours == 2


def test_sql_command_registers_views_and_functions(spark, run, data, out):
    statement = "SELECT hours_between(started_at, done_at) AS hours FROM int_cycle_time"
    run("sql", data, statement, "--save", out, "--format", "csv")
    assert [row.value for row in spark.read.text(out).collect()] == ["hours", "1.2"]


def test_check_and_publish_fail_on_duplicate_project_key(run, data, out, tmp_path):
    assert "modeled_rows: expected 1, got 1" in run("check", data)
    assert f"squad_summary {out}/squad_summary\n" in run(
        "publish", data, out, "--report-changes"
    )
    land(tmp_path / "data", {"projects": [("P2", "Again", "A", None, "No")]})
    for args in (["check", data], ["publish", data, out]):
        assert "failed: modeled_rows: expected 1, got 2" in run(*args, exit_code=1)
    assert f"current changes {out}/changes\n" in run("status", out)


def test_restored_files_can_be_loaded_and_run(run, data, out):
    run("restore", data, f"{out}/files")
    assert "no file of issues" in run("run", f"{out}/files", f"{out}/run", exit_code=1)
    optional_args = ["--optional", "issues", "changelog", "sprints", "projects"]
    assert "|incidents  |1      |1 " in run(
        "load", f"{out}/files", f"{out}/tables", *optional_args
    )
    output = run("run", f"{out}/files", f"{out}/run", "--by-header", *optional_args)
    assert f"bottleneck {out}/run/extracts/" in output


def test_sync_accepts_subset_of_feeds(run, data, out):
    output = run("sync", out, "monday", "--updates", f"{data}/issue_updates.parquet")
    assert output == "monday: applied\nlive tickets: 1, stored rows: 1\n"


def test_replayed_load_adds_no_duplicates_to_deployed_views(spark, run, data):
    run("deploy", "from_the_command_line")
    args = (
        "land",
        "issues",
        "from_the_command_line",
        f"{data}/issues.parquet",
        "monday",
    )
    assert (run(*args), "skipped" in run(*args)) == ("monday: applied\n", True)
    assert spark.table("from_the_command_line.vw_squad_delivery").count() == 1


def test_refresh_and_upsert_skip_already_applied_loads(spark, run, data, out):
    for command, feed in {"refresh": "changelog", "upsert": "issue_updates"}.items():
        args = (command, data, f"{out}/{command}", f"{data}/{feed}.parquet", "monday")
        assert run(*args) == "monday: applied\n"
        assert "skipped" in run(*args)
    assert refresh.read(Store(spark, f"{out}/refresh")).first().cycle_time_hours == 1.2
    assert upsert.read(Store(spark, f"{out}/upsert")).count() == 2


def test_refresh_preserves_enrolled_rows(spark, run, data, out, empty_dir):
    assert run("enrol", data, out) == "rows added: 1\n"
    run("refresh", data, out, f"{empty_dir}/changelog.parquet", "quiet-day")
    assert refresh.read(Store(spark, out)).first().cycle_time_hours == 1.2


def test_exports_share_output_dir(run, data, out):
    for name in ("changelog", "delivery", "versions"):
        output = run("export", name, data, out)
    current_exports = {
        line.split()[1] for line in output.splitlines() if line.startswith("current")
    }
    assert current_exports == {"changelog", "delivery_model", "issue_versions"}


def test_trained_model_is_saved_and_scores_tickets(run, data, out):
    run("train", "cycle_time", data, out, "2024-04-01")
    assert "|Alpha|1.2 " in run("score", "cycle_time", data, out, "2024-03-01")


def test_stream_resumes_without_reprocessing(run, data, out):
    assert run("stream", "cycle_time", data, out) == run(
        "stream", "cycle_time", data, out
    )
    assert run("status", out).startswith("applied batch-0\n")
