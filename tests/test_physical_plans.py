"""Tests for scans and shuffles in the physical plans that matter most at scale."""

from __future__ import annotations

import re

import pytest

from flowgauge.operators.joins import prepare_for_skew_join
from flowgauge.operators.ranking import get_top_n_per_group
from flowgauge.registry import all_queries
from tests.support import get_physical_plan, new_session_with_settings

QUERIES = all_queries()

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture(scope="module")
def plan(spark, samples):
    """Return a physical plan builder at a scale where the skewed ticket spans multiple slices."""
    session = new_session_with_settings(spark, NO_BROADCAST_SETTINGS)
    data_dir = str(samples / "sf0.1")
    return lambda name: re.sub(
        r"#\d+L?", "", get_physical_plan(QUERIES[name](session, data_dir))
    )


def find_changelog_scans(plan_text):
    return [line for line in plan_text.splitlines() if "changelog.parquet" in line]


def find_shuffle_keys(plan_text):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)


def test_squad_summary_scans_changelog_once_with_filter_pushdown_and_column_pruning(
    plan,
):
    [scan] = find_changelog_scans(plan("squad_summary"))
    assert "EqualTo(field,status)" in scan
    assert "FileScan parquet [issue_key,field,from_status,to_status,changed_at]" in scan


@pytest.mark.parametrize(
    "name", ["cycle_time", "rework_flag", "business_hours_cycle_time"]
)
def test_ticket_metrics_use_partial_hash_aggregation_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert find_shuffle_keys(plan_text) == ["issue_key"]
    assert "partial_" in plan_text and "Sort" not in plan_text


@pytest.mark.parametrize(
    "name", ["canonical_changelog", "sprint_calendar", "sql_function_hours"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|UDF", plan(name))


def test_time_in_status_shuffles_once_by_ticket_and_slice(plan):
    assert find_shuffle_keys(plan("time_in_status")) == ["issue_key, slice_no"]


def test_review_sla_join_reuses_window_partitioning(plan):
    ticket_shuffles = [
        keys for keys in find_shuffle_keys(plan("review_sla")) if "issue_key" in keys
    ]
    assert ticket_shuffles == ["issue_key, slice_no"] * 2


def test_completion_filter_is_pushed_down_to_scan(plan):
    [scan] = find_changelog_scans(plan("sprint_spillover"))
    assert "In(to_status, [Accepted,Done])" in scan


@pytest.mark.parametrize(
    "name", ["assignee_names", "throughput_quality", "configured_workflow"]
)
def test_joins_respect_auto_broadcast_threshold(spark, sample_dir, plan, name):
    assert "Broadcast" not in plan(name)
    assert "BroadcastHashJoin" in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS squad", "id")
    top_n_df = get_top_n_per_group(df, ["squad"], ["id"], 10, "place")
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(top_n_df))


def test_aqe_splits_skewed_partition_only_after_prepare_for_skew_join(spark):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    ids_df = new_session_with_settings(
        spark, NO_BROADCAST_SETTINGS | low_skew_thresholds
    ).range(0, 80_000, 1, 8)
    skewed_df = ids_df.selectExpr("id", "if(id % 4 = 0, id, -1) AS node")

    def uses_skew_join(aggregated_df):
        joined_df = skewed_df.join(aggregated_df, "node")
        joined_df.toArrow()
        return "skew=true" in get_physical_plan(joined_df)

    assert not uses_skew_join(skewed_df.groupBy("node").count())
    assert uses_skew_join(prepare_for_skew_join(skewed_df.groupBy("node").count()))
