"""Tests that SQL views reflect current data, are evaluated lazily and are shared via the catalog."""

from __future__ import annotations

import re

from flowgauge import Tables, Workflow
from flowgauge.model.visits import time_in_status
from flowgauge.plans import warehouse
from tests.support import (
    assert_same_rows,
    make_table_df,
    make_changelog,
    get_physical_plan,
    rows_of,
    ticket,
)

CHANGELOG = make_changelog(
    A_1=[("Staging", 0.9), ("In Review", 1.1), ("Staging", 1.2), ("Accepted", 3)]
)


def test_views_are_lazy_and_reflect_source_table_changes(spark, empty_dir):
    session = spark.newSession()
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "defining")
    warehouse.define_views(Tables(session, empty_dir))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert context.statusTracker().getJobIdsForGroup("defining") == []

    plan = get_physical_plan(session.table("vw_squad_delivery"))
    second_column_per_scan = re.findall(r"FileScan parquet \[\w+#\d+,(\w+)", plan)
    assert sorted(second_column_per_scan) == ["field", "is_priority", "issue_type"]

    for name, rows in {"changelog": CHANGELOG, "issues": [ticket("A-1")]}.items():
        make_table_df(session, name, rows).createOrReplaceTempView(name)
    assert [session.table(view).count() for view in warehouse.VIEWS] == [
        4,
        1,
        4,
        1,
        1,
        1,
    ]


def test_time_in_status_view_is_correct_when_hot_key_spans_partitions(
    spark, awkward_dir
):
    tables = Tables(spark.newSession(), awkward_dir)
    warehouse.define_views(tables)
    tables.changelog.repartition(7).createOrReplaceTempView("changelog")
    view_df = tables.spark.table("int_time_in_status")
    assert_same_rows(
        view_df, time_in_status(tables.changelog, Workflow(hour_rule="clock"))
    )
    assert not re.search(
        r"hashpartitioning\(issue_key#\d+, \d+\)", get_physical_plan(view_df)
    )


def test_redeployed_views_expose_each_load_to_other_sessions(spark):
    reader_session = spark.newSession()
    for label, rows in {"first": CHANGELOG[:2], "second": CHANGELOG[2:]}.items():
        warehouse.deploy_views(spark, "shared")
        assert warehouse.land(
            make_table_df(spark, "changelog", rows), "shared", "changelog", label
        )
        visits = rows_of(reader_session.table("shared.int_time_in_status"))
    assert [hours for *_, hours in visits] == [1, 0, 2, None]
    assert not warehouse.land(
        make_table_df(spark, "changelog", CHANGELOG), "shared", "changelog", "first"
    )
