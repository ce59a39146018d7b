"""Tests that sliced windows match standard window functions and split skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, length, lit, pmod, when

from flowgauge.operators import histories
from flowgauge.operators.histories import (
    MIN_SLICE_ROWS_SETTING,
    SLICE_COLUMN,
    Histories,
)
from tests.support import assert_same_rows, new_session_with_settings

ORDER_COLUMNS = ("tick", "id")
N_ROWS = 6000


def make_ordered_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def make_skewed_df(spark, copies=0):
    """Build a DataFrame where one key has a third of the rows, half of them at the same tick."""
    row_id = col("id")
    df = spark.range(-copies, N_ROWS).select(greatest(row_id, lit(0)).alias("id"))
    return df.union(spark.range(0, N_ROWS, 50)).select(
        when(row_id % 3 == 0, "busy")
        .otherwise((row_id % 700).cast("string"))
        .alias("key"),
        when(row_id % 6 == 0, 5).otherwise(pmod(F.hash(row_id), lit(40))).alias("tick"),
        row_id,
        when(row_id % 5 > 0, F.hash(row_id, lit(1)) % 100).alias("value"),
    )


@pytest.fixture(scope="module", params=["uncut", "cut", "cut among copies"])
def case(request, spark):
    min_slice_rows = "1000000" if request.param == "uncut" else "60"
    session = new_session_with_settings(spark, {MIN_SLICE_ROWS_SETTING: min_slice_rows})
    df = make_skewed_df(
        session, copies=N_ROWS // 2 if request.param == "cut among copies" else 0
    )
    sliced = Histories.of(df, "key", ORDER_COLUMNS)
    assert (sliced.cuts is None) == (request.param == "uncut")
    assert ("copies" in sliced.sliced.columns) == (request.param == "cut among copies")
    return df, sliced


def with_leads(df):
    return df.withColumns(
        {
            f"next_{c}": lead(c).over(make_ordered_window())
            for c in (*ORDER_COLUMNS, "value")
        }
    )


def test_with_next_matches_lead(case):
    df, sliced = case
    assert_same_rows(sliced.with_next("value").rows, with_leads(df.distinct()))


def test_with_next_matches_lead_when_keeping_duplicates(case, monkeypatch):
    monkeypatch.setattr(histories, "COPIES_PER_TASK", 7)
    df, sliced = case
    assert_same_rows(sliced.with_next("value", keep_copies=True).rows, with_leads(df))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(case, inclusive):
    df, sliced = case
    agg_funcs = {"total": F.sum, "least": F.min, "greatest": F.max}
    running_window = make_ordered_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected_columns = {
        name: func("value").over(running_window) for name, func in agg_funcs.items()
    }
    aggregations = {name: (func, col("value")) for name, func in agg_funcs.items()}
    running = sliced.with_next("value").accumulate(aggregations, inclusive=inclusive)
    assert_same_rows(
        running.rows, with_leads(df.distinct()).withColumns(expected_columns)
    )


def test_join_matches_each_slice_exactly_once(case):
    df, sliced = case
    lookup_df = (
        df.select("key", length("key").alias("fact")).distinct().where("key <> '1'")
    )
    expected = with_leads(df.distinct().join(lookup_df, "key"))
    assert_same_rows(sliced.join(lookup_df).with_next("value").rows, expected)


@pytest.mark.parametrize("copies", [0, N_ROWS // 2])
def test_slice_size_is_bounded_under_skew(spark, copies):
    df = make_skewed_df(
        new_session_with_settings(spark, {MIN_SLICE_ROWS_SETTING: "60"}), copies
    )
    slice_sizes = (
        Histories.of(df, "key", ORDER_COLUMNS)
        .sliced.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < N_ROWS * 0.04


def test_computing_slice_boundaries_reads_each_row_once(spark):
    session = new_session_with_settings(spark, {MIN_SLICE_ROWS_SETTING: "60"})
    df = make_skewed_df(session)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert Histories.of(df.mapInArrow(count_rows, df.schema), "key", ORDER_COLUMNS).cuts
    assert rows_read.value == df.count()


def test_large_slice_count_is_capped_and_results_are_exact(spark):
    large_cluster_settings = {
        MIN_SLICE_ROWS_SETTING: "8",
        "spark.sql.shuffle.partitions": "4000",
    }
    session = new_session_with_settings(spark, large_cluster_settings)
    df = session.range(600_000).select(
        lit("busy").alias("key"), lit(0).alias("tick"), "id"
    )
    sliced = Histories.of(df, "key", ORDER_COLUMNS)
    assert 30_000 < sliced.cuts.most < histories.MAX_SLICES * 1.05
    session.conf.set("spark.sql.shuffle.partitions", "8")
    running_df = sliced.with_next().accumulate({"position": (F.sum, lit(1))}).rows
    mismatched_df = running_df.where(
        "position <> id + 1 OR next_id IS DISTINCT FROM id + 1"
    )
    assert [row.id for row in mismatched_df.collect()] == [599_999]
