"""Compare column expressions with reference results computed in plain Python."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit

from flowgauge.functions.calendar import SprintCadence, WorkingWeek, month_of
from flowgauge.functions.durations import (
    MICROS_PER_SECOND,
    clock_hours,
    elapsed_hours,
    moment,
    add_micros,
    total_hours,
)
from flowgauge.functions.rounding import ceil_div, floor_div, percentage, rounded_ratio
from flowgauge.functions.sql_functions import register_functions, quote_sql_string
from flowgauge.functions.text import (
    format_time,
    parse_integer,
    parse_time,
    project_key,
    contains_prefix_pattern,
    strict_project_key,
)
from flowgauge.operators.frames import create_local_df
from tests.support import MONDAY, at

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            create_local_df(spark, rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_elapsed_hours_matches_python_rounding_in_column_api_and_sql(spark):
    register_functions(spark)
    register_functions(spark)
    start = moment(MONDAY)
    intervals = spark.range(-60_000, 60_001).withColumns(
        {"a": start, "b": add_micros(start, col("id") * 60 * MICROS_PER_SECOND)}
    )
    minutes, column_hours, sql_hours = intervals.select(
        "id",
        elapsed_hours("a", "b").alias("column"),
        expr("hours_between(a, b)").alias("name"),
    ).toArrow()
    expected = [round(offset * 60 / 3600, 1) for offset in minutes.to_pylist()]
    assert column_hours.to_pylist() == sql_hours.to_pylist() == expected
    assert "-0.0" not in map(str, column_hours.to_pylist() + sql_hours.to_pylist())


def test_clock_hours_counts_hour_boundaries_not_elapsed_time(spark, evaluate):
    register_functions(spark)
    before = datetime(2024, 3, 4, 10, 59)
    after = datetime(2024, 3, 4, 11, 1)
    intervals = [(before, after), (after, before), (at(23.5), at(48.9)), (before, None)]
    assert evaluate(clock_hours("a", "b"), TIMESTAMP_PAIR_SCHEMA, intervals) == [
        1,
        -1,
        25,
        None,
    ]
    assert evaluate(
        expr("clock_hours_between(a, b)"), TIMESTAMP_PAIR_SCHEMA, intervals
    ) == [1, -1, 25, None]
    assert evaluate(elapsed_hours("a", "b"), TIMESTAMP_PAIR_SCHEMA, intervals) == [
        0.0,
        0.0,
        25.4,
        None,
    ]


def test_timestamps_are_unaffected_by_dst_gap(evaluate):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 999_999)
    intervals = [(dst_gap_time - timedelta(hours=2), dst_gap_time + timedelta(hours=1))]
    assert evaluate(elapsed_hours("a", "b"), TIMESTAMP_PAIR_SCHEMA, intervals) == [3.0]
    assert evaluate(format_time("a"), "a timestamp_ntz", [dst_gap_time]) == [
        "2024-03-10T02:30:05Z"
    ]
    assert evaluate(month_of("a"), "a timestamp_ntz", [datetime(2024, 4, 1)]) == [
        "2024-04"
    ]


def test_total_hours_does_not_overflow(spark):
    total = spark.range(4).agg(total_hours(lit(2**62))).first()[0]
    assert total == pytest.approx(2**64 / 3600e6)


def test_ratios_are_exact_and_round_half_away_from_zero(evaluate):
    pairs = [
        (numerator, denominator)
        for numerator in range(-50, 51)
        for denominator in (1, 3, 4, 20, 40)
    ]
    pairs.append((10**17 + 5 * 10**15, 10**17))

    def compute_ratio(numerator, denominator):
        return (
            math.copysign(
                math.floor(abs(Fraction(10 * numerator, denominator)) + Fraction(1, 2)),
                numerator,
            )
            / 10
        )

    assert evaluate(rounded_ratio("a", "b"), "a long, b long", pairs) == [
        compute_ratio(*p) for p in pairs
    ]
    percentage_inputs = [(1, 16), (0, 0), (None, 2)]
    assert evaluate(percentage("a", "b"), "a long, b long", percentage_inputs) == [
        6.3,
        None,
        None,
    ]


def test_floor_and_ceil_div_handle_negative_values(evaluate):
    numbers = list(range(-7, 8))
    assert evaluate(floor_div(col("a"), 3), "a long", numbers) == [
        n // 3 for n in numbers
    ]
    assert evaluate(ceil_div(col("a"), 3), "a long", numbers) == [
        -(-n // 3) for n in numbers
    ]


def test_parse_time_accepts_only_valid_timestamps_in_source_format(evaluate):
    valid = ["2024-02-29T07:08:09Z", "2024-02-29T07:08:09"]
    invalid = [
        *[
            "2023-02-29T07:08:09Z",
            "2024-03-01T24:00:00",
            "2024-03-01T23:59:60Z",
            "2024-03-01",
        ],
        *[
            "2024-03-01 07:08:09",
            "2024-3-1T07:08:09Z",
            "2024-03-01T07:08:09Z\n",
            "",
            None,
        ],
    ]
    expected = [datetime(2024, 2, 29, 7, 8, 9)] * 2 + [None] * len(invalid)
    assert evaluate(parse_time("a"), "a string", valid + invalid) == expected


def test_parse_integer_accepts_only_plain_32_bit_integers(evaluate):
    inputs = ["-007", "2147483647", "2147483648", "+1", " 1", "1.0", "٣", ""]
    assert (
        evaluate(parse_integer("a"), "a string", inputs) == [-7, 2**31 - 1] + [None] * 6
    )


def test_strict_project_key_differs_only_for_keys_without_hyphen(evaluate):
    keys = ["A-B-1", "ABC", "-1", None]
    assert evaluate(project_key("a"), "a string", keys) == ["A", "ABC", "", None]
    assert evaluate(strict_project_key("a"), "a string", keys) == ["A", "", "", None]


def test_prefix_pattern_supports_wildcards_and_ignores_only_ascii_case(evaluate):
    cases = {
        ("Card PAYMENTS", "Payments team"): True,
        ("QA Gateway", "QA_Guild"): True,
        ("Route 99 Failover", "99% Uptime"): True,
        ("Scanner I\\O Refresh", "I\\O Crew"): True,
        ("Scanner IO Refresh", "I\\O Crew"): False,
        ("équipe", "Équipe"): False,
        ("anything", None): None,
    }
    assert evaluate(
        contains_prefix_pattern("a", "b", 4), "a string, b string", cases
    ) == list(cases.values())


def test_boundary_timestamp_belongs_to_later_sprint(evaluate):
    cadence = SprintCadence(MONDAY, days=7, first_number=1)
    timestamps = [at(-0.001), at(0), at(167.999), at(168)]
    names = evaluate(cadence.name(cadence.period("a")), "a timestamp_ntz", timestamps)
    assert names == ["Sprint 0", "Sprint 1", "Sprint 1", "Sprint 2"]


@pytest.mark.parametrize(
    "week", [WorkingWeek(), WorkingWeek(frozenset({2, 6}), 0.5, 24)]
)
def test_working_hours_match_brute_force_count(evaluate, week):
    rng = random.Random(1)
    intervals = [
        (rng.randrange(-900, 900), rng.randrange(-900, 900)) for _ in range(200)
    ]

    def is_working_time(half_hour):
        day, hour = divmod(half_hour / 2, 24)
        return day % 7 in week.weekdays and week.opens <= hour < week.closes

    def count_working_hours(start, end):
        half_hours = range(min(start, end), max(start, end))
        return math.copysign(sum(map(is_working_time, half_hours)) / 2, end - start)

    timestamps = [(at(start / 2), at(end / 2)) for start, end in intervals]
    assert evaluate(
        week.hours_between("a", "b"), TIMESTAMP_PAIR_SCHEMA, timestamps
    ) == [count_working_hours(*interval) for interval in intervals]


def test_invalid_calendar_settings_are_rejected():
    with pytest.raises(ValueError, match="working week"):
        WorkingWeek(opens=17, closes=9)
    with pytest.raises(ValueError, match="at least one day"):
        SprintCadence(days=0)


def test_quote_sql_string_escapes_special_characters(spark):
    text = "Won't \\ do'; --"
    assert spark.sql(f"SELECT {quote_sql_string(text)}").first()[0] == text
