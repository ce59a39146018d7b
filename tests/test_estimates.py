"""Compare estimates with exact reference results computed locally."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from flowgauge import Tables
from flowgauge.estimates import completion, queries, regressions, sketches
from flowgauge.estimates.regressions import fit_poisson_mean
from flowgauge.functions.text import project_key
from flowgauge.model.delivery import ticket_facts
from flowgauge.operators.frames import create_local_df
from flowgauge.plans.loads import iter_loads_by_period
from flowgauge.sources.store import Store
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_status_history,
    land_all_tables,
    create_duckdb_connection,
    make_changelog,
    rows_of,
    new_session_with_settings,
    ticket,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def defined(name, data_dir):
    return run_sql_definition(name, data_dir).to_pandas()


def table(name, data_dir):
    return create_duckdb_connection(data_dir).table(name).df()


def load_tickets_with_priority(data_dir):
    tickets = defined("ticket_facts", data_dir)
    projects = table("projects", data_dir)
    tickets["project_key"] = tickets.issue_key.str.split("-").str[0]
    priority_keys = projects.project_key[projects.is_priority == "Yes"]
    return tickets.assign(on_priority=tickets.project_key.isin(priority_keys))


def test_dwell_percentile_rank_error_is_within_half_percent(spark, data_dir):
    closed_visits = (
        defined("distinct_visits", data_dir)
        .dropna(subset="left_at")
        .fillna({"status": "?"})
    )
    hours_by_group = closed_visits.groupby(
        ["status", closed_visits.entered_at.dt.strftime("%Y-%m")]
    ).hours.agg(sorted)
    estimates = queries.approx_dwell_percentiles(spark, data_dir).fillna("?").collect()
    assert len(estimates) == len(hours_by_group)
    for row in estimates:
        hours = hours_by_group[row.status, row.entered_month]
        assert row.visits == len(hours)
        for name, quantile in sketches.DWELL_PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(hours)), len(hours))
            assert hours[min_rank - 1] <= row[name] <= hours[max_rank - 1]


def test_batch_and_incremental_active_ticket_counts_are_within_tolerance(
    spark, data_dir, tmp_path
):
    changelog = table("changelog", data_dir)
    daily_groups = changelog.groupby(
        [changelog.issue_key.str.split("-").str[0], changelog.changed_at.dt.date]
    ).issue_key
    active_keys = daily_groups.agg(set).to_dict()
    row_counts = daily_groups.size().to_dict()
    store = Store(spark, str(tmp_path))
    for load, label in iter_loads_by_period(
        "year", Tables(spark, data_dir).changelog, "change_id"
    ):
        assert sketches.record_activity(store, load, label)
        assert not sketches.record_activity(store, load, label)
    for result in (
        queries.approx_active_tickets(spark, data_dir),
        sketches.active_tickets(store),
    ):
        rows = result.collect()
        assert {row[:2]: row.day_rows for row in rows} == row_counts
        for project, day, _, estimate in rows:
            window_keys = (
                active_keys.get((project, day - timedelta(days_ago)), ())
                for days_ago in range(14)
            )
            assert estimate == pytest.approx(
                len(set().union(*window_keys)), rel=0.05, abs=2
            )


def test_noisy_tickets_match_exact_heavy_hitters(spark, data_dir):
    counts = table("changelog", data_dir).issue_key.value_counts()
    expected = [
        (key, n, counts.sum()) for key, n in counts.items() if n >= 0.002 * counts.sum()
    ]
    assert rows_of(queries.noisy_tickets(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("is_noise", ["id < 100", "id % 500 = 0", "id >= 49900"])
def test_noisy_ticket_at_threshold_is_detected_in_any_row_order(spark, is_noise):
    changelog = spark.range(50_000).selectExpr(
        f"if({is_noise}, 'BOT', string(id)) AS issue_key"
    )
    assert rows_of(sketches.noisy_tickets(changelog)) == [("BOT", 100, 50_000)]


def test_bootstrap_interval_is_near_normal_approximation_and_deterministic(
    spark, data_dir
):
    tickets = load_tickets_with_priority(data_dir)
    hours = tickets.groupby("on_priority").cycle_time_hours
    mean_diff = hours.mean()[False] - hours.mean()[True]
    std_error = math.sqrt((hours.var() / hours.count()).sum())
    result = queries.priority_gap_interval(spark, data_dir).first()
    assert result[:3] == (
        hours.count()[True],
        hours.count()[False],
        pytest.approx(mean_diff),
    )
    assert result[3:] == pytest.approx(
        (mean_diff - 1.96 * std_error, mean_diff + 1.96 * std_error),
        abs=0.5 * std_error,
    )
    other_session = new_session_with_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    assert queries.priority_gap_interval(other_session, data_dir).first() == result


def test_completion_odds_match_markov_absorption_probabilities(spark, data_dir):
    transitions = defined("distinct_visits", data_dir).dropna(
        subset=["from_status", "status"]
    )
    transitions = transitions.merge(
        table("issues", data_dir).fillna({"squad": "?"}), on="issue_key"
    )
    transitions = transitions[
        ~transitions.from_status.isin(["Done", "Dismissed", "Cancelled"])
    ]
    expected = {}
    for squad, group in transitions.groupby("squad"):
        states = sorted(
            {*group.from_status, *group.status, "Done", "Dismissed", "Cancelled"}
        )
        counts = (
            pd.crosstab(group.from_status, group.status)
            .reindex(states, columns=states)
            .fillna(0)
        )
        totals = counts.sum(axis=1)
        transition_matrix = counts.div(totals.clip(lower=1), axis=0) + np.diag(
            totals == 0
        )
        limit_matrix = pd.DataFrame(
            np.linalg.matrix_power(transition_matrix.values, 2**16), states, states
        )
        for status in set(group.from_status):
            p_dropped = limit_matrix.Dismissed[status] + limit_matrix.Cancelled[status]
            expected[squad, status] = pytest.approx(
                (totals[status], limit_matrix.Done[status], p_dropped)
            )
    odds = queries.completion_odds(spark, data_dir).fillna("?").collect()
    assert {row[:2]: row[2:] for row in odds} == expected
    assert all(row.p_done + row.p_dropped <= 1 for row in odds)


def test_closed_status_cycle_has_zero_completion_probability(spark, tmp_path):
    changelog = make_changelog(
        A_1=[("Ping", 1), ("Pong", 2), ("Ping", 3)], A_2=[("Done", 1)]
    )
    input_dir = land_all_tables(
        tmp_path, changelog=changelog, issues=[ticket("A-1"), ticket("A-2")]
    )
    assert rows_of(queries.completion_odds(spark, input_dir)) == [
        (None, "Ping", 1, 0.0, 0.0),
        (None, "Pong", 1, 0.0, 0.0),
        (None, "To Do", 2, 0.5, 0.0),
    ]


def test_cycle_time_coefficients_match_ols_with_squad_fixed_effects(spark, data_dir):
    tickets = load_tickets_with_priority(data_dir).query(
        "cycle_time_hours > 0 and story_points > 0"
    )
    terms = {
        "priority": tickets.on_priority,
        "rework": tickets.is_rework,
        "bug": tickets.issue_type == "Bug",
        "log_points": np.log(tickets.story_points),
    }
    design = np.column_stack(
        [*terms.values(), pd.get_dummies(tickets.squad.fillna("?"))]
    )
    coefficients = np.linalg.lstsq(
        design.astype(float), np.log(tickets.cycle_time_hours), rcond=None
    )[0]
    expected = sorted(
        (term, pytest.approx(value), len(tickets))
        for term, value in zip(terms, coefficients)
    )
    assert rows_of(queries.cycle_time_drivers(spark, data_dir)) == expected


def test_coefficients_are_null_when_priority_is_collinear_with_squad(spark, tmp_path):
    rework_steps = [("In Review", 1), ("Staging", 2)]
    issues, changelog = [], []
    for n in range(24):
        squad = "AB"[n % 2]
        issue_type = "Bug" if n % 5 < 2 else "Task"
        issues.append(
            ticket(
                f"{squad}-{n}",
                squad=squad,
                story_points=1 + n % 7,
                issue_type=issue_type,
            )
        )
        steps = [("Staging", 0), *rework_steps[: n % 3], ("Done", 5 + n * n)]
        changelog += make_status_history(
            f"{squad}-{n}", *steps, first_id=len(changelog)
        )
    projects = [("P1", "A", "A", None, "Yes")]
    input_dir = land_all_tables(
        tmp_path, changelog=changelog, issues=issues, projects=projects
    )
    assert {
        row[1:] for row in queries.cycle_time_drivers(spark, input_dir).collect()
    } == {(None, 24)}


@pytest.mark.parametrize("partitions", ["1", "8", "64"])
def test_floating_point_error_does_not_mask_collinearity(spark, sample_dir, partitions):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": partitions,
    }
    tables = Tables(new_session_with_settings(spark, settings), sample_dir)
    tickets = ticket_facts(
        tables.issues.withColumn("squad", project_key()), tables.changelog
    )
    effects = regressions.cycle_time_drivers(
        tickets.repartition("issue_key"), tables.projects
    )
    assert [row.coefficient for row in effects.collect()] == [None] * 4


def test_completion_odds_fallback_matches_matrix_solution(
    spark, awkward_dir, monkeypatch
):
    matrix_result = queries.completion_odds(spark, awkward_dir).toArrow()
    monkeypatch.setattr(completion, "MAX_MATRIX_STATUSES", 0)
    assert_same_rows(queries.completion_odds(spark, awkward_dir), matrix_result)


def test_poisson_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regressions, "MAX_NEWTON_STEPS", 2)
    df = create_local_df(spark, [(0, 1), (0, 3), (1, 0), (1, 10)], "x int, y bigint")
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_poisson_mean(df, "y", [col("x")])


def compute_exact_weeks(throughput, open_tickets, confidence):
    weekly_pmf = np.bincount(throughput) / len(throughput)
    unfinished_probs = np.ones(1)
    weeks = 0
    while 1 - unfinished_probs.sum() < confidence:
        unfinished_probs = np.convolve(unfinished_probs, weekly_pmf)[:open_tickets]
        weeks = weeks + 1
    return weeks


def test_backlog_forecast_approximates_exact_quantiles(spark, tmp_path):
    # Per squad: (open ticket count, tickets closed per week before the changelog's final week).
    squads = {
        "steady": (10, [3, 3]),
        "rare": (40, [1, *[0] * 30]),
        None: (200, [9, 0, 1, 4, 0]),
    }
    squads |= {"clear": (0, [2]), "new": (3, [])}
    issues = [ticket("new-last", squad="new")]
    changelog = make_status_history("new-last", ("Done", 0))
    for squad, (n_open, throughput) in squads.items():
        issues += [ticket(f"{squad}-open{n}", squad=squad) for n in range(n_open)]
        for week in np.repeat(range(-len(throughput), 0), throughput).tolist():
            issues.append(ticket(f"{squad}-{len(changelog)}", squad=squad))
            changelog += make_status_history(
                issues[-1][0],
                ("Cancelled", 168 * week),
                ("Done", 0),
                first_id=len(changelog),
            )
    forecast = queries.backlog_forecast(
        spark, land_all_tables(tmp_path, issues=issues, changelog=changelog)
    )
    actual = {squad: tuple(values) for squad, *values in forecast.collect()}
    assert actual["clear"] == (0, 1, 0, 0, 0)
    assert actual["new"] == (3, 0, None, None, None)
    assert actual["steady"] == (10, 2, 4, 4, 4)
    for squad in ("rare", None):
        n_open, throughput = squads[squad]
        assert actual[squad][:2] == (n_open, len(throughput))
        for weeks, confidence in zip(actual[squad][2:], (0.5, 0.85, 0.95)):
            low, high = (
                compute_exact_weeks(throughput, n_open, confidence + delta)
                for delta in (-0.01, 0.01)
            )
            assert low <= weeks <= high


def test_incident_rate_model_satisfies_maximum_likelihood_conditions(spark, data_dir):
    keys = ["project_key", "sprint"]
    fit = (
        queries.incident_rate_model(spark, data_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    tickets = (
        load_tickets_with_priority(data_dir)
        .merge(table("sprints", data_dir))
        .groupby(keys)
    )
    incidents = table("incidents", data_dir).groupby(keys).incident_id.nunique()
    assert fit.completed.to_dict() == tickets.cycle_time_hours.count().to_dict()
    assert fit.rework_share.to_dict() == pytest.approx(
        tickets.is_rework.mean().to_dict()
    )
    assert list(fit.incidents) == list(incidents.reindex(fit.index, fill_value=0))

    design = np.column_stack(
        [np.ones(len(fit)), np.log1p(fit.completed), fit.rework_share]
    )
    assert design.T @ fit.expected_incidents == pytest.approx(
        design.T @ fit.incidents, rel=1e-10
    )
    assert (
        np.linalg.lstsq(design, np.log(fit.expected_incidents), rcond=None)[1] < 1e-18
    )


@pytest.mark.parametrize(
    ("points", "means"),
    [
        ([(0, 1), (0, 3), (1, 0), (1, 10)], [2, 2, 5, 5]),
        ([(0, 0), (1, 3), (2, 0)], [1, 1, 1]),
        ([(0, 1)] * 3000 + [(1, 10**7)], [1] * 3000 + [10**7]),
        ([(0, 0), (1, 0)], None),
        ([(1, 2), (1, 3)], None),
        ([(0, 0), (1, 0), (2, 4), (2, 5)], None),
        ([(0, 2), (0, 1), (1, 0)], None),
    ],
    ids=[
        "two groups",
        "peak inside",
        "extreme",
        "all zero",
        "constant",
        "separated",
        "zero group",
    ],
)
def test_poisson_fit_is_null_unless_unique_and_finite(spark, points, means):
    df = create_local_df(spark, points, "x int, y bigint")
    fitted = [
        row[0] for row in df.select(fit_poisson_mean(df, "y", [col("x")])).collect()
    ]
    assert fitted == (pytest.approx(means) if means else [None] * len(points))


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert rows_of(queries.priority_gap_interval(spark, empty_dir)) == [
        (0, 0, None, None, None)
    ]
    effects = queries.cycle_time_drivers(spark, empty_dir)
    assert rows_of(effects.drop("term")) == [(None, 0)] * 4
    for query in (
        queries.approx_dwell_percentiles,
        queries.approx_active_tickets,
        queries.noisy_tickets,
        queries.backlog_forecast,
        queries.completion_odds,
        queries.incident_rate_model,
    ):
        assert query(spark, empty_dir).collect() == []
