"""Tests for the ML models on held-out tickets and labels."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from flowgauge import Tables
from flowgauge.learning import forecasts, queries
from flowgauge.learning.synonyms import label_synonym_suggestions
from flowgauge.model.queries import ticket_facts
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_table_df,
    land_all_tables,
    make_changelog,
    rows_of,
    new_session_with_settings,
    ticket,
)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.65)])
def test_rework_risk_meets_minimum_auc_on_holdout(spark, samples, scale, least_area):
    scored = queries.rework_risk(spark, str(samples / scale)).toPandas()
    tickets = run_sql_definition("ticket_facts", str(samples / scale)).to_pandas()
    holdout = tickets[tickets.created >= forecasts.TRAIN_BEFORE]
    label_columns = ["issue_key", "is_rework"]
    assert sorted(scored[label_columns].values.tolist()) == sorted(
        holdout[label_columns].values.tolist()
    )
    ranks = scored.risk.rank()[scored.is_rework == 1]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert auc >= least_area


def test_forecast_beats_median_baseline_on_holdout(spark, sample_dir):
    tickets = (
        run_sql_definition("ticket_facts", sample_dir)
        .to_pandas()
        .query("cycle_time_hours > 0")
    )
    training = tickets[
        tickets[["created", "done_at"]].max(axis=1) < forecasts.TRAIN_BEFORE
    ]
    scored = (
        queries.cycle_time_forecast(spark, sample_dir)
        .toPandas()
        .query("cycle_time_hours > 0")
    )
    mae = (scored.cycle_time_hours - scored.predicted_hours).abs().mean()
    assert (
        mae
        <= 0.96
        * (scored.cycle_time_hours - training.cycle_time_hours.median()).abs().mean()
    )


@pytest.mark.parametrize("name", forecasts.MODELS)
def test_model_scores_edge_cases_without_holdout_leakage(
    spark, awkward_dir, tmp_path, name
):
    train, score = forecasts.MODELS[name]
    tickets = ticket_facts(spark, awkward_dir)
    cutoff = datetime(2024, 4, 5)
    is_before_cutoff = col("created") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    fake_outcomes = {
        "is_rework": 1,
        "cycle_time_hours": 9999.0,
        "current_status": "Lost",
    }
    tampered = tickets.withColumns(
        {
            c: when(is_before_cutoff, col(c)).otherwise(value)
            for c, value in fake_outcomes.items()
        }
    )
    predictions = []
    for folder, df in {"true": tickets, "tampered": tampered.repartition(3)}.items():
        train(df, str(tmp_path / folder), cutoff)
        scored = score(
            forecasts.filter_created_since(df, cutoff), str(tmp_path / folder)
        )
        predictions.append(rows_of(scored.select("issue_key", scored.columns[-1])))
    assert predictions[0] == predictions[1]
    values = np.array([value for _, value in predictions[0]])
    assert len(set(values)) > 1
    assert ((0 < values) & (values < (1 if name == "rework_risk" else np.inf))).all()


@pytest.mark.parametrize("name", forecasts.MODELS)
def test_model_learns_high_cardinality_categories_regardless_of_partitioning(
    spark, tmp_path, name
):
    train, score = forecasts.MODELS[name]
    issues = [ticket(f"A-{n}", squad=str(n % 5000)) for n in range(20_000)]
    is_odd = col("squad").cast("int") % 2
    hours = 1.0 + 9 * is_odd
    outcomes = {
        "is_rework": is_odd,
        "cycle_time_hours": hours,
        "done_at": col("created"),
    }
    predictions = []
    for partitions in ("3", "8"):
        session = new_session_with_settings(
            spark, {"spark.sql.shuffle.partitions": partitions}
        )
        train(
            make_table_df(session, "issues", issues).withColumns(outcomes),
            str(tmp_path / partitions),
        )
        scoring_df = make_table_df(
            session, "issues", [*issues[:5000], ticket("A-0", squad="unseen")]
        )
        scored = score(scoring_df, str(tmp_path / partitions))
        predictions.append(dict(scored.select("squad", scored.columns[-1]).collect()))
    assert predictions[0] == predictions[1]
    baseline = predictions[0].pop("unseen")
    signs = {
        (int(squad) % 2, np.sign(value - baseline))
        for squad, value in predictions[0].items()
    }
    assert signs == {(0, -1), (1, 1)}


@pytest.mark.parametrize("older", [0, 1])
def test_models_predict_with_zero_or_one_training_row(spark, tmp_path, older):
    issues = [ticket("A-1")] * older + [ticket("B-1", created=forecasts.TRAIN_BEFORE)]
    data_dir = land_all_tables(
        tmp_path,
        issues=issues,
        changelog=make_changelog(A_1=[("Staging", 0), ("Done", 5)]),
    )
    risk = queries.rework_risk(spark, data_dir).first().risk
    assert risk == pytest.approx(0 if older else 0.5, abs=1e-5)
    assert queries.cycle_time_forecast(spark, data_dir).first().predicted_hours > 0
    assert queries.delivery_patterns(spark, data_dir).first().pattern == 1


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_delivery_pattern_clusters_are_compact_and_deterministic(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = queries.delivery_patterns(spark, data_dir)
    other_session = new_session_with_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    assert_same_rows(result, queries.delivery_patterns(other_session, data_dir))

    clustered = result.toPandas().set_index("issue_key").sort_index()
    visits = run_sql_definition("distinct_visits", data_dir).to_pandas()
    visit_features = visits[["issue_key"]].assign(
        work=visits.hours.where(visits.status == "Staging"),
        review=visits.hours.where(visits.status == "In Review"),
        bounces=(visits.from_status == "In Review") & (visits.status == "Staging"),
    )
    completed_keys = sorted(set(visits.issue_key[visits.status == "Done"]))
    points = clustered.drop(columns="pattern").to_numpy()
    assert list(clustered.index) == completed_keys
    totals = visit_features.groupby("issue_key").sum().loc[completed_keys]
    assert points == pytest.approx(np.log1p(totals.to_numpy()))

    centroids = clustered.groupby("pattern").mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(clustered)), clustered.pattern - 1]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


def test_suggestions_recover_held_out_synonyms(spark, sample_dir):
    held_out = {
        "Code Review": "In Review",
        "Peer Review": "In Review",
        "Accepted": "Done",
        "Livré": "Done",
        "In Progress": "Staging",
        "Backlog": "To Do",
        "Cancelled": "Dismissed",
    }
    tables = Tables(spark, sample_dir)
    labels = tables.status_labels.where(~col("raw_label").isin(*held_out))
    suggestions = label_synonym_suggestions(tables.changelog, labels)
    suggested_labels = dict(suggestions.select("raw_label", "canon_label").collect())
    assert {label: suggested_labels[label] for label in held_out} == held_out
    assert suggested_labels["In Test"] is None
    assert suggested_labels["dismissed"] == "Dismissed"


def test_suggestions_have_one_row_per_unmapped_label(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    used_labels = (
        tables.changelog.where("field = 'status'").select("to_status").dropna()
    )
    suggestions = queries.label_synonym_suggestions(spark, awkward_dir).select(
        "raw_label"
    )
    assert rows_of(suggestions) == rows_of(
        used_labels.subtract(tables.status_labels.select("raw_label"))
    )


def test_empty_tables_produce_no_patterns_or_suggestions(spark, empty_dir):
    assert queries.delivery_patterns(spark, empty_dir).collect() == []
    assert queries.label_synonym_suggestions(spark, empty_dir).collect() == []
