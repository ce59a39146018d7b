"""Query entry points that train and apply the models on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.learning import forecasts, patterns, synonyms
from flowgauge.model.queries import ticket_facts
from flowgauge.sources.scratch import new_scratch_path
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def rework_risk(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Train on older tickets and predict the probability of rework for newer ones."""
    tickets = ticket_facts(spark, data_dir, workflow)
    model_folder = new_scratch_path(spark)
    forecasts.train_rework_risk(tickets, model_folder)
    scored = forecasts.score_rework_risk(
        forecasts.filter_created_since(tickets), model_folder
    )
    return scored.select("issue_key", "is_rework", "risk")


def cycle_time_forecast(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Train on previously finished tickets and predict cycle time for newer ones."""
    tickets = ticket_facts(spark, data_dir, workflow)
    model_folder = new_scratch_path(spark)
    forecasts.train_cycle_time(tickets, model_folder)
    scored = forecasts.score_cycle_time(
        forecasts.filter_created_since(tickets), model_folder
    )
    return scored.select("issue_key", "cycle_time_hours", "predicted_hours")


def delivery_patterns(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Group finished tickets into four clusters by work time, review time and rework count."""
    return patterns.delivery_patterns(Tables(spark, data_dir).changelog, workflow)


def label_synonym_suggestions(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Suggest synonym table entries for unmapped labels from their context in ticket histories."""
    tables = Tables(spark, data_dir)
    return synonyms.label_synonym_suggestions(
        tables.changelog, tables.status_labels, workflow
    )
