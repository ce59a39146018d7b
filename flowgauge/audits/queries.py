"""Audit queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.audits import coverage, history, profile, reconciliation
from flowgauge.model.layers import Layers
from flowgauge.model.queries import ticket_facts
from flowgauge.sources.records import SOURCES
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def reconciliation_gate(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Run the four checks that reconcile the model with its sources before publishing."""
    tables = Tables(spark, data_dir)
    layers = Layers.over(tables.issues, tables.changelog, tables.projects, workflow)
    return reconciliation.run_reconciliation_checks(layers)


def reconcile_rows(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Check that the model's row count equals the source ticket count."""
    tables = Tables(spark, data_dir)
    layers = Layers.over(tables.issues, tables.changelog, tables.projects, workflow)
    return reconciliation.run_reconciliation_checks(
        layers, [reconciliation.MODELED_ROWS]
    ).drop("is_blocking")


def reconcile_completed(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Check that the cycle time row count equals the number of tickets ever completed."""
    tables = Tables(spark, data_dir)
    layers = Layers.over(tables.issues, tables.changelog, tables.projects, workflow)
    return reconciliation.run_reconciliation_checks(
        layers, [reconciliation.COMPLETED_TICKETS]
    ).drop("is_blocking")


def unmatched_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket prefixes with no matching project, which would default to non-priority."""
    tables = Tables(spark, data_dir)
    return coverage.unmatched_projects(tables.issues, tables.projects)


def exclusion_audit(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Count tickets included in cycle time, included with a caveat, or excluded, by reason."""
    tables = Tables(spark, data_dir)
    return coverage.exclusion_audit(tables.issues, tables.changelog, workflow)


def rule_parity(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compare elapsed with clock hours, and default with strict project keys, for each squad."""
    return coverage.rule_parity(ticket_facts(spark, data_dir, workflow))


def trace_sample(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Deterministically sample full status histories per squad and outcome for manual review."""
    tables = Tables(spark, data_dir)
    return coverage.trace_sample(tables.issues, tables.changelog, workflow)


def changelog_integrity(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Find histories with duplicates, gaps, tied or out-of-order timestamps, or no issue record."""
    tables = Tables(spark, data_dir)
    return history.changelog_integrity(tables.issues, tables.changelog, workflow)


def record_log_mismatch(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Find tickets whose current record does not match their status history."""
    tables = Tables(spark, data_dir)
    return history.record_log_mismatch(tables.issues, tables.changelog, workflow)


def status_label_drift(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Summarize status label usage per squad, including labels missing from the synonym table."""
    tables = Tables(spark, data_dir)
    return history.status_label_drift(
        tables.issues, tables.changelog, tables.status_labels, workflow
    )


def late_row_restatement(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Report how late-arriving rows changed each sprint's completion count after it closed."""
    tables = Tables(spark, data_dir)
    return history.late_row_restatement(tables.changelog, tables.sprints, workflow)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and lengths for every column of the five source tables."""
    tables = Tables(spark, data_dir)
    return profile.profile_tables(
        {source.name: tables.read(source.name) for source in SOURCES}
    )
