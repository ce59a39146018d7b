"""Entry points that run the link analyses on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.links import tickets
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def epic_rollup(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Roll up ticket counts, completions and story points to the root of each parent hierarchy."""
    tables = Tables(spark, data_dir)
    return tickets.epic_rollup(tables.issues, tables.changelog, workflow)


def blocker_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each blocked ticket's longest dependency chain and flag circular dependencies."""
    return tickets.blocker_chains(Tables(spark, data_dir).changelog)


def duplicate_clusters(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Cluster directly or transitively linked duplicates and count completions per cluster."""
    return tickets.duplicate_clusters(Tables(spark, data_dir).changelog, workflow)
