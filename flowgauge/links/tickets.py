"""Traverse parent, blocker and duplicate links to any depth. Linked keys need not have a record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct

from flowgauge.model.changes import LOG_ORDER, get_field_changes, get_first_completions
from flowgauge.model.delivery import is_completed, ticket_facts
from flowgauge.operators.graphs import (
    connected_components,
    find_roots,
    find_longest_paths,
)
from flowgauge.operators.joins import prepare_for_skew_join
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow


def _links(changelog: DataFrame, field: str) -> DataFrame:
    """Return an edge for every link ever recorded in ``field``. Links are never removed."""
    edges = get_field_changes(changelog, field).select("issue_key", "to_status")
    return edges.dropna().toDF("node", "target")


def epic_rollup(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Aggregate tickets, completions and points per root key, using each ticket's latest parent.

    Tickets whose parent chain reaches a cycle are grouped under a null ``root_key``.
    """
    parents = (
        get_field_changes(changelog, "parent")
        .groupBy(col("issue_key").alias("node"))
        .agg(max_by("to_status", struct(*LOG_ORDER)).alias("target"))
        .dropna()
    )
    return (
        ticket_facts(issues, changelog, workflow)
        .join(find_roots(parents), col("issue_key") == col("node"))
        .groupBy(col("root").alias("root_key"))
        .agg(
            count("*").alias("tickets"),
            count_if(is_completed()).alias("completed"),
            F.sum("story_points").alias("points"),
            F.max("depth").cast("int").alias("max_depth"),
        )
    )


def blocker_chains(changelog: DataFrame) -> DataFrame:
    """Find each blocked ticket's longest blocker chain, or flag it if it depends on a cycle."""
    links = materialize(_links(changelog, "blocked_by").distinct())
    return (
        links.groupBy("node")
        .agg(count("*").alias("blockers"))
        .join(find_longest_paths(links), "node", "left")
        .select(
            col("node").alias("issue_key"),
            "blockers",
            col("length").isNull().alias("is_circular"),
            col("length").cast("int").alias("chain_length"),
            col("end").alias("root_blocker"),
        )
    )


def duplicate_clusters(
    changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Assign each linked key to a duplicate cluster, identified by the cluster's minimum key.

    If ``cluster_done`` exceeds one, throughput counts the same work more than once.
    """
    components = connected_components(_links(changelog, "duplicate_of"))
    members = components.withColumnRenamed("node", "issue_key")
    clusters = (
        members.join(get_first_completions(changelog, workflow), "issue_key", "left")
        .groupBy("component")
        .agg(
            F.min("issue_key").alias("cluster_key"),
            count("*").alias("cluster_size"),
            count("done_at").alias("cluster_done"),
        )
    )
    return members.join(prepare_for_skew_join(clusters), "component").drop("component")
