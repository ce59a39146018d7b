"""Suggest a canonical stage for each unmapped status label based on its adjacent statuses.

Regardless of spelling, a review label follows a work stage and precedes either done or more work.
Each label and each known stage is represented by two distributions, one over preceding stages and
one over following stages, with the start and end of a history included as values. Similarity is
the product of the two Bhattacharyya coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lead,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from flowgauge.functions.text import normalize_label
from flowgauge.model.changes import (
    LOG_ORDER,
    get_field_changes,
    build_label_suggestions,
)
from flowgauge.model.visits import build_ticket_histories
from flowgauge.operators.frames import sum_columns, union_all
from flowgauge.sources.scratch import materialize
from flowgauge.workflow import STANDARD, Workflow

CONTEXT_COLUMNS = ["before", "after"]


def label_synonym_suggestions(
    changelog: DataFrame,
    status_labels: DataFrame,
    workflow: Workflow = STANDARD,
    min_similarity: float = 0.6,
    min_lead: float = 0.2,
    min_sightings: int = 3,
) -> DataFrame:
    """Return one row per unmapped label, with the stage that occurs in the most similar context.

    ``similarity`` ranges from 0 to 1, and ``lead`` is its margin over the second-best stage.
    ``sightings`` counts each ticket once per label and pair of neighbours, so repeated automated
    transitions do not give a ticket extra weight.

    ``canon_label`` is the suggested addition to the synonym table. ``evidence`` is ``spelling`` if
    the label matches a mapped label ignoring case and spaces, or ``position`` if it was matched by
    context. Both are null if the evidence is insufficient or the label appears to be a new stage.
    """
    contexts = materialize(
        _count_label_contexts(changelog, workflow).join(
            status_labels, "raw_label", "left"
        )
    )
    meets_thresholds = (
        (col("similarity") >= min_similarity)
        & (col("lead") >= min_lead)
        & (col("sightings") >= min_sightings)
    )
    suggested_label = coalesce(
        "suggested_label", when(meets_thresholds, col("nearest_stage"))
    )
    evidence = when(isnotnull("suggested_label"), "spelling").when(
        meets_thresholds, "position"
    )
    unmapped_labels = (
        contexts.where(isnull("canon_label"))
        .groupBy("raw_label")
        .agg(*sum_columns("sightings"))
        .join(
            build_label_suggestions(status_labels),
            normalize_label("raw_label") == col("spelling"),
            "left",
        )
    )

    def suggest_mappings(label_mapping: DataFrame) -> DataFrame:
        nearest_stages = _find_nearest_stage(_neighbours(contexts, label_mapping))
        return unmapped_labels.join(nearest_stages, "raw_label", "left").select(
            "raw_label",
            suggested_label.alias("canon_label"),
            evidence.alias("evidence"),
            "nearest_stage",
            "similarity",
            "lead",
            "sightings",
        )

    # A second pass uses the inferred mappings to resolve labels whose neighbours were also unmapped.
    inferred_mapping = (
        suggest_mappings(status_labels).select(*status_labels.columns).dropna()
    )
    return suggest_mappings(materialize(status_labels.union(inferred_mapping)))


def _count_label_contexts(changelog: DataFrame, workflow: Workflow) -> DataFrame:
    """Count distinct tickets as ``sightings`` per ``raw_label``, ``before`` and ``after``."""
    changes = get_field_changes(changelog, workflow.status_field)
    renames = {
        "from_status": "before",
        "to_status": "raw_label",
        "next_to_status": "after",
    }
    transitions = (
        build_ticket_histories(changes, "from_status").with_next("to_status").rows
    )
    # A ticket has no transition into its initial status, so read it from the first change.
    transition = struct(
        col("from_status").alias("raw_label"), col("to_status").alias("after")
    )
    initial = changes.groupBy("issue_key").agg(
        min_by(transition, struct(*LOG_ORDER)).alias("move")
    )
    return (
        union_all(
            [
                transitions.withColumnsRenamed(renames),
                initial.select("issue_key", "move.*"),
            ]
        )
        .dropna(subset="raw_label")
        .groupBy("raw_label", *CONTEXT_COLUMNS)
        .agg(count_distinct("issue_key").alias("sightings"))
    )


def _neighbours(contexts: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Unpivot contexts to one row per ``side`` and look up each neighbour's ``stage``.

    ``stage`` is null at the start or end of a history. Unmapped neighbours are dropped because they
    carry no stage information and would only reflect naming differences between squads.
    """
    return (
        contexts.unpivot(
            ["raw_label", "canon_label", "sightings"],
            CONTEXT_COLUMNS,
            "side",
            "neighbour",
        )
        .join(label_mapping.toDF("neighbour", "stage"), "neighbour", "left")
        .where(isnull("neighbour") | isnotnull("stage"))
    )


def _find_nearest_stage(neighbours: DataFrame) -> DataFrame:
    """Return ``nearest_stage``, ``similarity`` and ``lead`` for each unmapped label.

    Only stages whose distributions overlap the label's on both sides are considered.
    """

    def compute_distribution(df: DataFrame, key_col: str, share_col: str) -> DataFrame:
        neighbour = struct("stage").alias("neighbour")
        counts = df.groupBy(key_col, "side", neighbour).agg(*sum_columns("sightings"))
        total = F.sum("sightings").over(Window.partitionBy(key_col, "side"))
        return counts.withColumn(share_col, col("sightings") / total)

    labels = compute_distribution(
        neighbours.where(isnull("canon_label")), "raw_label", "label_share"
    )
    stages = compute_distribution(
        neighbours.where(isnotnull("canon_label")), "canon_label", "stage_share"
    )
    rank_window = Window.partitionBy("raw_label").orderBy(
        desc("similarity"), "nearest_stage"
    )
    next_similarity = lead("similarity", 1, 0.0).over(rank_window)
    return (
        labels.join(stages, ["side", "neighbour"])
        .groupBy("raw_label", col("canon_label").alias("nearest_stage"))
        .pivot("side", CONTEXT_COLUMNS)
        .agg(F.sum(sqrt(col("label_share") * col("stage_share"))))
        .dropna()
        .withColumn("similarity", F.round(col("before") * col("after"), 6))
        .withColumn("lead", F.round(col("similarity") - next_similarity, 6))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
    )
