"""Ad hoc queries on the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from flowgauge.functions.text import parse_time
from flowgauge.model.changes import (
    completions,
    get_field_changes,
    first_entry,
    get_status_changes,
)
from flowgauge.model.visits import build_ticket_histories
from flowgauge.operators.frames import union_all
from flowgauge.sources.records import (
    CHANGELOG,
    SOURCES,
    field_text,
    has_fields,
    with_fields,
)
from flowgauge.sources.tables import Tables
from flowgauge.workflow import STANDARD, Workflow


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five source tables."""
    tables = Tables(spark, data_dir)
    return union_all(
        tables.read(source.name).agg(
            lit(source.name).alias("table_name"), count("*").alias("n_rows")
        )
        for source in SOURCES
    )


def changes_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changelog rows by raw field name."""
    return (
        Tables(spark, data_dir)
        .changelog.groupBy("field")
        .agg(count("*").alias("changes"))
    )


def handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every assignee change with the previous and new assignee."""
    return get_field_changes(Tables(spark, data_dir).changelog, "assignee").select(
        "change_id",
        "issue_key",
        col("from_status").alias("from_assignee"),
        col("to_status").alias("to_assignee"),
        "changed_at",
    )


def bounce_marks(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Flag each status change with 1 if it is a rework transition, otherwise 0."""
    changes = get_status_changes(Tables(spark, data_dir).changelog, workflow)
    is_rework = workflow.is_rework().cast("int").alias("is_bounce")
    return changes.select("change_id", "issue_key", is_rework)


def next_changes(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return each distinct status change with the time and status of the ticket's next change."""
    histories = build_ticket_histories(
        get_status_changes(Tables(spark, data_dir).changelog, workflow)
    )
    return histories.with_next("to_status").rows.drop("next_change_id")


def first_reviews(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return when each ticket with status history first entered review, or null if it never did."""
    by_ticket = get_status_changes(Tables(spark, data_dir).changelog, workflow).groupBy(
        "issue_key"
    )
    return by_ticket.agg(first_entry(workflow.review).alias("first_review_at"))


def ever_dropped(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Flag each ticket with status history: 1 if ever dismissed or cancelled, otherwise 0."""
    by_ticket = get_status_changes(Tables(spark, data_dir).changelog, workflow).groupBy(
        "issue_key"
    )
    is_dropped = when(col("to_status").isin(*workflow.dropped), 1).otherwise(0)
    return by_ticket.agg(F.max(is_dropped).alias("was_dropped"))


def finished_ticket_count(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the exact count of distinct tickets that ever reached the done status."""
    done_changes = completions(Tables(spark, data_dir).changelog, workflow)
    return done_changes.agg(count_distinct("issue_key").alias("finished_tickets"))


def exported_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported change's raw timestamp and its parsed value (null if invalid)."""
    field_names = list(CHANGELOG.fields)
    raw_time = field_text(field_names.index("changed_at"))
    return (
        with_fields(CHANGELOG.own(Tables(spark, data_dir).export_lines))
        .where(has_fields(len(field_names)))
        .select(
            "line_id",
            raw_time.alias("written"),
            parse_time(raw_time).alias("changed_at"),
        )
    )
