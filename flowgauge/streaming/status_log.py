"""Ingest the change feed into a deduplicated status log and compute windowed rework alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from flowgauge.functions.calendar import month_of
from flowgauge.functions.text import project_key
from flowgauge.model.changes import STATUS_COLUMNS, canonical_changelog
from flowgauge.operators.frames import sum_columns, union_all
from flowgauge.sources.store import Batch, Table
from flowgauge.streaming.logs import append_deduplicated
from flowgauge.streaming.runner import StreamJob
from flowgauge.workflow import STANDARD, Workflow

STATUS_LOG = Table(
    "status_log",
    {
        "change_id": "bigint",
        "issue_key": "string",
        "to_status_canon": "string",
        "from_status_canon": "string",
        "changed_at": "timestamp_ntz",
        "changed_month": "string",
    },
    partition="changed_month",
)

WINDOW_COLUMNS = {
    "project_key": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
}
COUNT_COLUMNS = dict.fromkeys(["done_entries", "review_exits", "bounces"], "bigint")
REWORK_WINDOWS = Table(
    "rework_windows",
    {**WINDOW_COLUMNS, **COUNT_COLUMNS, "is_alert": "boolean"},
    key=[*WINDOW_COLUMNS],
)

# Spark aligns windows to the Unix epoch, 1970-01-01, which was a Thursday.
MONDAY_OFFSET = "4 days"


def _append_status_changes(batch: Batch, changes: DataFrame) -> DataFrame:
    df = changes.withColumn("changed_month", month_of("changed_at"))
    return append_deduplicated(batch, STATUS_LOG, df, "change_id")


def changelog_ingest(changelog: DataFrame, workflow: Workflow = STANDARD) -> StreamJob:
    """Append each status change to the log exactly once, even if it is late or redelivered."""
    stream_df = canonical_changelog(changelog, workflow)
    return StreamJob(
        stream_df, _append_status_changes, lambda snapshot: snapshot.read(STATUS_LOG)
    )


def rework_windows(
    changelog: DataFrame, workflow: Workflow = STANDARD, alert_threshold: float = 0.5
) -> StreamJob:
    """Count completions and rework per project in sliding two-week windows starting on Mondays.

    A window is flagged if the fraction of review exits that are rework exceeds ``alert_threshold``.
    """
    is_review_exit = col("from_status") == workflow.review
    window = F.window("changed_at", "14 days", "7 days", MONDAY_OFFSET)

    def process_batch(batch: Batch, changes: DataFrame) -> None:
        new_counts = (
            _append_status_changes(batch, changes)
            .withColumnsRenamed(
                {f"{col_name}_canon": col_name for col_name in STATUS_COLUMNS}
            )
            .groupBy(project_key().alias("project_key"), window)
            .agg(
                count_if(col("to_status") == workflow.done).alias("done_entries"),
                count_if(is_review_exit).alias("review_exits"),
                count_if(is_review_exit & workflow.is_rework()).alias("bounces"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        existing_counts = batch.lookup(
            REWORK_WINDOWS, new_counts.select(*WINDOW_COLUMNS)
        )
        totals = (
            union_all([existing_counts, new_counts])
            .groupBy(*WINDOW_COLUMNS)
            .agg(*sum_columns(*COUNT_COLUMNS))
        )
        is_alert = col("bounces") > col("review_exits") * alert_threshold
        batch.add(REWORK_WINDOWS, totals.withColumn("is_alert", is_alert))

    stream_df = canonical_changelog(changelog, workflow)
    return StreamJob(
        stream_df, process_batch, lambda snapshot: snapshot.read(REWORK_WINDOWS)
    )
