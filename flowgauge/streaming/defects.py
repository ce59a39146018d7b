"""Detect escaped defects by joining production incidents to recent ticket completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, sequence, trunc

from flowgauge.functions.calendar import day_of, month_of
from flowgauge.functions.durations import MICROS_PER_HOUR, exact_hours, add_micros
from flowgauge.model.changes import completions
from flowgauge.operators.frames import union_all
from flowgauge.operators.joins import join_within_interval
from flowgauge.sources.store import Batch, Table
from flowgauge.streaming.logs import append_deduplicated, read_months
from flowgauge.streaming.runner import StreamJob
from flowgauge.workflow import STANDARD, Workflow

COMPLETIONS = Table(
    "completions",
    {
        "change_id": "bigint",
        "issue_key": "string",
        "done_at": "timestamp_ntz",
        "month": "string",
    },
    partition="month",
)
INCIDENT_CAUSES = Table(
    "blames",
    {
        "incident_id": "string",
        "issue_key": "string",
        "severity": "string",
        "opened_at": "timestamp_ntz",
        "month": "string",
    },
    partition="month",
)
ESCAPED_DEFECTS = Table(
    "escaped_defects",
    {
        "incident_id": "string",
        "change_id": "bigint",
        "issue_key": "string",
        "severity": "string",
        "done_at": "timestamp_ntz",
        "opened_at": "timestamp_ntz",
        "hours_to_incident": "double",
    },
)


def escaped_defects(
    incidents: DataFrame,
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    span_hours: float = 168,
) -> StreamJob:
    """Join each incident to its ``caused_by`` ticket's completions in the prior ``span_hours``.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, both are stored in monthly partitions and a match is appended once both rows arrive.
    """
    span_micros = round(span_hours * MICROS_PER_HOUR)
    completions_df = completions(changelog, workflow).withColumns(
        {"done_at": col("changed_at"), "month": month_of("changed_at")}
    )
    incident_causes_df = (
        incidents.where(col("caused_by").isNotNull())
        .withColumnsRenamed({"caused_by": "issue_key", "priority": "severity"})
        .withColumn("month", month_of("opened_at"))
    )

    def match_incidents(done_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
        matched_df = join_within_interval(
            done_df, "done_at", incidents_df, "opened_at", "issue_key", span_micros
        )
        hours = exact_hours("done_at", "opened_at")
        return matched_df.withColumn("hours_to_incident", hours).select(
            *ESCAPED_DEFECTS.columns
        )

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        def append_new_rows(table: Table, id_col: str) -> DataFrame:
            source_df = batch_df.where(col(id_col).isNotNull()).select(*table.columns)
            return append_deduplicated(batch, table, source_df, id_col)

        # Order matters: if both rows arrive in one batch, only the incident side finds the match.
        new_completions = append_new_rows(COMPLETIONS, "change_id")
        existing_incidents = read_months(
            batch,
            INCIDENT_CAUSES,
            _get_months_in_range(new_completions, "done_at", 0, span_micros),
        )
        new_incidents = append_new_rows(INCIDENT_CAUSES, "incident_id")
        all_completions = read_months(
            batch,
            COMPLETIONS,
            _get_months_in_range(new_incidents, "opened_at", -span_micros, 0),
        )
        completion_matches = match_incidents(
            batch.probe(INCIDENT_CAUSES, new_completions), existing_incidents
        )
        incident_matches = match_incidents(
            all_completions, batch.probe(COMPLETIONS, new_incidents)
        )
        batch.add(ESCAPED_DEFECTS, union_all([completion_matches, incident_matches]))

    stream_df = union_all(
        [
            completions_df.select(*COMPLETIONS.columns),
            incident_causes_df.select(*INCIDENT_CAUSES.columns),
        ]
    )
    return StreamJob(
        stream_df, process_batch, lambda snapshot: snapshot.read(ESCAPED_DEFECTS)
    )


def _get_months_in_range(
    df: DataFrame, time_col: str, start_offset: int, end_offset: int
) -> DataFrame:
    """Return the months spanned by the given microsecond offsets from each row's timestamp."""

    def get_month_start(offset: int) -> Column:
        return trunc(day_of(add_micros(time_col, offset)), "month")

    month_starts = sequence(
        get_month_start(start_offset),
        get_month_start(end_offset),
        expr("INTERVAL 1 MONTH"),
    )
    return df.select(explode(month_starts).alias("start")).select(month_of("start"))
