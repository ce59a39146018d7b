"""Run the streaming jobs over a directory of landed tables until all available data is processed.

Each run starts with empty state in a scratch directory. To persist a job's store and resume from
it, run the job with your own output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.sources.exports import unpacked
from flowgauge.sources.records import CHANGELOG
from flowgauge.sources.scratch import new_scratch_path
from flowgauge.sources.tables import Tables
from flowgauge.streaming import defects, drop_folder, status_log, tickets, visits
from flowgauge.workflow import STANDARD, Workflow


def stream_csv_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived changelog files from a drop folder and return a per-file summary."""
    with unpacked(Tables(spark, data_dir).export_lines, [CHANGELOG]) as input_dir:
        return drop_folder.csv_drop(spark, input_dir).catch_up(new_scratch_path(spark))


def stream_changelog_ingest(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Ingest the change feed into a deduplicated status log."""
    job = status_log.changelog_ingest(
        Tables(spark, data_dir).stream("changelog"), workflow
    )
    return job.catch_up(new_scratch_path(spark))


def stream_rework_windows(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Count each project's rework transitions out of review over sliding two-week windows."""
    job = status_log.rework_windows(
        Tables(spark, data_dir).stream("changelog"), workflow
    )
    return job.catch_up(new_scratch_path(spark))


def stream_cycle_time(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Incrementally update each ticket's cycle time, rework flag and current status."""
    job = tickets.cycle_time(Tables(spark, data_dir).stream("changelog"), workflow)
    return job.catch_up(new_scratch_path(spark))


def stream_squad_summary(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Incrementally update the squad summary from the change feed."""
    tables = Tables(spark, data_dir)
    stream_df = tables.stream("changelog")
    job = tickets.squad_summary(stream_df, tables.issues, tables.projects, workflow)
    return job.catch_up(new_scratch_path(spark))


def stream_board_counts(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Maintain ticket counts and story points per squad and status from the update feed."""
    tables = Tables(spark, data_dir)
    job = tickets.board_counts(tables.stream("issue_updates"), tables.issues, workflow)
    return job.catch_up(new_scratch_path(spark))


def stream_time_in_status(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Write status visits as they close, updating any that are split by late-arriving changes."""
    job = visits.time_in_status(Tables(spark, data_dir).stream("changelog"), workflow)
    return job.catch_up(new_scratch_path(spark))


def stream_review_alerts(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Alert on reviews that exceed 48 hours, and withdraw alerts invalidated by late changes."""
    job = visits.review_alerts(Tables(spark, data_dir).stream("changelog"), workflow)
    return job.catch_up(new_scratch_path(spark))


def stream_escaped_defects(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Join each incident to its ``caused_by`` ticket's completions in the preceding week."""
    tables = Tables(spark, data_dir)
    job = defects.escaped_defects(
        tables.stream("incidents"), tables.stream("changelog"), workflow
    )
    return job.catch_up(new_scratch_path(spark))
