"""Exactly-once streaming ingestion of changelog CSV files from a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowgauge.operators.frames import union_all
from flowgauge.plans.catalog import QUARANTINE
from flowgauge.session import run_concurrently
from flowgauge.sources.exports import number_lines, read_line_stream
from flowgauge.sources.records import CHANGELOG, get_valid_rows, get_rejected_rows
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.store import Batch, Snapshot, Table
from flowgauge.streaming.runner import StreamJob

CHANGES = Table(
    "changelog", {"file_name": "string", "line_no": "bigint", **CHANGELOG.columns}
)


def csv_drop(spark: SparkSession, drop_folder: str) -> StreamJob:
    """Append valid rows from each new file to a typed table and quarantine invalid rows.

    Each file is read only once, when first detected, so move it into the folder fully written.
    """
    return StreamJob(
        read_line_stream(spark, drop_folder, CHANGELOG), _load_batch, _summarize_files
    )


def _load_batch(batch: Batch, raw_lines: DataFrame) -> None:
    spark = batch.store.spark
    with ScratchFolder(spark) as scratch:
        parsed_df = CHANGELOG.parse(number_lines(raw_lines, scratch))
        outputs = [
            (CHANGES, get_valid_rows(parsed_df)),
            (QUARANTINE, get_rejected_rows(parsed_df)),
        ]
        run_concurrently(spark, lambda output: batch.add(*output), outputs)


def _summarize_files(stored: Snapshot) -> DataFrame:
    """Return each file's loaded and rejected row counts and the time range of its loaded rows."""
    return (
        union_all([stored.read(CHANGES), stored.read(QUARANTINE)])
        .groupBy("file_name")
        .agg(
            count("issue_key").alias("n_rows"),
            count("reason").alias("n_rejected"),
            F.min("changed_at").alias("first_change"),
            F.max("changed_at").alias("last_change"),
        )
    )
