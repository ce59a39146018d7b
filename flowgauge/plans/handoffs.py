"""Single-table exports for downstream tools. Each run fully overwrites ``<output_dir>/<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowgauge.functions.calendar import month_of
from flowgauge.functions.text import format_time
from flowgauge.model.changes import STATUS_COLUMNS
from flowgauge.model.versions import build_scd2_history
from flowgauge.plans.extracts import sort_model
from flowgauge.sources.csv_output import read_csv, write_csv
from flowgauge.sources.outbox import Outbox


def export_csv(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the CSV files under ``name`` and return the rows read back from them."""
    outbox = Outbox(df.sparkSession, output_dir)
    with outbox.replacing() as staging:
        write_csv(df, staging.folder_of(name), *partition_by)
    return read_csv(outbox.spark, outbox.folder_of(name), dict(df.dtypes))


def export_delivery(model: DataFrame, output_dir: str) -> DataFrame:
    """Export only the ticket-level extract, globally sorted across its files."""
    return export_csv(sort_model(model), output_dir, "delivery_model")


def export_changelog(changelog: DataFrame, output_dir: str) -> DataFrame:
    """Export the full changelog in the source text format, partitioned by month.

    The input is roughly time-ordered, so each task writes few partitions and no shuffle is needed.
    """
    formatted_df = changelog.select(
        "change_id",
        "issue_key",
        "field",
        *STATUS_COLUMNS,
        format_time("changed_at").alias("changed_at"),
        month_of("changed_at").alias("changed_month"),
    )
    return export_csv(formatted_df, output_dir, "changelog", "changed_month")


def store_versions(updates: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the SCD Type 2 ticket history in Parquet and return the stored table."""
    outbox = Outbox(updates.sparkSession, output_dir)
    name = "issue_versions"
    with outbox.replacing() as staging:
        build_scd2_history(updates).write.parquet(staging.folder_of(name))
    return outbox.spark.read.parquet(outbox.folder_of(name))
