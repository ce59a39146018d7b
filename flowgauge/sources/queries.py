"""Read unmodified raw exports from the files archived in a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.sources.exports import read_lines, unpacked
from flowgauge.sources.records import CHANGELOG, ISSUES, Source, as_text_table
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.tables import Tables


def _scan(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    with unpacked(Tables(spark, data_dir).export_lines, [source]) as export_dir:
        lines = read_lines(export_dir, ScratchFolder(spark), [source])
    return as_text_table(lines, list(source.fields))


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket exports as string columns named from the header, without schema inference."""
    return _scan(spark, data_dir, ISSUES)


def changelog_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changelog exports as string columns, keeping malformed timestamps and empty keys."""
    return _scan(spark, data_dir, CHANGELOG)
