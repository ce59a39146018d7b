"""Assign row numbers in file order without sorting the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from flowgauge.sources.scratch import ScratchFolder


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's file ``path`` and the start offset of its input ``split``."""
    return scan_df.withColumns(
        {"path": col("_metadata.file_path"), "split": col("_metadata.file_block_start")}
    )


def with_file_positions(
    df: DataFrame, scratch: ScratchFolder, **path_cols: Column
) -> DataFrame:
    """Add 1-based ``position`` (across all files in path order) and ``position_in_file`` columns.

    ``df`` must come from ``with_file_metadata`` with no shuffle in between. Rows are assigned IDs
    during the scan and materialized immediately, because a second scan might split the files
    differently. Only the split row counts, one row per split, are summed in a single partition.
    ``path_cols`` are extra columns derived from the path alone, also computed once per split.
    """
    indexed_df = scratch.keep(df.withColumn("serial", monotonically_increasing_id()))

    def compute_offset(*partition_cols: str) -> Column:
        running_total = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy("path", "split")
        )
        return running_total - col("last_serial")

    splits_df = indexed_df.groupBy("path", "split").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offsets = {"position": compute_offset(), "position_in_file": compute_offset("path")}
    return (
        indexed_df.join(
            scratch.keep(splits_df.withColumns(offsets | path_cols)), ["path", "split"]
        )
        .withColumns({name: col(name) + col("serial") for name in offsets})
        .drop("split", "serial", "size", "last_serial")
    )
