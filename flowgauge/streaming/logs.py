"""Append-only tables partitioned by month, so a micro-batch reads only the partitions it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from flowgauge.sources.store import Batch, Snapshot, Table


def read_months(snapshot: Snapshot, table: Table, months_df: DataFrame) -> DataFrame:
    """Read only the monthly partitions listed in the single-column ``months_df``."""
    if not snapshot.holds(table):
        return snapshot.read(table)
    months = months_df.agg(collect_set(months_df[0])).first()[0]
    return snapshot.read(table).where(col(table.partition).isin(months))


def append_deduplicated(
    batch: Batch, table: Table, df: DataFrame, id_col: str
) -> DataFrame:
    """Append and return the distinct rows that are not already in the table.

    A redelivered row is identical to the original, so it falls in the same monthly partition.
    Checking that partition detects duplicates after any delay, without in-memory state.
    """
    existing_df = read_months(batch, table, df.select(table.partition))
    duplicates_df = existing_df.join(
        batch.probe(table, df.select(id_col).distinct()), id_col, "left_semi"
    )
    return batch.add(table, df.distinct().join(duplicates_df, id_col, "left_anti"))
