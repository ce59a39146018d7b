"""Exact column statistics for the data dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from flowgauge.operators.frames import create_local_df, sum_columns, union_all


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each table and union the results, labeled by table name."""
    return union_all(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computing all value counts in a single scan."""
    columns = df.columns
    grouped_column_name = coalesce(
        *(when(grouping(name) == 0, name) for name in columns)
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        grouped_column_name.alias("column_name"),
        coalesce(*(when(isnotnull(name), count("*")) for name in columns)).alias(
            "n_filled"
        ),
        length(coalesce(*string_columns, lit(None))).alias("n_chars"),
        count("*").alias("n_rows"),
    )
    # Add zero counts so that an empty table still produces one row per column.
    zero_rows = [(name, 0) for name in columns]
    zero_counts = create_local_df(
        df.sparkSession, zero_rows, "column_name string, n_rows bigint"
    )
    return (
        union_all([value_counts.drop(*columns), zero_counts])
        .groupBy("column_name")
        .agg(
            *sum_columns("n_rows"),
            F.sum(when(isnull("n_filled"), col("n_rows"))).alias("n_nulls"),
            count("n_filled").alias("n_distinct"),
            coalesce(F.max("n_filled"), lit(0)).alias("top_count"),
            (count("n_filled") == F.sum("n_rows")).alias("is_unique"),
            F.max("n_chars").alias("max_length"),
        )
    )
