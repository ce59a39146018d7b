"""SQL UDFs for durations and rounding, which Spark inlines into the calling query."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Listed in dependency order. Each mirrors the logic of the equivalent column expression.
SQL_FUNCTION_DEFINITIONS = (
    """nearest_tenth(x DOUBLE) RETURNS DOUBLE
       COMMENT 'The tenth nearest the exact binary value of x, true ties to even'
       RETURN CAST(rint(
           floor(x * 10) + 0.5D + signum((x * 16 - (floor(x * 10) * 2 + 1)) + x * 4) / 4
       ) AS BIGINT) / 10""",
    """hours_between(a TIMESTAMP_NTZ, b TIMESTAMP_NTZ) RETURNS DOUBLE
       COMMENT 'Signed elapsed hours from a to b, to one decimal'
       RETURN nearest_tenth(CAST(CAST(b - a AS DECIMAL(18, 6)) AS DOUBLE) / 3600)""",
    """clock_hours_between(a TIMESTAMP_NTZ, b TIMESTAMP_NTZ) RETURNS BIGINT
       COMMENT 'Signed number of clock-hour boundaries crossed from a to b'
       RETURN 24L * datediff(CAST(b AS DATE), CAST(a AS DATE)) + hour(b) - hour(a)""",
)


def register_functions(spark: SparkSession) -> None:
    """Register ``hours_between``, ``clock_hours_between`` and ``nearest_tenth`` in the session."""
    for definition in SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def quote_sql_string(value: str) -> str:
    """Escape and quote a SQL string literal for view definitions, which cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
