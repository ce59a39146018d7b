"""Test helpers for building small tables, comparing results and querying landed tables in DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowgauge.definitions import get_definition
from flowgauge.operators.frames import create_local_df
from flowgauge.sources.tables import SCHEMAS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONDAY = datetime(2024, 3, 4)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of ``MONDAY``."""
    return MONDAY + timedelta(hours=hours)


def make_status_history(
    issue_key: str, *transitions: tuple[str | None, float], first_id: int = 0
) -> list[tuple]:
    """Build changelog rows for a ticket's (status, hour) transitions, starting from ``To Do``."""
    from_statuses = ["To Do", *(status for status, _ in transitions)]
    return [
        (
            first_id + n,
            issue_key,
            "status",
            from_statuses[n],
            status,
            at(hour),
            at(hour),
        )
        for n, (status, hour) in enumerate(transitions)
    ]


def make_changelog(**tickets: Sequence[tuple[str | None, float]]) -> list[tuple]:
    """Build status histories for several tickets. The keyword ``A_1`` maps to issue key ``A-1``."""
    return [
        row
        for n, (key, transitions) in enumerate(tickets.items())
        for row in make_status_history(
            key.replace("_", "-"), *transitions, first_id=1000 * n
        )
    ]


def ticket(issue_key: str, **values: object) -> tuple:
    """Build an ``issues`` row. Omitted columns get a default if required and are null otherwise."""
    defaults = {
        "issue_key": issue_key,
        "issue_type": "Story",
        "current_status": "To Do",
    }
    record = {**defaults, "created": MONDAY, **values}
    return tuple(record.get(name) for name in SCHEMAS["issues"])


def make_table_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the declared schema of a landed table."""
    return create_local_df(spark, rows, to_ddl(SCHEMAS[name]))


def land(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append one Parquet file to each given table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        temp_path = data_dir / f"{name}.parquet" / ".draft"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))
    return str(data_dir)


def land_all_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table in ``SCHEMAS`` with ``land``, using an empty file for omitted tables."""
    return land(data_dir, {name: tables.get(name, []) for name in SCHEMAS})


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql_definition(
    name: str, data_dir: str, transform_sql: Callable[[str], str] = str
) -> pa.Table:
    """Run the named SQL definition on ``data_dir``, optionally applying ``transform_sql`` first."""
    return (
        create_duckdb_connection(data_dir)
        .sql(transform_sql(get_definition(name)))
        .to_arrow_table()
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by non-float columns and then floats, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for got, wanted in zip(rows_of(actual), rows_of(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. Once the result is collected, this is the final plan."""
    plan = result._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def count_input_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run ``job`` and count the rows its tasks read from files, using an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    log_name = f"events-{uuid4().hex}"
    conf = context.conf().clone()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener_class = spark._jvm.org.apache.spark.scheduler.EventLoggingListener
    log_uri = spark._jvm.java.net.URI(log_dir.as_uri())
    listener = listener_class(log_name, spark._jvm.scala.Option.empty(), log_uri, conf)
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / log_name).read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with isolated temporary views and the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args: object, **kwargs: object) -> None:
    """Raise ``SimulatedJobFailure``. Patch this over any function to fail a job at that point."""
    raise SimulatedJobFailure("stopped for the test")
