"""Load a folder of raw CSV exports into five typed tables, with every line accounted for."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    struct,
    when,
)

from flowgauge.functions.text import row_text
from flowgauge.operators.frames import create_local_df, sum_columns, union_all
from flowgauge.session import run_concurrently
from flowgauge.sources.exports import read_lines, group_files_by_source
from flowgauge.sources.records import (
    SOURCES,
    RefusedExports,
    Source,
    get_valid_rows,
    headers,
    get_rejected_rows,
)
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.store import Snapshot, Store, Table
from flowgauge.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

SOURCE_TABLES = {
    s.name: Table(s.name, {"line_id": "bigint", **s.columns}) for s in SOURCES
}
QUARANTINE = Table(
    "quarantine", {**SCHEMAS["export_lines"], "line_no": "bigint", "reason": "string"}
)
HEADERS = Table(
    "headers",
    {
        **dict.fromkeys(["source_name", "file_name", "header"], "string"),
        "as_declared": "boolean",
        "unknown": "array<string>",
    },
)
UNMATCHED_FILES = Table("unmatched_files", {"file_name": "string"})


def load_sources(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    optional: Collection[str] = (),
    by_header: bool = False,
) -> Snapshot:
    """Atomically replace the typed tables, the quarantine table and the file reports.

    Invalid lines are quarantined with a reason and never fail the load. Fields are mapped by
    position, or by each file's header if ``by_header`` is set. Headers that differ from the declared
    schema, their unknown columns, and files that match no source are reported.

    Raises ``RefusedExports`` and replaces nothing if a source not in ``optional`` has no file,
    a file matches multiple sources, or a header used for mapping lacks or repeats a declared column.
    """
    store = Store(spark, output_folder)
    unmatched_files = group_files_by_source(spark, input_folder).get(None, [])
    if unmatched_files:
        log.warning(
            "%d files fit no source, such as %s",
            len(unmatched_files),
            unmatched_files[0],
        )
    with ScratchFolder(spark) as scratch, store.batch("load") as batch:
        lines = read_lines(input_folder, scratch)
        layouts = scratch.keep(headers(lines))
        _validate_layouts(layouts, optional, by_header)
        parsed_dfs = {
            s.name: s.parse(lines, layouts if by_header else None) for s in SOURCES
        }
        table_writes = [
            *(
                (SOURCE_TABLES[name], get_valid_rows(df))
                for name, df in parsed_dfs.items()
            ),
            (QUARANTINE, get_rejected_rows(*parsed_dfs.values())),
            (HEADERS, layouts),
            (
                UNMATCHED_FILES,
                create_local_df(spark, list(zip(unmatched_files)), "file_name string"),
            ),
        ]
        run_concurrently(
            spark, lambda table_write: batch.replace(*table_write), table_writes
        )
    return store.current()


def _validate_layouts(
    layouts: DataFrame, optional: Collection[str], by_header: bool
) -> None:
    """Raise or warn on missing sources and bad headers, naming each source's first bad file."""
    file_info = struct("file_name", "header", "unbound")
    violations_df = layouts.groupBy("source_name").agg(
        F.min(when(~col("as_declared"), file_info)),
        F.min(when(size("unbound") > 0, file_info)),
    )
    files_by_source = {name: files for name, *files in violations_df.collect()}
    if missing := [
        name
        for name in SOURCE_TABLES
        if name not in files_by_source and name not in optional
    ]:
        raise RefusedExports(f"there is no file of {', '.join(missing)}")
    for mismatched_file, invalid_file in files_by_source.values():
        if invalid_file and by_header:
            raise RefusedExports(
                f"{invalid_file.file_name} lacks or repeats {', '.join(invalid_file.unbound)}"
            )
        if mismatched_file:
            log.warning(
                "%s has the header %r; see the headers table",
                mismatched_file.file_name,
                mismatched_file.header,
            )


def register(catalog: Snapshot, prefix: str = "") -> None:
    """Register the loaded tables, the quarantine table and the reports as temporary views."""
    for table in (*SOURCE_TABLES.values(), QUARANTINE, HEADERS, UNMATCHED_FILES):
        catalog.read(table).createOrReplaceTempView(prefix + table.name)


def read_as_text(catalog: Snapshot) -> DataFrame:
    """Serialize every loaded row as ``row_text``, which makes two loads easy to compare."""
    return union_all(
        catalog.read(SOURCE_TABLES[source.name]).select(
            lit(source.name).alias("source_name"),
            row_text(source.columns).alias("row_text"),
        )
        for source in SOURCES
    )


def summarize_load(catalog: Snapshot) -> DataFrame:
    """Return file, row, rejected-line and null counts and the time range per source with a file."""
    files_by_source = catalog.read(HEADERS).groupBy("source_name")
    rejected_by_source = catalog.read(QUARANTINE).groupBy("source_name")
    summary_dfs = [
        files_by_source.agg(count_distinct("file_name").alias("n_files")),
        rejected_by_source.agg(count("*").alias("n_rejected")),
        *(
            _summarize_source(source, catalog.read(SOURCE_TABLES[source.name]))
            for source in SOURCES
        ),
    ]
    return (
        union_all(summary_dfs)
        .fillna(0)
        .groupBy("source_name")
        .agg(
            *sum_columns("n_files", "n_rows", "n_rejected", "n_nulls"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .where(col("n_files") > 0)
    )


def _summarize_source(source: Source, df: DataFrame) -> DataFrame:
    timestamp_cols = [
        name for name, dtype in source.columns.items() if dtype == "timestamp_ntz"
    ]
    timestamps = array(*timestamp_cols).cast("array<timestamp_ntz>")
    return df.agg(
        lit(source.name).alias("source_name"),
        count("*").alias("n_rows"),
        sum(count_if(isnull(name)) for name in source.columns).alias("n_nulls"),
        F.min(array_min(timestamps)).alias("first_time"),
        F.max(array_max(timestamps)).alias("last_time"),
    )
