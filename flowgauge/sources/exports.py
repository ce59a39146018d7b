"""Read raw CSV export directories as numbered lines, and restore them from archived lines.

A file or subdirectory is matched to the single source that its name contains, as in
``issues_0001.csv``, ``site2_Changelog.csv`` or ``incidents/``. Every file starts with a header.
Paths sort in export order, so ``line_id`` increases across a source's files in path order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)

from flowgauge.operators.frames import create_local_df, union_all
from flowgauge.operators.histories import SLICE_COLUMN, with_slice_number
from flowgauge.sources.files import HadoopPath
from flowgauge.sources.positions import with_file_positions, with_file_metadata
from flowgauge.sources.records import (
    SOURCES,
    RefusedExports,
    Source,
    declared_names,
    is_header,
)
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.tables import SCHEMAS, to_ddl, stream_options

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Spark's directory name placeholder for a null or empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def group_files_by_source(
    spark: SparkSession, export_dir: str
) -> dict[str | None, list[str]]:
    """Group a directory's entry names by source, with unmatched names under ``None``.

    A name matching multiple sources is an error. Hidden files are skipped, as in Spark's readers.
    """
    if not HadoopPath(spark, export_dir).exists():
        raise FileNotFoundError(f"there is no folder of exports at {export_dir}")
    files_by_source: dict[str | None, list[str]] = {}
    for name in HadoopPath(spark, export_dir).children():
        if name[0] in "_.":
            continue
        matched_sources = [
            source.name for source in SOURCES if source.name in name.lower()
        ]
        if len(matched_sources) > 1:
            raise RefusedExports(
                f"{name} could hold {' or '.join(matched_sources)}; rename it"
            )
        files_by_source.setdefault(
            matched_sources[0] if matched_sources else None, []
        ).append(name)
    return files_by_source


def read_lines(
    export_dir: str, scratch: ScratchFolder, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Read all source file lines into the ``export_lines`` schema, materialized in ``scratch``."""
    spark = scratch.spark
    file_names = group_files_by_source(spark, export_dir)
    reader = spark.read.options(**TEXT_OPTIONS)
    source_dfs = [
        _select_raw_lines(
            reader.text(
                [_escape_glob(f"{export_dir}/{n}") for n in file_names[source.name]]
            ),
            source,
        )
        for source in sources
        if source.name in file_names
    ]
    if not source_dfs:
        return create_local_df(spark, [], to_ddl(SCHEMAS["export_lines"]))
    return number_lines(union_all(source_dfs), scratch)


def read_line_stream(spark: SparkSession, export_dir: str, source: Source) -> DataFrame:
    """Stream the source's files, reading each once. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.options(**TEXT_OPTIONS, **stream_options(spark))
    return _select_raw_lines(reader.text(f"{export_dir}/*{source.name}*"), source)


def number_lines(raw_lines: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Assign ``line_id`` and ``line_no`` to lines coming directly from a file scan."""
    return with_file_positions(raw_lines, scratch, file_name=_file_name("path")).select(
        col("position").alias("line_id"),
        "source_name",
        "file_name",
        col("position_in_file").alias("line_no"),
        "line_text",
    )


def restore_files(
    lines: DataFrame,
    output_dir: str,
    sources: Sequence[Source] = SOURCES,
    header: Column | None = None,
) -> None:
    """Write archived lines to a new directory of CSV files, in ``line_id`` order.

    Each file becomes a ``source_name=.../file_name=.../`` partition of size-bounded part files, so
    no single task has to write all of a very large file. Every part file starts with a header: its
    own if it has one, otherwise ``header``, which defaults to the declared field names.
    """
    selected_df = lines.where(
        col("source_name").isin([source.name for source in sources])
    )
    partition_cols = ("source_name", "file_name", SLICE_COLUMN)
    sort_cols = ("is_data", "line_id")
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_cols)) == 1
    )
    needs_header = col("is_first") & col("is_data")
    declared_header = array_join(declared_names(), ",")
    fallback_header = when(needs_header, declared_header if header is None else header)
    (
        with_slice_number(selected_df, "source_name", ["line_id"])
        .withColumns(
            {
                SLICE_COLUMN: lpad(col(SLICE_COLUMN).cast("string"), 6, "0"),
                "is_data": ~is_header(),
            }
        )
        .withColumn("is_first", is_first)
        .where(col("is_first") | col("is_data"))
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .select(*partition_cols, concat_ws("\r\n", fallback_header, "line_text"))
        .write.partitionBy(*partition_cols)
        .text(output_dir, lineSep="\r\n")
    )


@contextmanager
def unpacked(lines: DataFrame, sources: Sequence[Source] = SOURCES) -> Iterator[str]:
    """Yield a scratch directory populated by ``restore_files`` and delete it on exit."""
    with ScratchFolder(lines.sparkSession) as scratch:
        export_dir = f"{scratch.path}/exports"
        restore_files(lines, export_dir, sources)
        yield export_dir


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _select_raw_lines(scan_df: DataFrame, source: Source) -> DataFrame:
    line = col("value")
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return with_file_metadata(scan_df).select(
        lit(source.name).alias("source_name"), text.alias("line_text"), "path", "split"
    )


def _file_name(path_col: str) -> Column:
    """Return the ``file_name`` partition value for a restored part file, or else the base name."""
    partition_value = regexp_extract(
        path_col, f"/file_name=([^/]*)/{SLICE_COLUMN}=[0-9]+/[^/]*$", 1
    )
    base_name = substring_index(path_col, "/", -1)
    name = when(partition_value == EMPTY_PARTITION, "").when(
        partition_value != "", _unescape(partition_value)
    )
    return _unescape(name.otherwise(base_name))


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
