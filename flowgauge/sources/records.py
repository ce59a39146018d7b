"""Schemas for the five raw CSV sources, with line parsing, validation and type conversion.

Spark's CSV reader skips empty lines and repairs stray quotes. Every line of an export must be
accounted for, so lines are read as text and validated against the grammar defined here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    concat,
    create_map,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from flowgauge.functions import with_pushdown_barrier
from flowgauge.functions.text import ascii_lower, parse_integer, parse_time
from flowgauge.operators.frames import union_all
from flowgauge.sources.tables import SCHEMAS

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Both
# patterns expect a comma after every field; the second captures a field without its outer quotes.
QUOTED, PLAIN = r'(?:[^"]++|"")*+', r'[^",]*+'
RECORD_PATTERN = rf'\A(?:(?:"{QUOTED}"|{PLAIN}),)++\z'
FIELD_PATTERN = rf'"?((?<="){QUOTED}|{PLAIN})"?,'

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Maps each non-string type to its parser and the rejection reason used when parsing fails.
PARSERS = {"timestamp_ntz": (parse_time, "time"), "int": (parse_integer, "points")}


class RefusedExports(ValueError):
    """Raised when loading the export files would produce incorrect or incomplete tables."""


def _split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Return null if it is malformed."""
    terminated = concat(line, lit(","))
    regex_fields = when(
        terminated.rlike(RECORD_PATTERN),
        regexp_extract_all(terminated, lit(FIELD_PATTERN)),
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))


def parse_header(line_col: str) -> Column:
    """Parse a header line into column names, ignoring a byte order mark."""
    return transform(
        _split_fields(regexp_replace(line_col, f"^{BYTE_ORDER_MARK}", "")),
        _unescape_quotes,
    )


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return col("line_no") == 1


def with_fields(lines: DataFrame, layouts_df: DataFrame | None = None) -> DataFrame:
    """Drop header lines and add the ``fields`` array that ``field_text`` reads.

    If ``layouts_df`` (from ``headers``) is given, select the declared fields in declared order.
    """
    fields = _split_fields(col("line_text"))
    split_df = lines.where(~is_header()).withColumn(
        "fields", with_pushdown_barrier(fields)
    )
    if layouts_df is None:
        return split_df
    file_layouts_df = layouts_df.select("file_id", "places", "width")
    declared_fields = transform("places", lambda index: get("fields", index))
    return split_df.join(file_layouts_df, _file_id() == col("file_id")).withColumn(
        "fields",
        with_pushdown_barrier(
            when(array_size("fields") == col("width"), declared_fields)
        ),
    )


def _file_id() -> Column:
    """Derive a file ID for newly read lines that is unique even among files with the same name."""
    return col("line_id") - col("line_no")


def field_text(index: int) -> Column:
    """Return the unescaped text of the field at the 0-based ``index``."""
    return _unescape_quotes(get("fields", index))


def has_fields(count: int) -> Column:
    """Return whether a line is a well-formed record with exactly ``count`` fields."""
    return array_size("fields").eqNullSafe(count)


@dataclass(frozen=True)
class Source:
    """The definition of an export type. Its methods take lines with the ``export_lines`` schema.

    Attributes:
        fields: header names and types, in order. The first is the key and must not be empty.
        optional: nullable timestamp and numeric fields.
        renamed: mapping from header names to the loaded table's column names, where they differ.
    """

    name: str
    fields: Mapping[str, str]
    optional: Sequence[str] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types of the loaded table."""
        return {
            self.renamed.get(name, name): data_type
            for name, data_type in self.fields.items()
        }

    def own(self, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to this source."""
        return lines.where(col("source_name") == self.name)

    def parse(self, lines: DataFrame, layouts_df: DataFrame | None = None) -> DataFrame:
        """Parse data lines into typed columns, adding the first rejection ``reason``, if any.

        Empty fields, quoted or not, become null. Whitespace is not trimmed. Fields are matched by
        position, unless ``layouts_df`` provides each file's column order; see ``with_fields``.
        """
        raw_cols = {
            name: nullif(field_text(index), lit(""))
            for index, name in enumerate(self.columns)
        }
        typed_cols = dict(raw_cols)
        key_col = next(iter(raw_cols))
        reason = when(~has_fields(len(raw_cols)), "shape").when(isnull(key_col), "key")
        for data_type, (parser, failure_reason) in PARSERS.items():
            for name in (name for name in raw_cols if self.columns[name] == data_type):
                typed_cols[name] = parser(raw_cols[name])
                must_parse = (
                    raw_cols[name].isNotNull() if name in self.optional else lit(True)
                )
                reason = reason.when(isnull(name) & must_parse, failure_reason)
        parsed_df = with_fields(self.own(lines), layouts_df).withColumns(typed_cols)
        return parsed_df.withColumn("reason", with_pushdown_barrier(reason)).drop(
            "fields"
        )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``Source.parse``, including duplicates."""
    return parsed_df.where(col("reason").isNull())


def get_rejected_rows(*parsed_dfs: DataFrame) -> DataFrame:
    """Return the rejected rows of one or more sources, with their raw text and rejection reason."""
    lines = union_all(
        df.select(*SCHEMAS["export_lines"], "reason") for df in parsed_dfs
    )
    return lines.where(col("reason").isNotNull())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


ISSUES = Source("issues", SCHEMAS["issues"], optional=("story_points", "resolved"))
CHANGELOG = Source(
    "changelog",
    {
        **_string_columns("issue_key", "field", "from_status", "to_status"),
        "changed_at": "timestamp_ntz",
    },
)
SPRINTS = Source(
    "sprints", {"sprint": "string", "start": "timestamp_ntz", "end": "timestamp_ntz"}
)
INCIDENTS = Source(
    "incidents", _string_columns("incident_id", "project_key", "sprint", "priority")
)
PROJECTS = Source(
    "projects",
    _string_columns(
        "portfolio_id", "project_name", "project_key", "status", "is_priority"
    ),
    renamed={"portfolio_id": "project_id"},
)
SOURCES = (ISSUES, CHANGELOG, SPRINTS, INCIDENTS, PROJECTS)


def declared_names() -> Column:
    """Return the field names declared for a line's source."""
    pairs = ((lit(source.name), lit(list(source.fields))) for source in SOURCES)
    return create_map(*chain.from_iterable(pairs))[col("source_name")]


def headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and how it compares with its source's declared fields.

    ``as_declared`` flags an exact match. The other comparisons ignore ASCII case: ``places`` holds
    each declared field's index among the file's ``width`` columns, ``unbound`` lists missing or
    duplicated fields, and ``unknown`` lists undeclared columns.
    """
    raw_names = parse_header("line_text")
    normalized_names = transform(
        raw_names, lambda name: ascii_lower(translate(name, BYTE_ORDER_MARK, ""))
    )

    def is_missing_or_duplicated(field_name: Column) -> Column:
        return ~array_size(
            F.filter(normalized_names, lambda name: name == field_name)
        ).eqNullSafe(1)

    def get_field_index(field_name: Column) -> Column:
        return array_position(normalized_names, field_name).cast("int") - 1

    return lines.where(is_header()).select(
        "source_name",
        "file_name",
        col("line_text").alias("header"),
        _file_id().alias("file_id"),
        transform(declared_names(), get_field_index).alias("places"),
        array_size(normalized_names).alias("width"),
        F.filter(declared_names(), is_missing_or_duplicated).alias("unbound"),
        array_except(normalized_names, declared_names()).alias("unknown"),
        raw_names.eqNullSafe(declared_names()).alias("as_declared"),
    )


def as_text_table(lines: DataFrame, default_names: Sequence[str]) -> DataFrame:
    """Parse one source's lines into string columns named from the header, without schema inference.

    Raises ``RefusedExports`` if headers are malformed or differ between files. If there are no
    files, ``default_names`` is used. Malformed lines and those with the wrong field count are
    dropped.
    """
    header_groups = headers(lines).groupBy(parse_header("header").alias("names"))
    distinct_headers = (
        header_groups.agg(F.min("file_name").alias("file")).orderBy("file").take(2)
    )
    if len(distinct_headers) > 1 or (
        distinct_headers and distinct_headers[0].names is None
    ):
        details = "; ".join(
            f"{row.file} has {row.names or 'a broken one'}" for row in distinct_headers
        )
        raise RefusedExports(f"the files share no header: {details}")
    column_names = distinct_headers[0].names if distinct_headers else default_names
    records_df = with_fields(lines).where(has_fields(len(column_names)))
    return records_df.select(
        *(field_text(index).alias(name) for index, name in enumerate(column_names))
    )
