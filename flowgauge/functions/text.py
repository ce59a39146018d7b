"""String expressions for ticket keys, labels, and source timestamp and number formats."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    like,
    lit,
    pmod,
    replace,
    substring,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from flowgauge.functions import as_column

# Source formats for timestamps (2024-03-05T07:08:09Z, with an optional Z) and integers.
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

KEY_SEPARATOR = "-"

TICKETS_PER_BLOCK = 4096
TICKET_BLOCKS = 4096


def project_key(issue_key: Column | str = "issue_key") -> Column:
    """Return the prefix before a ticket key's first hyphen, or the whole key if it has none."""
    return substring_index(issue_key, KEY_SEPARATOR, 1)


def strict_project_key(issue_key: Column | str = "issue_key") -> Column:
    """Return the prefix before a ticket key's first hyphen, or an empty string if it has none."""
    has_prefix = as_column(issue_key).contains(KEY_SEPARATOR)
    return when(has_prefix, project_key(issue_key)).when(~has_prefix, "")


def ticket_block(issue_key: Column | str = "issue_key") -> Column:
    """Bucket a ticket into one of ``TICKET_BLOCKS`` blocks by the numeric suffix of its key.

    Trackers number tickets sequentially, so tickets updated together fall into a few blocks.
    """
    ticket_number = substring_index(issue_key, KEY_SEPARATOR, -1).try_cast("long")
    return pmod(
        floor(zeroifnull(ticket_number) / TICKETS_PER_BLOCK), lit(TICKET_BLOCKS)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(label: Column | str) -> Column:
    """Normalize a label by lowercasing ASCII letters and removing spaces and no-break spaces."""
    return translate(ascii_lower(label), " \N{NO-BREAK SPACE}", "")


def contains_prefix_pattern(
    name: Column | str, text: Column | str, prefix_len: int
) -> Column:
    """Check whether ``name`` contains the first ``prefix_len`` characters of ``text``.

    Matching ignores ASCII case, and ``_`` and ``%`` in the prefix act as SQL ``LIKE`` wildcards.
    """
    pattern = replace(
        ascii_lower(substring(text, 1, prefix_len)), lit("\\"), lit("\\\\")
    )
    return like(ascii_lower(name), concat(lit("%"), pattern, lit("%")))


def parse_time(text: Column | str) -> Column:
    """Parse a source timestamp as ``timestamp_ntz``, returning null if malformed or invalid."""
    is_well_formed = as_column(text).rlike(TIME_PATTERN)
    return when(is_well_formed, substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer, or return null."""
    return when(as_column(text).rlike(INTEGER_PATTERN), as_column(text).try_cast("int"))


def format_time(timestamp: Column | str) -> Column:
    """Format a ``timestamp_ntz`` in the source format, truncating fractional seconds."""
    whole_seconds = substring_index(as_column(timestamp).cast("string"), ".", 1)
    return concat(replace(whole_seconds, lit(" "), lit("T")), lit("Z"))


def row_text(columns: Mapping[str, str]) -> Column:
    """Serialize typed columns as a ``|``-delimited string: nulls empty, doubles to one decimal."""

    def format_column(name: str, dtype: str) -> Column:
        value = col(name).cast("decimal(18,1)") if dtype == "double" else col(name)
        text = format_time(value) if dtype == "timestamp_ntz" else value.cast("string")
        return coalesce(text, lit(""))

    return concat_ws(
        "|", *(format_column(name, dtype) for name, dtype in columns.items())
    )
