"""Column expressions for words and lines. Null text is treated as an empty string.

Each expression is O(n) in the text length, or O(n log n) if it sorts. Avoid ``slice`` and
``array_contains`` inside lambdas, since they would scan the whole array for every element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Latin-1 letters and digits. The regex engine's lookup table covers only this range.
_LATIN1_ALPHANUMERICS = "".join(filter(str.isalnum, map(chr, range(256))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return extract_matches(text, WORD_PATTERN)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse and trim whitespace, like joining ``split_words`` with spaces but without splitting."""
    irregular_space = rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))"
    return trim(regexp_replace(coalesce(text, lit("")), irregular_space, " "))


def extract_terms(text: Column | str) -> Column:
    """Extract normalized terms: lowercased sequences of letters and digits."""
    return extract_matches(lower(text), TERM_PATTERN)


def normalize_text(text: Column | str) -> Column:
    """Normalize text, like joining ``extract_terms`` with spaces but splitting only at punctuation."""
    # Individually listed characters use a lookup table, which is faster than ranges or classes.
    clause_pattern = rf"(?! )(?:[{_LATIN1_ALPHANUMERICS} ]+|{TERM_PATTERN})++"

    def collapse_spaces(joined: Column) -> Column:
        return when(
            joined.contains("  "), regexp_replace(joined, "  +", " ")
        ).otherwise(joined)

    return rtrim(
        let(
            concat_ws(" ", extract_matches(lower(text), clause_pattern)),
            collapse_spaces,
        )
    )


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(coalesce(text, lit("")), "\n")


def empty_if_null(positions: Column | str) -> Column:
    """Replace a null array of positions with an empty array."""
    return coalesce(positions, F.array().cast("array<int>"))


def index_range(count: Column) -> Column:
    """Return the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return empty_if_null(when(count > 0, sequence(lit(0), count - 1)))


def ngram_at(words: Column, start: Column, width: int) -> Column:
    """Return up to ``width`` words beginning at ``start``, joined by spaces."""
    return concat_ws(" ", *(get(words, start + offset) for offset in range(width)))


def covered_positions(starts: Column, width: int) -> Column:
    """Return the sorted, distinct positions covered by windows of ``width`` at the given starts."""

    def expand_windows(sorted_starts: Column) -> Column:
        def get_new_positions(start: Column, i: Column) -> Column:
            return sequence(
                greatest(start, get(sorted_starts, i - 1) + width), start + width - 1
            )

        return flatten(transform(sorted_starts, get_new_positions))

    return let(sort_array(array_distinct(starts)), expand_windows)


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given positions."""

    def select_remaining(array: Column) -> Column:
        return transform(
            array_except(index_range(size(array)), positions), lambda i: array[i]
        )

    return let(items, select_remaining)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines. If there are none, return the text unchanged, preserving null."""
    filtered_text = array_join(remove_positions(split_lines(text), line_numbers), "\n")
    return when(size(line_numbers) > 0, filtered_text).otherwise(text)
