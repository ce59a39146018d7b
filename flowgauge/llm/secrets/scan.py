"""Scan documents for secrets without a shuffle.

Three kinds of secret are detected by regex alone. Otherwise, a base64 or hex string is only a
candidate: it is decoded, and reported if the bytes parse as a private key or signed token, or are
text containing one. A Spark-side prefilter sends only potentially matching texts to Python.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flowgauge.llm.secrets.structures import is_signed_jwt, parse_private_key
from flowgauge.llm.tasks import map_rows

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class PatternRule(NamedTuple):
    """A regex rule that reports a match if its ``group`` has at least ``min_length`` characters."""

    pattern: re.Pattern
    group: int
    min_length: int


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

PATTERN_RULES = {
    "assign": PatternRule(
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8
    ),
    "access": PatternRule(re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": PatternRule(re.compile("[0-9a-f]{32,}"), 0, 32),
}

# Every rule match and every encoded candidate contains a match for this pattern.
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|[A-Za-z0-9+/_:-]{16}"

# Encoded data may be line-wrapped, including with escaped newlines in a JSON string.
_LINE_WRAP_PATTERN = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*| ")
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_PATTERN = re.compile(
    rf"(?<!\\){_BASE64_CHAR}{{40,}}(?:(?:{_LINE_WRAP_PATTERN.pattern}){_BASE64_CHAR}{{40,}})*"
    rf"(?:(?:{_LINE_WRAP_PATTERN.pattern})(?!-----){_BASE64_CHAR}+)?={{0,2}}"
)
_HEX_PATTERN = re.compile(
    r"[0-9A-Fa-f]{2}(?::?[0-9A-Fa-f]{2}){19,}(?::?\s+(?::?[0-9A-Fa-f]{2})+)*"
)
_JWT_PATTERN = re.compile(
    r"(?:(?<![\w-])|(?<=\\n))(?=((e[wy][\w-]{14,})\.[\w-]*\.([\w-]{40,})))", re.ASCII
)

# Base64 and hex prefixes of a DER sequence or an OpenSSH key, at the start of any line.
_KEY_PREFIX_PATTERN = re.compile(r"(?<!\S)(?:M[A-I]|b3BlbnNzaC|30|6[fF]:?70)")

# Twice the space needed for a 16,384-bit key in the most verbose encoding.
MAX_KEY_CHARACTERS = 2**16

# Maximum nested encodings to decode, e.g. a key file in a base64 setting in a base64 dump.
MAX_ENCODING_DEPTH = 3


class Span(NamedTuple):
    """A detected secret, from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` sorted by start, and ``redacted`` text (null if no spans).

    For spans with the same start, ``PATTERN_RULES`` kinds come first, in rule order. Spans of
    different kinds may overlap. Redaction replaces every character of a span with an asterisk.

    Rows are scanned independently, including duplicates and rows without ``doc_id``. Null or empty
    text has no spans, and empty input returns no rows.
    """
    text = col("text").cast("string")
    candidate_text = when(text.rlike(_PREFILTER_PATTERN), text).alias("text")
    texts = docs.select(col("doc_id").cast("long"), candidate_text)
    return map_rows(
        texts, _scan, f"doc_id bigint, spans {SPANS_SCHEMA}, redacted string"
    )


def _scan(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        findings = (
            [
                *_find_pattern_spans(text),
                *_find_validated_spans(text, MAX_ENCODING_DEPTH),
            ]
            if text
            else []
        )
        spans = sorted(findings, key=lambda span: span.start)
        yield doc_id, spans, _redact_spans(text, spans) if spans else None


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, rule in PATTERN_RULES.items():
        for match in rule.pattern.finditer(text):
            if len(match[rule.group]) >= rule.min_length:
                yield Span(kind, *match.span())


def _find_validated_spans(text: str, max_depth: int) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(_decode_base64(match[2]), _decode_base64(match[3])):
            yield Span("signed_token", *match.span(1))
    for pattern, decode, bits_per_digit in (
        (_BASE64_PATTERN, _decode_base64, 6),
        (_HEX_PATTERN, _decode_hex, 4),
    ):
        for match in pattern.finditer(text):
            # Replace line wraps with the same number of spaces to preserve offsets.
            encoded = _LINE_WRAP_PATTERN.sub(lambda wrap: " " * len(wrap[0]), match[0])
            spans = list(_find_encoded_keys(encoded, decode, bits_per_digit))
            if not spans and max_depth > 1:
                nested_spans = _find_validated_spans(
                    decode(_strip_separators(encoded)).decode("latin-1"), max_depth - 1
                )
                kinds = {span.kind.removeprefix("encoded_") for span in nested_spans}
                spans = [
                    Span(f"encoded_{kind}", 0, len(encoded)) for kind in sorted(kinds)
                ]
            for kind, start, end in spans:
                yield Span(kind, match.start() + start, match.start() + end)


def _find_encoded_keys(
    encoded: str, decode: Callable[[str], bytes], bits_per_digit: int
) -> Iterator[Span]:
    """Yield private key spans in a block of encoded lines. A key's length fields determine its end."""
    position = 0
    while prefix_match := _KEY_PREFIX_PATTERN.search(encoded, position):
        start, position = prefix_match.span()
        candidate = encoded[start : start + MAX_KEY_CHARACTERS]
        digits = _strip_separators(candidate)
        if key := parse_private_key(decode(digits)):
            trailing_digits = digits[ceil(8 * key.size / bits_per_digit) :].lstrip("=")
            digit_ends = [
                offset
                for offset, character in enumerate(candidate, 1)
                if _strip_separators(character)
            ]
            position = start + digit_ends[-len(trailing_digits) - 1]
            yield Span(key.kind, start, position)


def _strip_separators(encoded: str) -> str:
    return "".join(encoded.replace(":", "").split())


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _decode_base64(digits: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Ignore a last digit that completes no byte."""
    digits = digits.rstrip("=")
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    characters = list(text)
    for span in spans:
        characters[span.start : span.end] = "*" * (span.end - span.start)
    return "".join(characters)
