"""Scan every document for every license template, without a shuffle.

Spark first prefilters texts by the templates' keywords. Only texts containing a keyword are sent to
Python, where a template is aligned with the words around each occurrence of its keyword.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, exists, lit, sort_array, when

from flowgauge.llm.licenses.patience import Pair, align
from flowgauge.llm.licenses.templates import COMMON_LICENSES, WORD_PATTERN, Template
from flowgauge.llm.tasks import map_rows
from flowgauge.llm.text import let

MATCHES_SCHEMA = (
    "array<struct<license: string, start: int, end: int, coverage: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_coverage: float = 0.7,
    min_density: float = 0.55,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``matches`` in text order and their distinct ``licenses``.

    A match has a ``license``, a ``start`` and exclusive ``end`` in code points, and a ``coverage``:
    the fraction of template words aligned. It must reach ``min_coverage``, include every required
    word, and align at least ``min_density`` of its span. Overlaps are resolved by highest score
    (aligned words minus missing and inserted words), with ties broken by license name.

    Rows are scanned independently, including duplicates and rows without ``doc_id``. A null or
    empty text has no matches, and empty input returns no rows.
    """
    text = col("text").cast("string")
    keywords = lit(sorted({template.keyword for template in templates})).cast(
        "array<string>"
    )
    has_keyword = let(
        F.lower(text), lambda lower: exists(keywords, lambda k: lower.contains(k))
    )
    prefiltered = docs.select(
        col("doc_id").cast("long"), when(has_keyword, text).alias("text")
    )
    scanner = _LicenseScanner(tuple(templates), min_coverage, min_density)
    scanned = map_rows(
        prefiltered, scanner.scan, f"doc_id bigint, matches {MATCHES_SCHEMA}"
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


class _Match(NamedTuple):
    """An accepted alignment with its span in word positions. The best match sorts first."""

    penalty: int
    license: str
    first: int
    last: int
    coverage: float


@dataclass(frozen=True)
class _LicenseScanner:
    templates: tuple[Template, ...]
    min_coverage: float
    min_density: float

    def scan(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, self._matches(text) if text else []

    def _matches(self, text: str) -> list[tuple]:
        tokens = list(WORD_PATTERN.finditer(text))
        words = [token[0].lower() for token in tokens]
        positions_by_word = defaultdict(list)
        for position, word in enumerate(words):
            positions_by_word[word].append(position)
        candidates = (
            self._match_around(words, position, template)
            for template in self.templates
            for position in positions_by_word.get(template.keyword, ())
        )
        selected, covered_positions = [], set()
        for match in sorted(filter(None, candidates)):
            if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
                covered_positions.update(span)
                start = tokens[match.first].start()
                end = tokens[match.last].end()
                selected.append((match.license, start, end, match.coverage))
        return sorted(selected, key=lambda match: match[1])

    def _match_around(
        self, words: list[str], position: int, template: Template
    ) -> _Match | None:
        """Anchor the template's keyword at ``position`` and align the words on either side."""
        anchor = template.keyword_at
        size = len(template.words)
        slack = ceil(size / self.min_density) - size
        start = max(position - anchor - slack, 0)
        following_words = words[position + 1 : position + size - anchor + slack]
        before = self._outwards(
            words[start:position][::-1], template.words[:anchor][::-1]
        )
        after = self._outwards(following_words, template.words[anchor + 1 :])
        pairs = [
            *(
                (position - 1 - text_pos, anchor - 1 - template_pos)
                for text_pos, template_pos in reversed(before)
            ),
            (position, anchor),
            *(
                (position + 1 + text_pos, anchor + 1 + template_pos)
                for text_pos, template_pos in after
            ),
        ]
        first = pairs[0][0]
        last = pairs[-1][0]
        n_aligned = len(pairs)
        span = last - first + 1
        has_required = template.required <= {template_pos for _, template_pos in pairs}
        if has_required and n_aligned >= max(
            self.min_coverage * size, self.min_density * span
        ):
            return _Match(
                size + span - 3 * n_aligned,
                template.license,
                first,
                last,
                n_aligned / size,
            )
        return None

    def _outwards(self, words: list[str], template: Sequence[str]) -> list[Pair]:
        """Align outwards from the keyword, trying a template-length window and a wider one.

        The wider window allows for inserted words, but may include a neighbouring notice whose
        words disrupt the anchors. It is therefore used only if it aligns more words.
        """
        return max(
            align(words[: len(template)], template), align(words, template), key=len
        )
