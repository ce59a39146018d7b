"""Synthetic corpora, edge-case rows and Python reference implementations for the LLM tests."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from random import Random

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from flowgauge.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"version attributes host salt salts start words terms fingerprint component_id".split(),
    *"node n_words n_removed kept overlaps spans matches ids batch shard a.b".split(),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random words, with a distinct sequence for each seed."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices("aeioubdklmnrst", k=6)) for _ in range(n_words)
    )


def replaced(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if n in positions else old for n, old in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Iterable[str | None | tuple], source: str | None = "site"
) -> DataFrame:
    """Build a documents DataFrame that includes all ``CONFLICTING_COLUMNS``.

    Each row is a (doc_id, text[, source]) tuple, or a text whose zero-based index becomes its ID.
    """
    records = []
    for index, row in enumerate(rows):
        doc_id, text, host, *_ = (
            (*row, source) if isinstance(row, tuple) else (index, row, source)
        )
        records.append((doc_id, text, None, host, None if text is None else len(text)))
    df = create_local_df(spark, records, DOCUMENTS_SCHEMA)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return (doc_id, text) rows with null, empty, blank, special-character and very long texts."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Ünï 😀 x y\x1fz\x00 İ",
        generate_text(first_id, 30_000),
    ]
    return list(enumerate(texts, first_id))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def has_python_operator(*plans: str) -> bool:
    return any(
        operator in plan for plan in plans for operator in ("Python", "Pandas", "Arrow")
    )


def words(text: str | None) -> list[str]:
    return regex.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def simhash(features: Iterable[str]) -> int:
    hashes = [xxh64_intdigest(feature.encode(), 42) for feature in features]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes: Sequence[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
