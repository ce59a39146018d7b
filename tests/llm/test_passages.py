"""Tests for substring deduplication against a brute-force reference and the SQL definition."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import duckdb
import pytest

from flowgauge.definitions import get_definition
from flowgauge.llm import queries
from flowgauge.llm.passages import find_repeated_windows, remove_repeated_passages
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    replaced,
    words,
)
from tests.support import assert_same_rows


def find_window_occurrences(rows, window):
    occurrences = defaultdict(list)
    for doc_id, text in sorted(rows):
        doc_words = words(text)
        for start in range(len(doc_words) - window + 1):
            occurrences[tuple(doc_words[start : start + window])].append(
                (doc_id, start)
            )
    return occurrences.values()


def reference_deduplicate_passages(rows, window):
    duplicates = (
        position
        for positions in find_window_occurrences(rows, window)
        for position in positions[1:]
    )
    removed = {
        (doc_id, start + offset)
        for doc_id, start in duplicates
        for offset in range(window)
    }
    for doc_id, text in rows:
        remaining_words = [
            word for n, word in enumerate(words(text)) if (doc_id, n) not in removed
        ]
        yield doc_id, (
            remaining_words,
            len(words(text)),
            len(words(text)) - len(remaining_words),
        )


def make_overlapping_rows():
    """Build rows covering a tiny vocabulary, a shared passage, near-duplicates and periodic text."""
    rng, passage = Random(0), generate_text(1, 24)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 200))) for _ in range(40)]
    texts += [
        f"{generate_text(n + 10, n % 9)} {passage} {generate_text(n + 900, n % 7)}"
        for n in range(300)
    ]
    texts += [replaced(generate_text(2, 90), n) for n in range(0, 90, 3)] + [
        "x y z " * 2000
    ]
    return [
        *zip(rng.sample(range(-200, 800), len(texts)), texts),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("window, crowd", [(20, 256), (20, 1), (3, 4), (1, 4)])
def test_deduplication_of_overlapping_texts_matches_reference(spark, window, crowd):
    rows = make_overlapping_rows()
    result_df = remove_repeated_passages(documents(spark, rows), window, crowd)
    actual = collect_by_doc_id(result_df, "text", "n_words", "n_removed").items()
    assert {
        doc_id: (words(text), *counts) for doc_id, (text, *counts) in actual
    } == dict(reference_deduplicate_passages(rows, window))


def test_finds_all_occurrences_of_repeated_windows(spark):
    rows = make_overlapping_rows()
    repeated = [
        positions
        for positions in find_window_occurrences(rows, 20)
        if len(positions) > 1
    ]
    occurrences_df = find_repeated_windows(documents(spark, rows)).select(
        "doc_id", "start", "is_first"
    )
    expected = [
        (*position, n == 0)
        for positions in repeated
        for n, position in enumerate(positions)
    ]
    assert sorted(occurrences_df.collect()) == sorted(expected)


def test_keeps_matches_shorter_than_window_and_preserves_whitespace(spark):
    texts = [
        generate_text(1, 20),
        f"Title\n\n{generate_text(1, 20)}\tend\n",
        f"{generate_text(1, 19)} other",
    ]
    assert collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "text", "n_removed"
    ) == {
        0: (texts[0], 0),
        1: ("Title\n\nend\n", 20),
        2: (texts[2], 0),
    }


def test_query_matches_sql_definition_on_sample(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_definition("substring_dedup")).to_arrow_table()
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 30)
    rows = [(2, text), (2, text), (3, text), (3, "short"), (None, text)]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert sorted(result_df.collect()) == [(2, 0), (2, 0), (3, 0), (3, 30)]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
