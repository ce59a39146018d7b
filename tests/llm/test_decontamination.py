"""Test spaced-seed matching against a brute-force scan of every item, document and offset."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from flowgauge.llm import queries
from flowgauge.llm.decontamination import (
    MAX_BROADCAST_SEEDS,
    OverlapRule,
    find_contamination,
)
from flowgauge.operators.frames import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    replaced,
    has_python_operator,
    terms,
)
from tests.support import new_session_with_settings


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def reference_overlaps(text, items):
    doc_terms = terms(text)
    for item_id, item in items:
        item = terms(item)
        min_matches = min(len(item) - (1 if len(item) < 11 else 2), 13)
        for offset in range(-len(item), len(doc_terms)) if len(item) >= 8 else ():
            positions = range(max(offset, 0), min(offset + len(item), len(doc_terms)))
            matches = [n for n in positions if doc_terms[n] == item[n - offset]]
            starts = [
                n
                for n, last in enumerate(matches[min_matches - 1 :])
                if last - matches[n] < 16
            ]
            if starts:
                overlap = matches[starts[0] : starts[-1] + min_matches]
                yield item_id, overlap[0], overlap[-1] + 1, len(overlap)


@pytest.mark.parametrize("most_seeds", [MAX_BROADCAST_SEEDS, 0])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, most_seeds, step_plans
):
    spark = new_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    random = Random(0)
    items = [
        (n, " ".join(random.choices("abc", [6, 3, 1], k=6 + 2 * n))) for n in range(9)
    ]
    items += [(20, None), (21, "")]
    rows = [
        (n, " ".join(random.choices("abc", [6, 3, 1], k=n))) for n in range(90)
    ] + make_edge_case_rows()
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items * 2),
        max_broadcast_seeds=most_seeds,
    )
    expected = {
        doc_id: sorted(reference_overlaps(text, items)) for doc_id, text in rows
    }
    assert collect_by_doc_id(result_df, "overlaps") == expected
    assert sum(map(bool, expected.values())) > 20
    assert ("BroadcastExchange" in "".join(step_plans)) == bool(most_seeds)
    assert not has_python_operator(*step_plans)


def test_allows_three_but_not_four_mismatches_in_sixteen_words(spark):
    item = generate_text(1, 16)
    texts = [replaced(item, *indices).upper() for indices in combinations(range(16), 3)]
    texts.append(replaced(item, 12, 13, 14, 15))
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [(None, item)])
    )
    clean_ids = [
        n
        for n, is_flagged in collect_by_doc_id(result_df, "is_contaminated").items()
        if not is_flagged
    ]
    assert clean_ids == [len(texts) - 1]


def test_mismatch_limit_scales_with_length_for_short_items(spark):
    items = [(n, generate_text(n, n)) for n in range(8, 16)]
    cases = []
    for n_words, item in items:
        max_mismatches = 1 if n_words < 11 else 2
        cases += [
            (replaced(item, *indices), True)
            for indices in combinations(range(n_words), max_mismatches)
        ]
        cases.append((replaced(item, *range(max_mismatches + 1)), False))
    texts, expected = zip(*cases)
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(result_df, "is_contaminated") == dict(enumerate(expected))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_rows
):
    texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(terms(text)) for text in texts]
    normalized = {doc_id: " ".join(terms(text)) for doc_id, text, _ in sample_rows}
    exact_ids = {
        n for n, text in normalized.items() if any(item in text for item in items)
    }
    result_df = queries.benchmark_overlaps(spark, sample_dir)
    flagged_ids = set(collect_by_doc_id(result_df.where("is_contaminated"), "spans"))
    assert exact_ids and exact_ids <= flagged_ids
    assert all(
        any(reference_overlaps(normalized[n], enumerate(items)))
        for n in flagged_ids - exact_ids
    )


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    text = generate_text(1, 20)
    docs_df = documents(spark, [(2, text), (2, text), (2, "x"), (None, text)])
    items = [(1, text)]
    result_df = find_contamination(docs_df, benchmark(spark, items)).select(
        "doc_id", "is_contaminated"
    )
    assert sorted(result_df.collect()) == [(2, False), (2, True), (2, True)]
    assert (
        find_contamination(docs_df, benchmark(spark, []))
        .where("NOT is_contaminated")
        .count()
        == 3
    )
    assert find_contamination(documents(spark, []), benchmark(spark, items)).isEmpty()
