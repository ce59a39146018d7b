"""Test the quality rules against hand-computed cases and a pure Python reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

from flowgauge.llm.quality import QualityRules, apply_quality_rules
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    has_python_operator,
    terms,
    words,
)
from tests.support import get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_results(rows, rules=QualityRules()):
    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in filter(terms, (text or "").split("\n")):
            texts_by_line[host, *terms(line)].add(text)
            texts_by_host[host].add(text)
    for doc_id, text, host in rows:
        share_limit = min(
            rules.max_line_share * len(texts_by_host[host]), rules.share_ceiling
        )
        limit = max(rules.max_line_documents, share_limit)
        lines, doc_words = (text or "").split("\n"), words(text)
        cleaned_text = text and "\n".join(
            x for x in lines if len(texts_by_line[host, *terms(x)]) <= limit
        )
        ngrams = [tuple(doc_words[n : n + 5]) for n in range(len(doc_words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
        nonblank_lines = list(filter(words, lines))
        base_failed = len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(
            doc_words
        )
        is_kept = not base_failed and len(words(cleaned_text)) >= max(
            10, len(doc_words) / 4
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len(doc_words),
            len("".join(doc_words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
        )
        yield doc_id, (
            *counts,
            len(repeated_positions),
            base_failed,
            is_kept,
            cleaned_text,
        )


def test_sample_and_edge_cases_match_reference_without_python_udfs(
    spark, sample_rows, step_plans
):
    rows = [
        *sample_rows,
        *((*row, None) for row in make_edge_case_rows()),
        (9999, "a b\n" * 20_000, None),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert collect_by_doc_id(result_df, *METRIC_COLUMNS, "kept", "text") == dict(
        reference_quality_results(rows)
    )
    assert not has_python_operator(*step_plans, get_physical_plan(result_df))


def test_metrics_at_boundary_values(spark):
    repeat_template = "a b c d e " + "{} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repeat_template.format(generate_text(2, 40)),
        repeat_template.format(generate_text(2, 39)),
    ]
    texts += ["x x x x x x", "#é😀 <>\n \n \n#é😀 <>\n#é😀 <>\r"]
    metrics = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), *METRIC_COLUMNS
    )
    assert [metrics[n] for n in range(len(texts))] == [
        (9, 54, 0, 0, 0, True),
        (10, 60, 0, 0, 0, False),
        (50, 250, 0, 0, 10, False),
        (49, 244, 0, 0, 10, True),
        (6, 6, 0, 0, 6, True),
        (6, 15, 9, 1, 0, True),
    ]


def test_removes_boilerplate_only_on_hosts_over_threshold(spark):
    notices = ["Accept our cookies, please!", "accept our  COOKIES please"]
    hosts = [None] * 11 + ["at the limit"] * 10
    rows = [
        (n, f"{generate_text(n, 12)}\n---\n{notices[n % 2]}", host)
        for n, host in enumerate(hosts)
    ]
    rows += [(30, f"{generate_text(30, 9)}\n{notices[0]}", None)]
    rows += [(40 + n, generate_text(40, 20), "mirror") for n in range(15)]
    results = collect_by_doc_id(
        apply_quality_rules(documents(spark, rows)), "text", "is_depleted", "kept"
    )
    assert results[0] == (f"{generate_text(0, 12)}\n---", False, True)
    assert results[11] == (rows[11][1], False, True)
    assert results[30] == (generate_text(30, 9), True, False)
    assert results[40] == (generate_text(40, 20), False, True)

    full_share_df = apply_quality_rules(
        documents(spark, rows), QualityRules(max_line_share=1.0)
    )
    assert full_share_df.where("n_boilerplate_lines > 0").isEmpty()


def test_removes_line_in_over_100_documents_regardless_of_host_size(spark):
    footer_expr = (
        "CASE WHEN id < 101 THEN 'Follow us' WHEN id < 201 THEN 'At the limit' END"
    )
    text_expr = f"concat_ws('\\n', string(id), {footer_expr}) AS text"
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id", text_expr, "'large' AS source"
    )
    stripped_df = apply_quality_rules(docs_df).where("n_boilerplate_lines > 0")
    assert collect_by_doc_id(stripped_df, "text") == {n: str(n) for n in range(101)}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, generate_text(1, 12)),
        (1, generate_text(1, 12)),
        (1, "other"),
        (None, generate_text(2, 12)),
    ]
    result_df = apply_quality_rules(documents(spark, rows)).select("doc_id", "kept")
    assert sorted(result_df.collect()) == [(1, False), (1, True), (1, True)]
    assert apply_quality_rules(documents(spark, [])).isEmpty()
