"""Property-based tests for patience alignment, and license scan tests on known notices."""

from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowgauge.llm import queries
from flowgauge.llm.licenses.patience import align, longest_increasing
from flowgauge.llm.licenses.scan import scan_licenses
from flowgauge.llm.licenses.templates import COMMON_LICENSES, LICENSE_GRANTS, Template
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    replaced,
)
from tests.support import get_physical_plan, rows_of

MIT = " ".join(LICENSE_GRANTS["MIT"].replace("{", "").replace("}", "").split())


@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    result = [value for _, value in longest_increasing(list(enumerate(values)))]
    assert result == sorted(result) == [value for value in values if value in result]
    assert not any(
        list(seq) == sorted(seq) for seq in combinations(values, len(result) + 1)
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_within_gaps():
    text = "x the y cat z the y dog".split()
    template = "the cat the dog".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_uniquely_identifies_each_template_embedded_in_text(spark):
    texts = [
        " ".join([generate_text(1, 80), *template.words, generate_text(2, 80)])
        for template in COMMON_LICENSES
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert collect_by_doc_id(result_df, "licenses", "matches.coverage") == {
        n: ([template.license], [1.0]) for n, template in enumerate(COMMON_LICENSES)
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_edited_and_repeated_notices_but_ignores_mentions(spark):
    cases = {
        replaced(MIT, 1, 20, 21, 60).replace("The above", "Note that the very above"): [
            "MIT"
        ],
        f"{MIT}\n{MIT}\n{MIT}": ["MIT"] * 3,
        "ALL RIGHTS RESERVED, all rights reserved": ["LicenseRef-All-Rights-Reserved"]
        * 2,
        "Under the terms of the MIT license or under CC BY-SA 4.0.": [
            "MIT",
            "CC-BY-SA-4.0",
        ],
        "under the GNU General Public License version 2": ["GPL-2.0"],
        "under the GNU General Public License, version 7": [],
        "At MIT, she lost the license under the sofa. All of her rights were never reserved.": [],
        " ".join(sorted(MIT.split())): [],
        MIT[: len(MIT) // 2]: [],
    }
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "matches.license"
    )
    assert [actual[n] for n in range(len(cases))] == list(cases.values())


def test_spans_use_code_point_offsets_at_end_of_long_text(spark):
    text = f"😀İ {generate_text(1, 30_000)} Do as you  PLEASE!"
    template = Template.parse("Free", "do just as you {please}")
    (match,) = scan_licenses(documents(spark, [text]), [template]).first().matches
    assert (text[match.start : match.end], match.coverage) == ("Do as you  PLEASE", 0.8)
    with pytest.raises(ValueError, match="required"):
        Template.parse("Vague", "do as you please")


def test_query_finds_sample_notices_without_false_positives(
    spark, sample_dir, sample_rows
):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    assert collect_by_doc_id(queries.license_scan(spark, sample_dir), "licenses") == {
        doc_id: ",".join(key for key, notice in notices.items() if notice in text)
        for doc_id, text, _ in sample_rows
    }


def test_handles_edge_cases_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = scan_licenses(
        documents(spark, [(1, MIT), (1, MIT), (None, MIT), *make_edge_case_rows()])
    )
    assert rows_of(result_df.select("doc_id", "licenses")) == [
        *[(None, ["MIT"]), (1, ["MIT"]), (1, ["MIT"])],
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
