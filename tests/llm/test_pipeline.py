"""End-to-end tests for the five pipeline stages, on a corpus with a test case for each."""

from __future__ import annotations

import pytest

import corpus_pipeline
from flowgauge.llm import stages
from flowgauge.operators.frames import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of

ITEM = generate_text(100, 20)
STORY = generate_text(101, 600)
QUOTE = generate_text(102, 15)


def make_pipeline_rows():
    rows_with_footer = [
        (n, f"{generate_text(n, 30)}\nFollow us for more") for n in range(12)
    ]
    rewrapped = STORY[:1399] + "\n" + STORY[1400:2799] + "\n" + STORY[2800:]
    return [
        *rows_with_footer,
        (20, "too short"),
        (21, f"{generate_text(21, 30)}\n{QUOTE}"),
        (22, f"{QUOTE.upper()}!\n{generate_text(22, 30)}"),
        *[
            (30, STORY),
            (30, STORY),
            (31, STORY),
            (32, rewrapped),
            (None, generate_text(33, 30)),
        ],
        (40, f"{generate_text(40, 30)} {ITEM}"),
        *make_edge_case_rows(),
    ]


def write_documents(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_local_df(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, make_pipeline_rows())
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == original_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append([doc_id for (doc_id,) in rows_of(dropped_df)])
    assert dropped_ids_by_stage == [
        [None, 20, 9000, 9001, 9002, 9003, 9004],
        [31],
        [30, 32],
        [40],
    ]
    remaining_docs = collect_by_doc_id(docs_df, "text", "n_chars", "version")
    assert remaining_docs[0] == (generate_text(0, 30), 209, "extra")
    assert remaining_docs[22] == (generate_text(22, 30), 209, "extra")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(remaining_docs)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (stages.drop_duplicate_lines, [0, 1, 2, 3, 4, 5]),
        (stages.drop_near_duplicates, [0, 3, 4, 5]),
        (stages.drop_contaminated, [0, 1, 2, 3, 4, 5]),
    ],
)
def test_downstream_stages_leave_retained_edge_case_rows_unchanged(
    spark, tmp_path, stage, kept
):
    docs_df = documents(spark, make_edge_case_rows(0), source=None)
    result_df = stage(spark, docs_df, write_documents(spark, tmp_path, []))
    assert rows_of(result_df) == rows_of(docs_df.where(docs_df.doc_id.isin(kept)))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()
