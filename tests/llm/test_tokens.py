"""Round-trip tests for encoding, ORC token files and packing against the reference tokenizer."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowgauge.llm import queries, tokens
from flowgauge.llm.differencing import balance, fill_windows
from flowgauge.llm.packing import pack_documents, build_padded_sequences
from flowgauge.llm.stages import TOKENIZER_FILE
from flowgauge.llm.token_files import OrcLayout, read_token_files, write_token_files
from flowgauge.llm.tokens import Vocabulary
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, rows_of, new_session_with_settings

VOCABULARY = Vocabulary.named(TOKENIZER_FILE, 1)

load_tokenizer = cache(Tokenizer.from_file)


def reference_token_ids(text, vocabulary=VOCABULARY):
    ids = (
        load_tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False).ids
    )
    return np.array([*ids, vocabulary.end_id], "<u4")


EDGE_CASE_FRAGMENTS = [*" \n\t\x0b\x1c\x85\xa0\u0301'sΣİ1.,😀aA", "<|endoftext|>"]
FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(max_codepoint=0x530)
    | st.text(max_size=2)
)


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), max_size=4))
def test_word_cache_preserves_token_ids_for_both_tokenizer_types(texts):
    for vocabulary in (VOCABULARY, Vocabulary.named("byte_bpe_50k.json", 0)):
        encoded = vocabulary.encode(enumerate(map(str.encode, texts)))
        assert [list(ids) for _, ids in encoded] == [
            list(reference_token_ids(t, vocabulary)) for t in texts
        ]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 900)
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 100)
    texts = [generate_text(n % 5, 20) for n in range(20)]
    for n, ids in VOCABULARY.encode(enumerate(map(str.encode, texts))):
        assert list(ids) == list(reference_token_ids(texts[n]))
    assert len(tokens._get_encoder(VOCABULARY.path)._words) < 50


@pytest.fixture(scope="module")
def corpus(spark, sample_rows, tmp_path_factory):
    rows = [
        row[:2] for row in Random(0).sample(sample_rows, 400)
    ] + make_edge_case_rows()
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir), sorted(rows)


def test_stored_token_ids_round_trip_with_offsets(spark, corpus):
    (data_dir, rows), start, expected = corpus, 0, {}
    for doc_id, text in rows:
        ids = reference_token_ids(text, Vocabulary(VOCABULARY.path, 2))
        expected[doc_id] = start, len(ids), zlib.crc32(ids)
        start += len(ids)
    no_coalesce_session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    stored_df = queries.stored_token_ids(no_coalesce_session, data_dir)
    assert collect_by_doc_id(stored_df, "start", "n_tokens", "ids_crc32") == expected


def test_files_are_sorted_and_point_lookup_reads_one_row_group(spark, tmp_path):
    rows = [(2 * n, generate_text(n, 30)) for n in reversed(range(6000))]
    write_token_files(
        documents(spark, rows), str(tmp_path), VOCABULARY, OrcLayout(stripe_bytes=2**16)
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    stored_doc_ids = [n for file in files for n in file.read()["doc_id"].to_pylist()]
    assert stored_doc_ids == list(range(0, 12000, 2))
    assert sum(file.nstripes for file in files) > len(files)

    lookup_df = read_token_files(spark, str(tmp_path)).where("doc_id = 7000")
    assert (
        lookup_df.first().ids == reference_token_ids(generate_text(3500, 30)).tolist()
    )
    assert "EqualTo(doc_id,7000)" in get_physical_plan(lookup_df)

    def count_scanned_rows(doc_id):
        no_aqe_session = new_session_with_settings(
            spark, {"spark.sql.adaptive.enabled": "false"}
        )
        filtered_df = no_aqe_session.read.orc(str(tmp_path / "tokens")).where(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(7000) <= 1000
    # This odd ID is absent but within a row group's min/max range, so pruning needs the Bloom filter.
    assert count_scanned_rows(7001) == 0


def test_token_files_handle_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    for name, rows in {
        "odd": [(2, "a"), (2, "a"), (1, None), (None, "a")],
        "empty": [],
    }.items():
        write_token_files(documents(spark, rows), str(tmp_path / name), VOCABULARY)
    stored_df = read_token_files(spark, str(tmp_path / "odd")).drop("ids")
    assert rows_of(stored_df) == [(1, 0, 1), (2, 1, 2), (2, 3, 2)]
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()


def test_differencing_matches_textbook_example():
    lengths = [8, 7, 6, 5, 4]
    for n_windows, expected_sums in {2: [16, 14], 3: [11, 11, 8], 9: lengths}.items():
        assert [
            sum(lengths[n] for n in window) for window in balance(lengths, n_windows)
        ] == expected_sums


def test_adds_windows_on_overflow_and_splits_chunks_only_to_limit_padding():
    assert list(map(len, fill_windows([6, 6, 6], 10, max_padding=0.9))) == [1, 1, 1]
    assert sorted(map(len, fill_windows([6, 6, 6], 10, max_padding=0.1))) == [2, 2]


@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([0, 0.05, 0.9]))
def test_windows_contain_every_token_exactly_once(lengths, max_padding):
    windows = fill_windows(lengths, 16, max_padding)
    parts = [part for window in windows for part in window]
    packed_tokens = [
        (item, start + n) for item, start, length in parts for n in range(length)
    ]
    assert sorted(packed_tokens) == [
        (item, n) for item, size in enumerate(lengths) for n in range(size)
    ]
    assert all(0 < sum(part.length for part in window) <= 16 for window in windows)
    assert 16 * len(windows) <= max(
        sum(lengths) + 15, sum(lengths) / (1 - max_padding) + 1e-6
    )


def test_packed_sequences_round_trip_every_document(spark, corpus):
    data_dir, rows = corpus
    ids_by_doc = {doc_id: reference_token_ids(text) for doc_id, text in rows}
    chunks = queries.sequence_packing(spark, data_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) >= 0.99 * 2048 * len(sequence_lengths)


def test_packing_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [generate_text(n, n % 40) for n in range(200)])
    packed_dfs = [
        pack_documents(df, VOCABULARY, 64, batch_pieces=50)
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert rows_of(packed_dfs[0]) == rows_of(packed_dfs[1])


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for texts, n_tokens, padded_length in [(["a", "b c"], 5, 12), (["a", "b"], 4, 4)]:
        chunks_df = pack_documents(documents(spark, texts), VOCABULARY, capacity=12)
        sequence = build_padded_sequences(chunks_df, pad_id=7, capacity=12).first()
        expected = [
            *reference_token_ids(texts[0]),
            *reference_token_ids(texts[1]),
            *[7] * (padded_length - n_tokens),
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
        assert (sequence.n_tokens, sequence.offsets) == (n_tokens, [0, 2])


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    chunks_df = pack_documents(
        documents(spark, [(2, "a"), (2, "a"), (None, "a")]), VOCABULARY
    )
    assert rows_of(chunks_df.select("doc_id", "length", "offset")) == [
        (2, 2, 0),
        (2, 2, 2),
    ]
    assert pack_documents(documents(spark, []), VOCABULARY).isEmpty()
