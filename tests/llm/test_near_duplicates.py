"""Test SimHash near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from flowgauge.llm import fingerprints, queries
from flowgauge.llm.fingerprints import build_block_masks
from flowgauge.llm.near_duplicates import (
    link_similar_fingerprints,
    near_duplicate_groups,
    compute_pivot_distances,
    find_candidate_pairs,
)
from flowgauge.operators.frames import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    reference_components,
    make_edge_case_rows,
    generate_text,
    replaced,
    simhash,
    words,
)


def reference_duplicate_groups(rows):
    hashes = {}
    for doc_id, text, *_ in rows:
        tokens = words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - 3, min(len(tokens), 1)))
        hashes[doc_id] = simhash(" ".join(tokens[n : n + 4]) for n in starts)
    edges = (
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    )
    components = reference_components(list(hashes), edges)
    return {n: (f"{hashes[n]:016x}", components[n], components[n] == n) for n in hashes}


def test_query_matches_brute_force_on_sample_and_edge_case_rows(
    spark, sample_rows, tmp_path
):
    variants = [
        (5000 + n, replaced(generate_text(1, 400), n, 2 * n)) for n in range(150)
    ]
    rows = [
        *sample_rows,
        *variants,
        *make_edge_case_rows(),
        (-1, "A b É"),
        (-2, "a B É"),
        (-3, "a b é"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    groups_df = queries.simhash_groups(spark, str(tmp_path))
    assert collect_by_doc_id(
        groups_df, "fingerprint", "component_id", "is_representative"
    ) == reference_duplicate_groups(rows)


def test_tiling_skewed_bucket_preserves_components_without_emitting_all_pairs(spark):
    random = Random(0)
    skewed_hashes = {
        sum(1 << bit for bit in random.sample(range(30), 5)) for _ in range(600)
    }
    chained_hashes = {-(1 << 4 * n) for n in range(1, 9)}
    hashes = sorted(skewed_hashes | chained_hashes | {0b11111 << 50, 0})
    df = create_local_df(spark, [(value,) for value in hashes], "fingerprint bigint")
    edges = link_similar_fingerprints(df, 4, part_size=100).collect()
    all_edges = [
        (a, b) for a, b in combinations(hashes, 2) if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert reference_components(hashes, edges) == reference_components(
        hashes, all_edges
    )
    assert len(edges) < len(all_edges)


@pytest.mark.parametrize("lane_bits, copies", [(13, 1), (13, 2), (16, 1)])
def test_simhash_matches_reference_around_lane_overflow_boundaries(
    spark, lane_bits, copies
):
    sizes = [0, 1, 2, 1023, 1024, 2047, 2048, 32767, 32768]
    texts = [
        [str(n % n_unique) for n in range(size)]
        for size in sizes
        for n_unique in (1, 2, 999)
    ]
    df = create_local_df(
        spark, list(enumerate(texts)) * copies, "doc_id int, words array<string>"
    )
    hashed_df = df.selectExpr(
        "doc_id", "transform(words, word -> xxhash64(word)) AS hashes"
    )
    actual = collect_by_doc_id(
        fingerprints.simhash(hashed_df, ["doc_id"], copies, lane_bits), "fingerprint"
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == list(map(simhash, texts))


def test_pivot_filter_keeps_all_similar_pairs_and_prunes_unrelated_pairs():
    random = np.random.default_rng(1)
    hashes = random.integers(0, 2**64, 500, dtype=np.uint64)
    flips = np.bitwise_or.reduce(
        np.uint64(1) << random.integers(0, 64, (4, 500), dtype=np.uint64)
    )
    left, right = find_candidate_pairs(
        compute_pivot_distances(hashes), compute_pivot_distances(hashes ^ flips), 4
    )
    assert (left == right).sum() == 500
    assert (left != right).sum() < 25


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_at_least_one_block_mask_excludes_differing_bits_at_every_corpus_size(
    n_fingerprints,
):
    masks = build_block_masks(4, n_fingerprints)
    random = Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in random.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 50)
    rows = [(2, text), (2, text), (3, text), (3, generate_text(2, 50)), (None, text)]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert sorted(
        groups_df.select("doc_id", "component_id", "is_representative").collect()
    ) == [
        (2, 2, True),
        (3, 2, False),
        (3, 3, True),
    ]
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
