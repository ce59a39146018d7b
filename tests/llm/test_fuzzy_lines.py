"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

from itertools import combinations
from random import Random
from time import monotonic

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    encode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    split,
    substr,
    transform,
)

from flowgauge.llm import line_cells
from flowgauge.llm.fuzzy_lines import are_similar, dedup_lines
from flowgauge.llm.text import normalize_text
from flowgauge.operators.frames import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    reference_components,
    make_edge_case_rows,
    generate_text,
    replaced,
    has_python_operator,
    terms,
)
from tests.support import get_physical_plan


def edit_distance(a: str, b: str) -> int:
    chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for n, char in enumerate(a, 1):
        row = np.append(n, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_similar(a: str, b: str, percent: int) -> bool:
    max_edits = (100 - percent) * max(len(a), len(b)) // 100
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


def reference_deduplicate_lines(rows, percent):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate((text or "").split("\n")):
            if terms(line):
                first_seen.setdefault(" ".join(terms(line)), (doc_id, line_no))
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_similar(a, b, percent)
    ]
    assert len(edges) > 50
    roots = set(reference_components(list(first_seen.values()), edges).values())
    for doc_id, text in rows:
        lines = enumerate((text or "").split("\n"))
        retained = (
            line
            for line_no, line in lines
            if (doc_id, line_no) in roots or not terms(line)
        )
        yield doc_id, text and "\n".join(retained)


def test_partitioned_clusters_match_brute_force_without_python_udfs(spark, step_plans):
    random, lines = Random(0), []
    for seed, n_words in enumerate([9, 21, 41]):
        original = generate_text(seed, n_words)
        for _ in range(70):
            indices = random.sample(range(n_words), random.choice([0, 1, 1, 2, 3]))
            lines.append(
                replaced(
                    original, *indices, word=random.choice(["", "new", "two more"])
                )
            )
        # Lines with reordered words share many n-grams but are not duplicates.
        lines += [" ".join(random.sample(original.split(), n_words)) for _ in range(8)]
    random.shuffle(lines)
    rows = [*((n, "\n".join(lines[n::60])) for n in range(60)), *make_edge_case_rows()]
    deduped_df = dedup_lines(documents(spark, rows), min_similarity=0.9, part_size=7)
    assert collect_by_doc_id(deduped_df, "text") == dict(
        reference_deduplicate_lines(rows, 90)
    )
    assert not has_python_operator(*step_plans, get_physical_plan(deduped_df))


def test_shuffle_size_scales_linearly_for_lines_sharing_a_passage(spark, step_shuffles):
    passage, peak_bytes = generate_text(0, 12), []
    for n_lines in (100, 500):
        lines = [f"{passage} {generate_text(n + 1, 7)}" for n in range(n_lines)]
        docs_df = documents(spark, [*lines, replaced(lines[0], 15)])
        removed = collect_by_doc_id(dedup_lines(docs_df), "n_removed")
        assert {n for n in removed if removed[n]} == {n_lines}
        peak_bytes.append(max(step_shuffles))
    assert peak_bytes[1] < 7 * peak_bytes[0], peak_bytes


def with_other_words(random: Random, line: str) -> str:
    n_words = len(line.split())
    for index in random.sample(range(n_words), random.randint(1, max(n_words // 5, 1))):
        replacement = generate_text(random.getrandbits(32), random.choice([0, 1, 1, 2]))
        line = replaced(line, index, word=replacement)
    return " ".join(line.split())


def with_typos(random: Random, line: str) -> str:
    indices = random.sample(range(len(line)), random.randint(1, len(line) // 15))
    return "".join("x" if n in indices else char for n, char in enumerate(line))


@pytest.mark.parametrize("altered", [with_other_words, with_typos])
def test_defaults_reach_90_percent_recall_at_every_line_length(spark, altered):
    # The lines and the edits applied to their copies are synthetic.
    random, sizes = Random(0), [4, 8, 20, 60]
    originals = [generate_text(n, sizes[n % 4]) for n in range(600)]
    pairs = [(line, altered(random, line)) for line in originals]
    removed = collect_by_doc_id(
        dedup_lines(documents(spark, map("\n".join, pairs))), "n_removed"
    )
    similar_ids = {n for n, pair in enumerate(pairs) if is_similar(*pair, 80)}
    assert {n for n in removed if removed[n]} <= similar_ids
    for size in sizes:
        assert (
            np.mean([removed[n] for n in similar_ids if sizes[n % 4] == size]) >= 0.9
        ), size


def test_very_short_lines_match_brute_force(spark):
    random = Random(0)
    rows = [
        (n, "".join(random.choices("abé", k=random.randint(3, 14)))) for n in range(300)
    ]
    assert collect_by_doc_id(dedup_lines(documents(spark, rows)), "text") == dict(
        reference_deduplicate_lines(rows, 80)
    )


def test_keeps_first_occurrence_and_all_lines_without_terms(spark):
    long_line = generate_text(1, 20_000)
    rows = [
        (7, f"Read more!\n\n***\nread  MORE\n{long_line}"),
        (3, "***\nOnly here\nRead more"),
    ]
    rows += [
        (9, replaced(long_line, 5, 19_000)),
        (10, long_line.replace(" ", " added ", 1)),
    ]
    assert collect_by_doc_id(
        dedup_lines(documents(spark, rows)), "text", "n_lines", "n_removed"
    ) == {
        3: ("***\nOnly here\nRead more", 2, 0),
        7: (f"\n***\n{long_line}", 3, 2),
        9: ("", 1, 1),
        10: ("", 1, 1),
    }


def test_similarity_fast_paths_match_reference(spark):
    random = Random(0)
    lines = [
        random.choices(["a", "ab", "b", "é😀"], k=random.randint(1, 7))
        for _ in range(45)
    ]
    pairs_df = create_local_df(
        spark, list(combinations(lines, 2)), "a array<string>, b array<string>"
    )
    for a, b, actual in pairs_df.withColumn(
        "v", are_similar(col("a"), col("b"), 0.6)
    ).collect():
        assert actual == is_similar(" ".join(a), " ".join(b), 60), (a, b)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(2, "a\na"), (2, "a\na"), (3, "a\nb"), (None, "a")]
    deduped_df = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert sorted(deduped_df.collect()) == [(2, "a"), (2, "a"), (3, "b")]
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_shuffle_size_per_step_is_bounded_relative_to_input(
    spark, step_shuffles, monkeypatch
):
    monkeypatch.setattr("flowgauge.llm.fuzzy_lines.MIN_STEP_BYTES", 1)
    originals = [generate_text(n, 60) for n in range(1500)]
    near_duplicates = [replaced(line, 30) for line in originals[:250]]
    lines = [*originals, *near_duplicates]
    removed = collect_by_doc_id(dedup_lines(documents(spark, lines)), "n_removed")
    assert removed == {n: int(n >= len(originals)) for n in range(len(lines))}
    assert 0 < max(step_shuffles) < 1.5 * sum(map(len, lines))


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_step_shuffles_the_full_text(spark, step_shuffles, no_broadcasts):
    originals = [generate_text(n, 1000) for n in range(400)]
    lines = [*originals, *(replaced(line, 30) for line in originals[:20])]
    removed = collect_by_doc_id(dedup_lines(documents(spark, lines)), "n_removed")
    assert removed == {n: int(n >= len(originals)) for n in range(len(lines))}
    assert 0 < max(step_shuffles) < 0.8 * sum(map(len, lines))


def test_similarity_skips_full_edit_distance_for_long_line_with_insertion(spark):
    line = generate_text(0, 20_000)
    pair_df = create_local_df(
        spark,
        [(line, replaced(line, 9, word=generate_text(1, 300)))],
        "a string, b string",
    )
    result_df = pair_df.select(are_similar(split("a", " "), split("b", " "), 0.8))
    pair_df.collect()
    start_time = monotonic()
    assert result_df.collect() == [(True,)]
    assert monotonic() - start_time < 10


def test_similarity_matches_reference_above_and_below_threshold(spark):
    # The lines and the edits applied to their copies are synthetic.
    random, pairs = Random(0), []
    for seed in range(400):
        line = edited = (
            generate_text(seed, random.randint(5, 70))
            .replace("e", "é")
            .replace("k", "😀")
        )
        for _ in range(random.randint(1, 8)):
            start = random.randrange(len(edited) + 1)
            n_deleted = random.choice([0, 1, 5, 25])
            insertion = random.choice(["", "è", generate_text(-seed - 1, 3), line[:20]])
            edited = edited[:start] + insertion + edited[start + n_deleted :]
        pairs += [(line, edited), (edited, line)] if edited else []
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    results = pairs_df.withColumn("v", are_similar(col("a"), col("b"), 0.8)).collect()
    assert 0.3 < np.mean([row.v for row in results]) < 0.7
    for a, b, actual in results:
        assert actual == is_similar(a, b, 80), (a, b)


def test_similarity_skips_common_prefix_and_suffix_when_rejecting_long_lines(spark):
    prefix = generate_text(0, 25_000)
    suffix = generate_text(1, 25_000)
    lines = tuple(f"{prefix} {generate_text(seed, 1500)} {suffix}" for seed in (2, 3))
    pair_df = create_local_df(spark, [lines], "a string, b string")
    result_df = pair_df.select(are_similar(col("a"), col("b"), 0.99))
    pair_df.collect()
    start_time = monotonic()
    assert result_df.collect() == [(False,)]
    assert monotonic() - start_time < 10


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_similarity_bounds_match_levenshtein_for_shared_substrings_and_bytes(
    spark, percent
):
    # The texts are synthetic. Some characters share leading or trailing UTF-8 bytes.
    random, pairs = Random(0), []
    for seed in range(1500):
        alphabet = random.choice(["ab", "éè©", "😀😁🙀語", "aeioubdklmnrst "])
        passage = random.choice(
            [generate_text(seed, 20), alphabet * (140 // len(alphabet))]
        )
        sizes = random.choices([0, 0, 1, 4, 15, 25, 40, 60, 400], k=4)
        affixes = ["".join(random.choices(alphabet, k=size)) for size in sizes]
        pair = affixes[0] + passage + affixes[1], affixes[2] + passage + affixes[3]
        common_affix = random.choice(["", alphabet, passage])
        pairs.append(tuple(common_affix + text + common_affix for text in pair))
    max_edits = floor((100 - percent) * greatest(length("a"), length("b")) / 100)
    predicates = {
        "plain": levenshtein("a", "b") <= max_edits,
        "bounded": are_similar(col("a"), col("b"), percent / 100),
    }
    results = (
        create_local_df(spark, pairs, "a string, b string")
        .withColumns(predicates)
        .collect()
    )
    assert {row.plain for row in results} == {True, False}
    assert [row for row in results if row.bounded != row.plain] == []


def test_normalize_text_joins_terms_with_single_spaces(spark):
    random = Random(0)
    texts = ["".join(random.choices("aZ7É²語😀   ,.\t", k=n % 30)) for n in range(600)]
    texts += [None, "aé " * 50_000, " " * 200_000 + "!"]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    for text, normalized in df.select("text", normalize_text("text")).collect():
        assert normalized == " ".join(terms(text))


def test_deduplicates_punctuation_variants_when_no_edits_are_allowed(spark):
    lines = ["ok", generate_text(0, 5), generate_text(1, 30)]
    texts = ["\n".join(line + "!" * n for line in lines) for n in range(12)]
    removed = collect_by_doc_id(
        dedup_lines(documents(spark, texts), min_similarity=1.0), "n_removed"
    )
    assert removed == {n: 3 if n else 0 for n in range(12)}


def test_line_buckets_are_aggregated_only_after_the_shuffle(spark, step_plans):
    dedup_lines(documents(spark, [generate_text(0, 20)]))
    nodes = "\n".join(step_plans).splitlines()
    parents = [
        parent
        for parent, node in zip(nodes, nodes[1:])
        if "partial_collect_set" in node
    ]
    assert parents
    assert not any("Exchange" in parent for parent in parents)


def test_minhash_signature_holds_minimum_hash_per_permutation(spark):
    lines = [("a",), ("é😀語",), *((generate_text(n, n * n),) for n in range(1, 12))]
    df = create_local_df(spark, lines, "line string")
    padding = lit(" " * (line_cells.NGRAM_SIZE - 1))

    def hash_ngram(start):
        ngram = substr(
            concat(padding, "line", padding), start, lit(line_cells.NGRAM_SIZE)
        )
        return F.hash(encode(ngram, "UTF-32"))

    starts = sequence(lit(1), length("line") + length(padding))
    hashes = dict(df.select("line", transform(starts, hash_ngram)).collect())
    signatures = (
        line_cells.compute_minhash_signatures(df, ["line"])
        .drop("fingerprint")
        .collect()
    )
    assert len(signatures) == len(lines)
    for line, *packed in signatures:
        min_hashes = [
            min(h ^ mask for h in hashes[line])
            for mask in line_cells._PERMUTATION_MASKS
        ]
        unpacked = [
            hash_pair >> shift & 65535 for hash_pair in packed for shift in (0, 16)
        ]
        assert unpacked == [h & 65535 for h in min_hashes]


def test_normalize_text_keeps_only_alphanumerics_from_latin_1(spark):
    df = create_local_df(spark, [(f"a{chr(n)}b",) for n in range(256)], "text string")
    for text, normalized in df.select("text", normalize_text("text")).collect():
        assert normalized == " ".join(terms(text))
