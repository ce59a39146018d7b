"""Substring deduplication: find all repeated word sequences and remove the later occurrences.

A single automaton of a large corpus's repeated passages would not fit on an executor, and scanning
the corpus once per shard would take quadratic time. Instead, text is shuffled to the automata:

1. A window's *anchor* is the minimum hash of its n-grams (its minimizer). Equal windows have equal
   anchors, and consecutive windows sharing an anchor form a *segment* of their document.
2. Anchors are counted across the corpus. A segment with a unique anchor cannot have a match.
3. The remaining segments are deduplicated and partitioned by anchor. Each shard finds its repeated
   windows by exact word comparison, compiles them into an Aho-Corasick automaton, and scans its
   segments with it.
4. Matches are joined back, on a 128-bit digest, to every document that contains the segment.

Anchors only determine partitioning. Window equality is always checked on the words themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    inline,
    size,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flowgauge.llm.corpus import DOC_KEY_COLUMNS, to_versioned_corpus
from flowgauge.llm.salting import explode_salts, add_salt, collect_salt_bitmask
from flowgauge.llm.steps import StepStore, materialize_result
from flowgauge.llm.tasks import map_rows
from flowgauge.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    covered_positions,
    extract_matches,
    empty_if_null,
    remove_positions,
)

# N-gram length as a fraction of the window size. Longer n-grams produce more, shorter segments,
# while shorter n-grams repeat more often by chance.
PHRASE_SHARE = 0.4

# An anchor with more segments than this is split, unless nearly all of them are identical.
HOT_ANCHOR_THRESHOLD = 4096

# Sample one in this many distinct segments (is_witness) to detect high-cardinality anchors.
SKEW_SAMPLE_INTERVAL = 1024

# The automaton scans a node's children linearly, so small shards are fastest.
SEGMENTS_PER_SHARD = 24

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT_INDEX_SCHEMA = """doc_id bigint, version bigint, first array<int>, last array<int>, anchor array<bigint>,
    is_witness array<boolean>"""
_SEGMENT_WORDS_SCHEMA = "doc_id bigint, version bigint, start int, route bigint, words binary, digest binary"
_MATCHES_SCHEMA = """route bigint, digest binary, salts bigint, offsets array<int>, originals array<int>,
    earliest struct<doc_id: bigint, version: bigint, start: int>"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, skew_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove from each document the words covered by a window that also occurs earlier.

    Earlier means a smaller ``doc_id`` or an earlier position in the same text, always evaluated on
    the input. Returns the deduplicated ``text``, ``n_words`` and ``n_removed``. Each word is removed
    together with its trailing whitespace.

    Null, empty and short texts are returned unchanged. Duplicate rows count as one document and
    each get its result. Rows without ``doc_id`` are dropped, and empty input returns no rows.
    ``skew_threshold`` affects only how work is distributed, never the result.
    """
    corpus = to_versioned_corpus(docs)
    with StepStore(docs.sparkSession) as store:
        # All windows in a segment overlap, so the first and last cover those in between.
        boundary_offsets = array_distinct(array(array_min("later"), array_max("later")))
        duplicate_starts = materialize_result(
            _locate_repeated_windows(corpus, window, skew_threshold, store)
            .withColumn("offset", explode(boundary_offsets))
            .where(col("offset").isNotNull())
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(collect_list(col("start") + col("offset")).alias("later"))
        )
    text, removed = col("text"), col("removed")
    deduped_text = concat_ws("", remove_positions(col("spaced_words"), removed))
    return (
        corpus.join(duplicate_starts, DOC_KEY_COLUMNS, "left")
        .withColumn(
            "spaced_words",
            extract_matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        )
        .withColumn("removed", covered_positions(empty_if_null("later"), window))
        .select(
            *DOC_KEY_COLUMNS,
            when(size(removed) > 0, deduped_text).otherwise(text).alias("text"),
            "attributes",
            size("spaced_words").cast("long").alias("n_words"),
            size(removed).cast("long").alias("n_removed"),
        )
    )


def find_repeated_windows(
    docs: DataFrame, window: int = 20, skew_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return each occurrence of a repeated window: ``doc_id``, ``start`` word and ``is_first``.

    Edge cases are handled as in ``remove_repeated_passages``; duplicate rows are reported once.
    """
    with StepStore(docs.sparkSession) as store:
        matches = _locate_repeated_windows(
            to_versioned_corpus(docs), window, skew_threshold, store
        )
        start = (col("start") + col("offset")).alias("start")
        is_first = (~array_contains("later", col("offset"))).alias("is_first")
        occurrences = matches.withColumn("offset", explode("offsets"))
        return materialize_result(
            occurrences.select(*DOC_KEY_COLUMNS, start, is_first).distinct()
        )


def _locate_repeated_windows(
    corpus: DataFrame, window: int, skew_threshold: int, store: StepStore
) -> DataFrame:
    """Return each segment's ``start``, repeated window ``offsets`` and ``later`` (non-first) offsets."""
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    texts = corpus.select(*DOC_KEY_COLUMNS, col("text").cast("binary")).where(
        col("text").isNotNull()
    )
    with StepStore(store.spark) as index_store:
        segment_index = index_store.keep(
            map_rows(texts, partial(_index_segments, window), _SEGMENT_INDEX_SCHEMA)
        )
        candidates = store.keep(
            _filter_by_repeated_anchors(segment_index, skew_threshold)
        )
    extracted = map_rows(
        texts.join(candidates, DOC_KEY_COLUMNS),
        partial(_extract_segments, window),
        _SEGMENT_WORDS_SCHEMA,
    )
    segments = add_salt(store.keep(extracted), "doc_id")

    location = struct(*DOC_KEY_COLUMNS, "start")
    distinct_segments = (
        segments.groupBy("route", "digest", "words")
        .agg(
            F.min(location).alias("first"),
            F.max(location).alias("last"),
            collect_salt_bitmask(),
        )
        .withColumn("recurs", col("first") < col("last"))
        .repartition("route")
        .sortWithinPartitions("route")
        .select("route", "words", "recurs", "digest", "salts", "first.*")
    )
    matches = store.keep(
        map_rows(distinct_segments, partial(_match_shards, window), _MATCHES_SCHEMA)
    )

    first_offsets = empty_if_null(when(location == col("earliest"), col("originals")))
    later_offsets = array_except("offsets", first_offsets).alias("later")
    matched_segments = segments.join(
        explode_salts(matches), ["route", "digest", "salt"]
    )
    # A document's segments are spread across partitions, so map-side aggregation would not help.
    return matched_segments.select(
        *DOC_KEY_COLUMNS, "start", "offsets", later_offsets
    ).repartition(*DOC_KEY_COLUMNS)


def _filter_by_repeated_anchors(
    segment_index: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return per-document arrays describing the segments whose anchor occurs more than once."""
    segment_columns = inline(arrays_zip("first", "last", "anchor", "is_witness"))
    segments = add_salt(
        segment_index.select(*DOC_KEY_COLUMNS, segment_columns), "doc_id"
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            bool_or("is_witness").alias("varies"),
            collect_salt_bitmask(),
        )
        .where("n > 1")
        .select(
            "anchor",
            "salts",
            (col("varies") & (col("n") > skew_threshold)).alias("is_crowded"),
        )
    )
    fields = ["first", "last", "anchor", "is_crowded"]
    candidate_set = collect_set(struct(*fields)).alias("wanted")
    candidates = segments.join(explode_salts(repeated_anchors), ["anchor", "salt"])
    grouped = (
        candidates.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(candidate_set)
    )
    return grouped.select(*DOC_KEY_COLUMNS, *(f"wanted.{name}" for name in fields))


def _index_segments(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each text, yield every segment's first and last window start, anchor and sample flag."""
    ngram_size = ceil(PHRASE_SHARE * window)
    ngrams_per_window = window - ngram_size + 1
    weights = np.cumprod(np.full(ngram_size, _HASH_MULTIPLIER))
    for doc_id, version, text in rows:
        if len(words := text.split()) < window:
            continue
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        ngram_hashes = np.correlate(word_hashes, weights)
        min_positions = sliding_window_view(ngram_hashes, ngrams_per_window).argmin(
            axis=1
        )
        min_positions += np.arange(len(min_positions))
        boundaries = np.nonzero(min_positions[1:] != min_positions[:-1])[0]
        first = np.concatenate(([0], boundaries + 1))
        last = np.concatenate((boundaries, [len(min_positions) - 1]))
        prefix_sums = ngram_hashes.cumsum()
        segment_hashes = (
            prefix_sums[last + ngrams_per_window - 1]
            - prefix_sums[first]
            + ngram_hashes[first]
        )
        anchors = ngram_hashes[min_positions[first]].view(np.int64)
        bounds = first.astype(np.int32), last.astype(np.int32)
        yield doc_id, version, *bounds, anchors, segment_hashes < 2**64 // SKEW_SAMPLE_INTERVAL


def _extract_segments(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each segment's words. Segments with a hot anchor are routed as individual windows."""
    for doc_id, version, text, first_starts, last_starts, anchors, hot_flags in rows:
        words = text.split()
        for first, last, anchor, is_hot in sorted(
            zip(first_starts, last_starts, anchors, hot_flags)
        ):
            for start in range(first, last + 1) if is_hot else (first,):
                segment_text = b" ".join(
                    words[start : (start if is_hot else last) + window]
                )
                partition_key = (
                    xxh3_64_intdigest(segment_text) >> 1 if is_hot else anchor
                )
                yield doc_id, version, start, partition_key, segment_text, xxh3_128_digest(
                    segment_text
                )


class _RoutedSegment(NamedTuple):
    """A distinct segment and the location of its first occurrence."""

    route: int
    words: bytes
    recurs: bool
    digest: bytes
    salts: int
    doc_id: int
    version: int
    start: int


def _match_shards(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    shard: list[_RoutedSegment] = []
    for _, segments in groupby(
        map(_RoutedSegment._make, rows), key=lambda segment: segment.route
    ):
        shard += segments
        if len(shard) >= SEGMENTS_PER_SHARD:
            yield from _match_shard(shard, window)
            shard = []
    yield from _match_shard(shard, window)


def _match_shard(shard: list[_RoutedSegment], window: int) -> Iterator[tuple]:
    """Yield each segment's repeated window offsets, and the subset that are first occurrences."""
    shard.sort(key=attrgetter("doc_id", "version", "start"))
    word_to_char = defaultdict(map(chr, count(1)).__next__)
    encoded_segments = [
        "".join(map(word_to_char.__getitem__, segment.words.split()))
        for segment in shard
    ]
    duplicates = [
        encoded for segment, encoded in zip(shard, encoded_segments) if segment.recurs
    ]
    automaton = _build_automaton(encoded_segments + duplicates, window)
    if not len(automaton):
        return

    seen: set[int] = set()
    for segment, encoded in zip(shard, encoded_segments):
        offsets, first_offsets = [], []
        for end, pattern_id in automaton.iter(encoded):
            offsets.append(end - window + 1)
            if pattern_id not in seen:
                seen.add(pattern_id)
                first_offsets.append(offsets[-1])
        if offsets:
            location = segment.doc_id, segment.version, segment.start
            yield segment.route, segment.digest, segment.salts, offsets, first_offsets, location


def _build_automaton(encoded_segments: list[str], window: int) -> ahocorasick.Automaton:
    """Build an automaton of the windows that occur at least twice. Each character encodes a word."""
    windows = [
        text[i : i + window]
        for text in encoded_segments
        for i in range(len(text) - window + 1)
    ]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, (pattern, frequency) in enumerate(Counter(windows).items()):
        if frequency > 1:
            automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return automaton
