"""Near-duplicate document detection using SimHash, with pivot distance tables to find close pairs.

By the triangle inequality, fingerprints within Hamming distance ``k`` have distances to any
reference fingerprint, or pivot, that differ by at most ``k``. A table of distances to many pivots
therefore prunes nearly every pair, and the remaining candidates are verified by exact distance.

The table prunes pairs but cannot partition a corpus across executors: pivot distances cluster around
32, so a grid on them would leave a constant fraction of all pairs to compare. Distinct fingerprints
are therefore first bucketed so that close pairs always share a bucket, each with its own table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from flowgauge.functions.text import ascii_lower
from flowgauge.llm.corpus import DOC_KEY_COLUMNS, to_versioned_corpus, max_rows_per_id
from flowgauge.llm.fingerprints import (
    BUCKET_COLUMNS,
    build_block_masks,
    assign_buckets,
    simhash,
)
from flowgauge.llm.salting import explode_salts, add_salt, collect_salt_bitmask
from flowgauge.llm.steps import StepStore, materialize_result
from flowgauge.llm.tasks import map_rows
from flowgauge.llm.text import index_range, let, ngram_at, split_words
from flowgauge.operators.graphs import connected_components
from flowgauge.operators.joins import prepare_for_skew_join

# The choice of pivots never changes the result. About one unrelated pair in a million passes these.
PIVOTS = np.random.default_rng(0).integers(0, 2**64, size=32, dtype=np.uint64)

# Lane width of a document's packed SimHash vote counters, enough for 32,767 shingles.
DOCUMENT_LANE_BITS = 16

# Larger buckets are split into parts of about this size. Each pair of parts is one tile of work.
PART_SIZE = 768


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint``, ``component_id`` and ``is_representative`` flag.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. The lowest
    ``doc_id`` in each connected component is its ID and its representative.

    A text shorter than a shingle is treated as one shingle. Null and empty texts have fingerprint
    zero and are linked as usual. Duplicate rows are reported once, rows without ``doc_id`` are
    dropped, and empty input returns no rows. ``part_size`` affects only how the work is
    partitioned, never the result.
    """
    with StepStore(docs.sparkSession) as steps:
        members = add_salt(
            steps.keep(compute_document_fingerprints(docs, shingle_words)), "doc_id"
        )
        min_doc_key = F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        fingerprints = steps.keep(
            members.groupBy("fingerprint").agg(min_doc_key, collect_salt_bitmask())
        )
        edges = link_similar_fingerprints(
            fingerprints.select("fingerprint"), max_distance, part_size
        )
        labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
        representatives = (
            labels.join(fingerprints, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("leader"))
        )
        labelled = fingerprints.join(
            labels.join(prepare_for_skew_join(representatives), "component"),
            "fingerprint",
            "left",
        )
        representative = coalesce("leader", "first")
        return materialize_result(
            members.join(explode_salts(labelled), ["fingerprint", "salt"]).select(
                *DOC_KEY_COLUMNS,
                "fingerprint",
                representative["doc_id"].alias("component_id"),
                (representative == struct(*DOC_KEY_COLUMNS)).alias("is_representative"),
            )
        )


def compute_document_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash from the XXH64 hashes of all its ASCII-lowercased shingles."""

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(
            index_range(n_shingles),
            lambda start: xxhash64(ngram_at(words, start, shingle_words)),
        )

    corpus = to_versioned_corpus(docs).withColumn(
        "hashes", let(split_words(ascii_lower("text")), hash_shingles)
    )
    return simhash(corpus, DOC_KEY_COLUMNS, max_rows_per_id(corpus), DOCUMENT_LANE_BITS)


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return edges (``node``, ``target``) with the same connected components as all close pairs.

    Each tile emits a spanning forest of its pairs, avoiding quadratic output for dense groups.
    """
    buckets = assign_buckets(
        distinct_fingerprints,
        build_block_masks(max_distance, distinct_fingerprints.count()),
    )
    buckets = add_salt(buckets, "fingerprint")
    n_parts = ceil(count("*") / part_size).cast("int").alias("n_parts")
    sizes = buckets.groupBy(*BUCKET_COLUMNS).agg(
        n_parts, collect_salt_bitmask(), count("*").alias("members")
    )
    tile_keys = [*BUCKET_COLUMNS, "low_part", "high_part"]
    tiles = (
        buckets.join(
            explode_salts(sizes.where("members > 1")), [*BUCKET_COLUMNS, "salt"]
        )
        .withColumn("part", pmod(F.hash("fingerprint"), "n_parts"))
        .withColumn("other_part", explode(index_range(col("n_parts"))))
        .withColumn("low_part", least("part", "other_part"))
        .withColumn("high_part", greatest("part", "other_part"))
        .select(*tile_keys, "part", "fingerprint")
    )
    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "fingerprint"
    )
    return map_rows(
        sorted_tiles, partial(_link_tiles, max_distance), "node bigint, target bigint"
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every pivot (rows) to every fingerprint (columns)."""
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple:
    """Return the column index pairs whose pivot distances all differ by at most ``max_distance``."""
    return np.nonzero(
        np.abs(left[:, :, None] - right[:, None, :]).max(axis=0) <= max_distance
    )


def _link_tiles(max_distance: int, rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    for (*_, low_part, high_part), members in groupby(rows, key=lambda row: row[:-2]):
        parts, fingerprints = np.array([row[-2:] for row in members], dtype=np.int64).T
        bits = fingerprints.astype(np.uint64)
        pivot_distances = compute_pivot_distances(bits)
        low = np.flatnonzero(parts == low_part)
        high = np.flatnonzero(parts == high_part)
        low_matches, high_matches = find_candidate_pairs(
            pivot_distances[:, low], pivot_distances[:, high], max_distance
        )
        left, right = low[low_matches], high[high_matches]
        verified = (left != right) & (
            np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        )
        roots = _find_component_roots(len(bits), left[verified], right[verified])
        is_non_root = roots != np.arange(len(bits))
        yield from zip(
            fingerprints[is_non_root].tolist(),
            fingerprints[roots[is_non_root]].tolist(),
        )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
