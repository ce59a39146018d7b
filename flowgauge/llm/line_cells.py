"""MinHash LSH bucketing of similar lines, to avoid comparing all pairs.

A line's signature holds the minimum hash of its character n-grams under each of 64 permutations.
Two lines agree on a MinHash with probability equal to the Jaccard similarity of their n-grams, and
share a bucket if they agree on a whole band of three. One edit changes most n-grams of a very short
line, so short lines are also bucketed by deletion neighbourhood, which has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from hashlib import shake_128
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    bit_count,
    col,
    concat,
    encode,
    explode_outer,
    expr,
    flatten,
    least,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from flowgauge.llm.text import index_range

NGRAM_SIZE = 7
NUM_MINHASHES = 64
NUM_BANDS = 32
BAND_WIDTH = 3

# Lines up to this length lose a larger fraction of their n-grams per edit, so they get more bands.
MEDIUM_LINE_LENGTH = 50
MEDIUM_LINE_BANDS = 96

# Lines up to this length also get ``deletion_buckets``.
SHORT_LINE_LENGTH = 14

# Bits of each MinHash kept in a fingerprint (b-bit MinHash). Unrelated lines differ in about 56
# MinHashes, and lines with half their n-grams in common differ in about 28.
FINGERPRINT_BITS = 3
MAX_DIFFERING_MINHASHES = 41
BIT_PLANE_COLUMNS = [f"bit_{bit}" for bit in range(FINGERPRINT_BITS)]

# N-grams per aggregate input row, batched because a row costs far more than a comparison. With
# twice as many, the generated method is too long for the JVM to compile.
NGRAMS_PER_ROW = 24

# Permutations whose masks share this many top bits usually select the same n-gram of a row.
PERMUTATION_GROUP_BITS = 3

# A signature packs 16 bits of each MinHash, two per column, so a band reads only what it needs.
_SIGNATURE_COLUMNS = [f"minima_{n}" for n in range(NUM_MINHASHES // 2)]

# Each permutation XORs the hashes with one of these masks.
_PERMUTATION_MASKS = [
    int.from_bytes(shake_128(bytes([n])).digest(4), "big", signed=True)
    for n in range(NUM_MINHASHES)
]


def compute_minhash_signatures(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the MinHash signature columns and a compact ``fingerprint`` for each key's ``line``."""
    # A fixed-width encoding gives random access to n-grams without scanning from the start.
    padding = lit(" " * (NGRAM_SIZE - 1))
    encoded = lines.withColumn(
        "wide", encode(concat(padding, "line", padding), "UTF-32")
    )
    last_start = length("wide") - 4 * NGRAM_SIZE + 1
    starts = sequence(lit(1), last_start, lit(4 * NGRAMS_PER_ROW))

    def hash_ngram(n: int) -> Column:
        start = least(col("start") + 4 * n, last_start)
        return F.hash(substr("wide", start, lit(4 * NGRAM_SIZE))).alias(f"hash_{n}")

    def permuted_hashes_sql(mask: int) -> str:
        return ", ".join(f"hash_{n} ^ {mask}" for n in range(NGRAMS_PER_ROW))

    def minhash_sql(mask: int) -> str:
        # ``least`` is faster when its running minimum rarely changes, so put a likely minimum first.
        group_mask = _permutation_group_midpoint(mask)
        likely_min = (
            ""
            if group_mask == mask
            else f"least({permuted_hashes_sql(group_mask)}) ^ {group_mask ^ mask}, "
        )
        # Never null; ``coalesce`` marks it non-nullable, saving hundreds of null checks in codegen.
        return f"coalesce(min(least({likely_min}{permuted_hashes_sql(mask)})), 0)"

    def pack_minhashes(name: str, low_mask: int, high_mask: int) -> Column:
        return expr(
            f"{minhash_sql(low_mask)} & 65535 | {minhash_sql(high_mask)} << 16 AS {name}"
        )

    def build_bit_plane(bit: int, name: str) -> Column:
        def shifted_bits_sql(position: int, column: str) -> str:
            shift = (
                f"<< {position - bit}" if position >= bit else f">> {bit - position}"
            )
            return f"({column} & {0x10001 << bit}) {shift}"

        halves = _SIGNATURE_COLUMNS[:16], _SIGNATURE_COLUMNS[16:]
        low, high = (
            " | ".join(starmap(shifted_bits_sql, enumerate(half))) for half in halves
        )
        return expr(f"bigint({low}) & {2**32 - 1} | bigint({high}) << 32 AS {name}")

    # A generator gets its own codegen method; inlining would make the aggregate's method too long.
    fingerprint = explode_outer(
        array(struct(*starmap(build_bit_plane, enumerate(BIT_PLANE_COLUMNS))))
    )
    return (
        encoded.withColumn("start", explode_outer(starts))
        .select(*keys, *map(hash_ngram, range(NGRAMS_PER_ROW)))
        .groupBy(*keys)
        .agg(
            *map(
                pack_minhashes,
                _SIGNATURE_COLUMNS,
                _PERMUTATION_MASKS[::2],
                _PERMUTATION_MASKS[1::2],
            )
        )
        .withColumn("fingerprint", fingerprint)
    )


def are_fingerprints_similar(
    left: Column, right: Column, max_differing: int = MAX_DIFFERING_MINHASHES
) -> Column:
    """Check whether two fingerprints agree on enough MinHashes to rule out a chance collision."""
    plane_diffs = (left[plane].bitwiseXOR(right[plane]) for plane in BIT_PLANE_COLUMNS)
    return (
        bit_count(reduce(lambda acc, diff: acc.bitwiseOR(diff), plane_diffs))
        <= max_differing
    )


def band_buckets(bands: Iterable[int]) -> Column:
    """Return a signature's LSH bucket for each band. Each round of ``NUM_BANDS`` has its own stride."""

    def unpack_minhash(index: int) -> Column:
        return expr(f"{_SIGNATURE_COLUMNS[index // 2]} >> {index % 2 * 16} & 65535")

    def hash_band(band: int) -> Column:
        round_index = band // NUM_BANDS
        start = band * NUM_MINHASHES // NUM_BANDS + round_index
        stride = 2 * round_index + 1
        indices = ((start + n * stride) % NUM_MINHASHES for n in range(BAND_WIDTH))
        return xxhash64(lit(band), *map(unpack_minhash, indices))

    return array(*map(hash_band, bands))


def deletion_buckets(line: Column, max_edits: Column) -> Column:
    """Return a bucket for each string formed by deleting up to ``max_edits`` characters of ``line``."""

    def generate_single_deletions(text: Column) -> Column:
        def delete_char_at(n: Column) -> Column:
            return concat(F.left(text, n), substr(text, n + 2))

        return transform(index_range(length(text)), delete_char_at)

    def expand_deletions(texts: Column, _: Column) -> Column:
        return array_union(texts, flatten(transform(texts, generate_single_deletions)))

    neighbourhood = aggregate(index_range(max_edits), array(line), expand_deletions)
    return transform(neighbourhood, lambda text: xxhash64(text))


def _permutation_group_midpoint(mask: int) -> int:
    """Return the median mask of a permutation group. Spark evaluates its minimum once per group."""
    group_masks = sorted(
        other
        for other in _PERMUTATION_MASKS
        if (other ^ mask) >> (32 - PERMUTATION_GROUP_BITS) == 0
    )
    return group_masks[len(group_masks) // 2]
