"""64-bit SimHash fingerprints and bucketing that guarantees similar fingerprints share a bucket."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    when,
)

SIMHASH_BITS = 64

# The high-cardinality column comes first because Spark sorts fastest on the leading column.
BUCKET_COLUMNS = ["masked", "mask_no"]

# Use more blocks once a fingerprint's expected random collisions per bucket exceed this value.
TARGET_RANDOM_COLLISIONS = 64


def simhash(
    texts: DataFrame, keys: Sequence[str], max_copies: int, lane_bits: int
) -> DataFrame:
    """Compute each key's ``fingerprint`` as the bitwise majority of its ``hashes``; zero if none.

    Up to ``max_copies`` duplicate rows may share a key. Each sum packs several per-bit counters into
    lanes of ``lane_bits`` bits and runs in generated code. Narrower lanes need fewer sums. Arrays
    that could overflow a lane use a slower but equivalent higher-order function with 32-bit lanes.
    """
    hashes = col("hashes")
    highest_lane_bits = SIMHASH_BITS % lane_bits or lane_bits
    fits_in_lanes = size(hashes) < 2 ** (highest_lane_bits - 1) / max_copies

    def sum_over_array(extract_bits: Callable[[Column], Column]) -> Column:
        return aggregate(
            hashes, lit(0).cast("long"), lambda acc, x: acc + extract_bits(x)
        )

    def sum_over_rows(extract_bits: Callable[[Column], Column]) -> Column:
        return F.sum(extract_bits(col("hashed")))

    exploded_hashes = texts.select(
        *keys,
        when(~fits_in_lanes, _majority_bits(sum_over_array, size(hashes), 32))
        .otherwise(0)
        .alias("if_long"),
        when(fits_in_lanes, hashes).alias("hashes"),
    ).withColumn("hashed", explode_outer("hashes"))
    fingerprint = coalesce(
        _majority_bits(sum_over_rows, count("hashed"), lane_bits), F.max("if_long")
    )
    return exploded_hashes.groupBy(*keys).agg(fingerprint.alias("fingerprint"))


def build_block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Build masks so fingerprints within Hamming distance ``max_distance`` match on at least one.

    Bits are assigned round-robin to blocks. At most ``max_distance`` blocks can differ, so each
    possible set of remaining blocks forms a mask. Larger corpora use more and wider masks, which
    keeps buckets small while finding the same pairs.
    """
    if not 0 <= max_distance < SIMHASH_BITS // 4:
        raise ValueError(
            f"max_distance must be from 0 to {SIMHASH_BITS // 4 - 1}, not {max_distance}"
        )
    n_matching = 1
    while n_fingerprints > TARGET_RANDOM_COLLISIONS * 2 ** (
        SIMHASH_BITS * n_matching / (n_matching + max_distance)
    ):
        n_matching += 1
    n_blocks = n_matching + max_distance
    blocks = [
        sum(1 << bit for bit in range(offset, SIMHASH_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return [
        _to_signed_int64(sum(mask_blocks))
        for mask_blocks in combinations(blocks, n_matching)
    ]


def assign_buckets(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each row into one row per mask, deriving ``BUCKET_COLUMNS`` from ``fingerprint``."""
    masked = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    return df.select("*", posexplode(masked).alias("mask_no", "masked"))


def _majority_bits(
    sum_fn: Callable[[Callable], Column], n_hashes: Column, lane_bits: int
) -> Column:
    """Return the bits set in more than half of the hashes, as counted by ``sum_fn``.

    Each count is subtracted from half of ``n_hashes``, so a majority borrows from the guard bit at
    the top of its lane. The highest lane uses the sign bit as its guard, which avoids overflow.
    """
    lane_mask = sum(1 << lane for lane in range(0, SIMHASH_BITS, lane_bits))
    guard_bits = (lane_mask << (lane_bits - 1)) % 2 ** (SIMHASH_BITS - 1)
    thresholds = (shiftright(n_hashes, 1) * lit(lane_mask)).bitwiseOR(guard_bits)

    def compute_majority(bit: int) -> Column:
        counts = sum_fn(
            lambda hash_value: shiftrightunsigned(hash_value, bit).bitwiseAND(lane_mask)
        )
        borrow_bits = (thresholds - counts).bitwiseXOR(guard_bits)
        return shiftleft(
            shiftright(borrow_bits, lane_bits - 1).bitwiseAND(lane_mask), bit
        )

    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(compute_majority, range(lane_bits))
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << SIMHASH_BITS) if bits >> (SIMHASH_BITS - 1) else bits
