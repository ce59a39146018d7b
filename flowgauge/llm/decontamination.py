"""Benchmark decontamination by spaced seeds: find test items in documents, even slightly altered.

A seed hashes the words under the ones of a mask and ignores those under its zeros, so a replaced
word need not break it. Equal seeds of an item and a document propose how the two line up, and the
words along that alignment are then compared. Everything is a built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowgauge.llm.corpus import DOC_KEY_COLUMNS, to_versioned_corpus
from flowgauge.llm.steps import StepStore, materialize_result
from flowgauge.llm.text import index_range, let, extract_terms

# Up to this many seeds of 24 bytes go to every executor. More are joined through a shuffle.
MAX_BROADCAST_SEEDS = 4_000_000

OVERLAPS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, n_matched: int>>"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``max_substitutions`` differ.

    A shorter item is its own window and may differ in the same share of its words, rounded down.
    One with fewer than ``min_words`` is too common a phrase to count. The ``masks`` must hit every
    such overlap, wherever the substitutions fall; this is checked, so seeds never lose a case.
    """

    window: int = 16
    max_substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = (
        "11010111",
        "11100010011",
        "111111",
        "1101111",
        "11110011",
    )

    def __post_init__(self) -> None:
        if any(
            mask.strip("0") != mask or set(mask) - {"0", "1"} for mask in self.masks
        ):
            raise ValueError(
                "a mask is a text of ones and zeros that starts and ends with a one"
            )
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"no mask fits into an item of {self.min_words} words")
        self.masks_for(self.min_words)

    def masks_for(self, shortest: int) -> tuple[str, ...]:
        """As many of the first ``masks`` as items of at least ``shortest`` words need."""
        used = 1
        for width in range(min(shortest, self.window), self.window + 1):
            placements = [
                (number, {start + offset for offset in _mask_offsets(mask)})
                for number, mask in enumerate(self.masks, 1)
                for start in range(width - len(mask) + 1)
            ]
            allowed = width * self.max_substitutions // self.window
            for replaced in combinations(range(width), allowed):
                hit = next(
                    (n for n, read in placements if read.isdisjoint(replaced)), None
                )
                if hit is None:
                    raise ValueError(
                        f"the masks miss an overlap of {width} words with {replaced} replaced"
                    )
                used = max(used, hit)
        return self.masks[:used]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Every document with its ``overlaps`` with benchmark items, and whether it has any.

    An overlap gives the ``item_id``, its ``start`` and exclusive ``end`` among the document's
    words, and the ``n_matched`` words between them. Words are runs of letters and digits, compared
    in lower case.

    Null and empty texts, on either side, overlap nothing. Repeated items count once, and repeated
    document rows each get the same result. Rows without ``doc_id`` are left out. With an empty
    benchmark no document ``is_contaminated``, and an empty corpus gives no rows.
    """
    corpus = to_versioned_corpus(docs)
    with StepStore(docs.sparkSession) as steps:
        items = steps.keep(_prepare_benchmark_items(benchmark, rule))
        masks = rule.masks_for(
            items.agg(F.min(size("terms"))).first()[0] or rule.window
        )
        seeds = steps.keep(
            _generate_seeds(items, ["item"], masks).withColumnRenamed(
                "start", "item_start"
            )
        )
        if seeds.count() <= max_broadcast_seeds:
            seeds = broadcast(seeds)
        shift = col("start") - col("item_start")
        proposed = steps.keep(
            _generate_seeds(
                corpus.withColumn("terms", extract_terms("text")),
                DOC_KEY_COLUMNS,
                masks,
            )
            .join(seeds, "seed")
            .groupBy(*DOC_KEY_COLUMNS, "item")
            .agg(collect_set(shift).alias("shifts"))
        )
        overlaps = materialize_result(
            _verify_candidates(proposed.join(items, "item"), corpus, rule)
        )
    return (
        corpus.join(overlaps, DOC_KEY_COLUMNS, "left")
        .withColumn("overlaps", coalesce("overlaps", array().cast(OVERLAPS_SCHEMA)))
        .withColumn("is_contaminated", size("overlaps") > 0)
    )


def _prepare_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    terms = extract_terms(col("text").cast("string")).alias("terms")
    return (
        benchmark.select(col("item_id").cast("long"), terms)
        .where(size("terms") >= rule.min_words)
        .distinct()
        .withColumn("item", xxhash64("item_id", "terms"))
    )


def _generate_seeds(
    texts: DataFrame, keys: list[str], masks: tuple[str, ...]
) -> DataFrame:
    """The ``seed`` under every mask at every ``start`` of every text's ``terms``."""
    hashes, start = col("hashes"), col("start")

    def seed(mask: str) -> Column:
        read = (get(hashes, start + offset) for offset in _mask_offsets(mask))
        return when(
            start + len(mask) <= size(hashes), xxhash64(lit(int(mask, 2)), *read)
        )

    return (
        texts.select(
            *keys, transform("terms", lambda term: xxhash64(term)).alias("hashes")
        )
        .withColumn("start", explode_outer(index_range(size(hashes))))
        .select(*keys, "start", explode(array(*map(seed, masks))).alias("seed"))
        .where(col("seed").isNotNull())
    )


def _verify_candidates(
    proposed: DataFrame, corpus: DataFrame, rule: OverlapRule
) -> DataFrame:
    """The ``overlaps`` of each document that has a proposal. Its text is split only once."""
    proposals = collect_list(struct("item_id", "terms", "shifts")).alias("proposals")

    def overlaps(words: Column) -> Column:
        def with_item(item: Column) -> Column:
            return transform(
                item["shifts"], lambda shift: _compute_overlap(words, item, shift, rule)
            )

        return sort_array(array_compact(flatten(transform("proposals", with_item))))

    return (
        corpus.join(proposed.groupBy(*DOC_KEY_COLUMNS).agg(proposals), DOC_KEY_COLUMNS)
        .select(
            *DOC_KEY_COLUMNS, let(extract_terms("text"), overlaps).alias("overlaps")
        )
        .distinct()
    )


def _compute_overlap(
    words: Column, item: Column, shift: Column, rule: OverlapRule
) -> Column:
    """The overlap when the item's first word is laid at ``shift``; null if too few words agree."""
    width = least(size(item["terms"]), lit(rule.window))
    needed = width - floor(width * rule.max_substitutions / rule.window).cast("int")

    def place_if_equal(term: Column, n: Column) -> Column:
        return when(get(words, shift + n) == term, shift + n)

    def among(matched: Column) -> Column:
        def opens_window(n: Column) -> Column:
            return matched[n + needed - 1] - matched[n] < rule.window

        def spanned(openers: Column) -> Column:
            first = array_min(openers)
            last = array_max(openers) + needed - 1
            span = struct(
                item["item_id"].alias("item_id"),
                matched[first].alias("start"),
                (matched[last] + 1).alias("end"),
                (last - first + 1).alias("n_matched"),
            )
            return when(size(openers) > 0, span)

        return let(
            F.filter(index_range(size(matched) - needed + 1), opens_window), spanned
        )

    return let(array_compact(transform(item["terms"], place_if_equal)), among)
