"""Corpus-wide fuzzy line deduplication: keep the first of each group of identical or similar lines.

Lines are normalised to their lower-case letters and digits, and exact duplicates are collapsed into
one variant before any comparison. Two variants are linked if they share a bucket (a ``cell``, see
``line_cells``) and meet the edit similarity threshold. Only built-in Spark expressions are used.

Templated text can have thousands of similar variants, so their pairs are never materialised. A
first pass links each variant to its neighbour in length order, which connects most of a cluster. A
second pass compares only variants that share a bucket but are still in different components, and
writes only the edges it finds. The components are the same as if all pairs had been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    inline_outer,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowgauge.llm.corpus import DOC_KEY_COLUMNS, to_versioned_corpus
from flowgauge.llm.edits import allowed_edits, are_similar
from flowgauge.llm.line_cells import (
    NUM_BANDS,
    MEDIUM_LINE_BANDS,
    MEDIUM_LINE_LENGTH,
    BIT_PLANE_COLUMNS,
    SHORT_LINE_LENGTH,
    are_fingerprints_similar,
    band_buckets,
    deletion_buckets,
    compute_minhash_signatures,
)
from flowgauge.llm.salting import explode_salts, add_salt, collect_salt_bitmask
from flowgauge.llm.steps import StepStore, materialize_result
from flowgauge.llm.text import (
    TERM_PATTERN,
    normalize_text,
    let,
    split_lines,
    empty_if_null,
    remove_lines,
)
from flowgauge.operators.frames import union_all
from flowgauge.operators.graphs import connected_components
from flowgauge.operators.joins import prepare_for_skew_join
from flowgauge.session import SETTINGS

HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Larger buckets are split into parts of about this many variants, each processed by one task.
PART_SIZE = 128

# Cap on the part count when a text is replicated to every part of a bucket. Parts grow instead.
MAX_PARTS = 16

# The search runs in batches to limit live shuffle files to about this many bytes per character of
# the distinct lines. The minimum avoids splitting a small corpus into many batches.
STEP_BYTES_PER_CHARACTER = 0.7
MIN_STEP_BYTES = 200_000_000

# Number of batches for computing signatures and re-reading line text, so that no shuffle holds the
# full text while signatures or buckets are also on disk.
TEXT_STEPS = 2

# Approximate shuffle size of one bucket member, excluding its text.
MEMBER_BYTES = 60

# Buckets per variant in which the first pass checks a neighbour. The second pass covers them all.
NEIGHBOUR_BUCKETS = 3

# Lines longer than this record the neighbours they failed to match. Shorter lines are cheap to
# compare again, and the list would only inflate every copy shuffled to a bucket.
LONG_LINE_LENGTH = 200


def dedup_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, part_size: int = PART_SIZE
) -> DataFrame:
    """Remove exact and near duplicates of earlier corpus lines from each document's ``text``.

    Lines are linked if one minus their edit distance over the longer length is at least
    ``min_similarity``. Every link is verified, but a pair can be missed if its edits are spread so
    evenly that few character 7-grams survive. In each connected component, the occurrence with the
    lowest ``doc_id``, then line number, is kept. ``n_lines`` counts the lines with a letter or digit
    and ``n_removed`` counts those removed; other lines are always kept.

    Null and empty texts are returned unchanged. Duplicate rows are treated as one document and each
    gets its result. Rows without ``doc_id`` are dropped, and empty input returns no rows.
    ``part_size`` affects only how the work is partitioned, never the result.
    """
    corpus = to_versioned_corpus(docs)
    with StepStore(docs.sparkSession) as steps:
        # Signatures are nearly as large as the text, so release them before re-reading it.
        with StepStore(docs.sparkSession) as signature_steps:
            signatures = union_all(
                [
                    _build_line_variants(corpus, n, signature_steps)
                    for n in range(TEXT_STEPS)
                ]
            )
            step_bytes = STEP_BYTES_PER_CHARACTER * _sum_column(
                signatures, col("length")
            )
            search = _VariantGroupSearch(
                min_similarity, part_size, max(int(step_bytes), MIN_STEP_BYTES)
            )
            variants = steps.keep(search.with_cells(signatures, signature_steps))
        is_singleton = col("cells").isNull()
        text_batches = (
            _attach_line_text(variants.where(~is_singleton), corpus, n)
            for n in range(TEXT_STEPS)
        )
        candidates = union_all([*map(steps.keep, text_batches)])
        first_occurrences = (
            search.groups(candidates, steps).groupBy("component").agg(F.min("place"))
        )
        retained = (
            variants.where(is_singleton)
            .select("place")
            .union(first_occurrences.drop("component"))
        )
        line_numbers = collect_list("line_no").alias("staying")
        retained_by_doc = materialize_result(
            retained.select("place.*").groupBy(*DOC_KEY_COLUMNS).agg(line_numbers)
        )

    compared_line_numbers = transform(
        split_lines("text"), lambda line, n: when(line.rlike(TERM_PATTERN), n)
    )
    return (
        corpus.join(retained_by_doc, DOC_KEY_COLUMNS, "left")
        .withColumn("compared", array_compact(compared_line_numbers))
        .withColumn("removed", array_except("compared", empty_if_null("staying")))
        .select(
            *DOC_KEY_COLUMNS,
            remove_lines(col("text"), col("removed")).alias("text"),
            "attributes",
            size("compared").cast("long").alias("n_lines"),
            size("removed").cast("long").alias("n_removed"),
        )
    )


def _build_line_variants(
    corpus: DataFrame, batch_index: int, steps: StepStore
) -> DataFrame:
    """Return one batch of distinct normalised lines with signature, first ``place`` and ``node`` ID.

    Lines are deduplicated by digest and ``length``. Only a ``short_line`` keeps its text. Node IDs
    are stable only once materialised, and the result does not depend on them. Raw forms of the same
    line that land in different batches share all their buckets and are linked as near duplicates.
    """
    lines = (
        corpus.select(
            *DOC_KEY_COLUMNS, posexplode(split_lines("text")).alias("line_no", "line")
        )
        .where(
            _in_slice(batch_index, TEXT_STEPS)(xxhash64("line"))
            & col("line").rlike(TERM_PATTERN)
        )
        .withColumn("line", normalize_text("line"))
        .groupBy(xxhash64("line").alias("digest"), length("line").alias("length"))
        .agg(F.min(struct(*DOC_KEY_COLUMNS, "line_no", "line")).alias("first"))
        .select("digest", "length", "first.*")
        .withColumn("short_line", when(col("length") <= SHORT_LINE_LENGTH, col("line")))
    )
    signatures = compute_minhash_signatures(
        lines, ["digest", "length", *DOC_KEY_COLUMNS, "line_no", "short_line"]
    )
    id_columns = {
        "node": monotonically_increasing_id(),
        "place": struct(*DOC_KEY_COLUMNS, "line_no"),
    }
    variants = steps.keep(
        signatures.withColumns(id_columns).drop("digest", *DOC_KEY_COLUMNS, "line_no")
    )
    # Add the batch index last so all batches share the signature codegen, which is slow to compile.
    return variants.withColumn("node", col("node") * TEXT_STEPS + batch_index)


def _attach_line_text(
    variants: DataFrame, corpus: DataFrame, batch_index: int
) -> DataFrame:
    """Return the variants that first occur in one batch of documents, with their ``line`` text."""
    in_batch = _in_slice(batch_index, TEXT_STEPS)
    corpus = corpus.where(in_batch(xxhash64("doc_id")))
    variants = variants.where(in_batch(xxhash64("place.doc_id")))
    line_refs = variants.groupBy("place.doc_id", "place.version").agg(
        collect_list(struct("node", "place.line_no")).alias("wanted")
    )

    def look_up_lines(lines: Column) -> Column:
        def with_line(line_ref: Column) -> Column:
            return line_ref.withField(
                "line", normalize_text(lines[line_ref["line_no"]])
            )

        return transform("wanted", with_line)

    texts = corpus.join(line_refs, DOC_KEY_COLUMNS).select(
        inline(let(split_lines("text"), look_up_lines))
    )
    return variants.join(texts.select("node", "line").dropDuplicates(["node"]), "node")


@contextmanager
def _prefer_shuffled_hash_join(spark: SparkSession) -> Iterator[None]:
    """Let AQE use a shuffled hash join if all partitions are small, unless already configured."""
    is_unset = spark.conf.get(HASH_JOIN_SETTING, None) is None
    if is_unset:
        spark.conf.set(HASH_JOIN_SETTING, SETTINGS[HASH_JOIN_SETTING])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(HASH_JOIN_SETTING)


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _hash_part_id() -> Column:
    return pmod(F.hash("node", "cell"), "n_parts")


def _in_slice(slice_index: int, n_slices: int) -> Callable[[Column], Column]:
    return lambda hash_value: pmod(hash_value, lit(n_slices)) == slice_index


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _merge_linked_groups(
    groups: DataFrame, edges: DataFrame, steps: StepStore
) -> DataFrame:
    """Relabel groups connected by ``edges`` with a single ``component``."""
    if edges.isEmpty():
        return groups
    merged = connected_components(edges).toDF("component", "merged")
    joined = groups.join(merged, "component", "left")
    label = coalesce("merged", "component")
    return steps.keep(joined.withColumn("component", label).drop("merged"))


@dataclass(frozen=True)
class _VariantGroupSearch:
    """Clusters line variants into connected components of near duplicates."""

    min_similarity: float
    part_size: int
    step_bytes: int

    def with_cells(self, variants: DataFrame, steps: StepStore) -> DataFrame:
        """Add ``cells``, the buckets where a variant has a candidate match (null for most)."""
        max_edits = allowed_edits(col("length"), self.min_similarity)
        short_lines = variants.where(col("short_line").isNotNull())
        collisions = [
            steps.keep(
                self._met(short_lines, deletion_buckets(col("short_line"), max_edits))
            )
        ]
        medium_lines = variants.where(col("length") <= MEDIUM_LINE_LENGTH)
        for df, bands in (
            (variants, range(NUM_BANDS)),
            (medium_lines, range(NUM_BANDS, MEDIUM_LINE_BANDS)),
        ):
            bands_per_batch = max(
                self.step_bytes // (MEMBER_BYTES * max(df.count(), 1)), 1
            )
            for start in range(0, len(bands), bands_per_batch):
                buckets = band_buckets(bands[start : start + bands_per_batch])
                with _prefer_shuffled_hash_join(variants.sparkSession):
                    collisions.append(steps.keep(self._met(df, buckets)))
        sorted_buckets = sort_array(collect_set("cell")).alias("cells")
        # A variant's buckets are in different files, so map-side aggregation would save few rows.
        buckets_by_node = (
            union_all(collisions)
            .repartition("node")
            .groupBy("node")
            .agg(sorted_buckets)
        )
        joined = variants.join(buckets_by_node, "node", "left")
        fingerprint = when(col("cells").isNotNull(), col("fingerprint")).alias(
            "fingerprint"
        )
        return joined.select("node", "place", "length", fingerprint, "cells")

    def groups(self, candidates: DataFrame, steps: StepStore) -> DataFrame:
        """Return each candidate's ``place`` with its connected ``component`` label."""
        texts = candidates.select("node", "fingerprint", "length", "line")
        groups = candidates.drop("line").withColumn("component", col("node"))
        neighbours = steps.keep(self._neighbours(groups))
        compared = union_all([*map(steps.keep, self._compared(neighbours, texts))])
        groups = _merge_linked_groups(
            groups, compared.where("is_linked").select("node", "target"), steps
        )
        rejected_pairs = compared.where(
            ~col("is_linked") & (col("length") > LONG_LINE_LENGTH)
        )
        non_matches = rejected_pairs.groupBy("node").agg(
            collect_list("target").alias("unlike")
        )
        unresolved = (
            self._unsettled(groups, steps)
            .join(texts, "node")
            .join(non_matches, "node", "left")
        )
        unresolved = steps.keep(unresolved)
        return _merge_linked_groups(
            groups, union_all([*map(steps.keep, self._still_apart(unresolved))]), steps
        )

    def _met(self, variants: DataFrame, buckets: Column) -> DataFrame:
        """Return (``node``, ``cell``) for each bucket where a variant has a candidate match."""
        planes = (f"fingerprint.{plane}" for plane in BIT_PLANE_COLUMNS)
        members = variants.select(
            "length", *planes, "node", explode_outer(buckets).alias("cell")
        )
        # The self-join reuses one exchange only if both sides need the same columns in the same order.
        left = members.alias("own")
        right = members.alias("other")
        join_condition = expr("own.cell = other.cell AND own.node != other.node")
        lengths = col("own.length"), col("other.length")
        fingerprints = [
            struct(*(f"{side}.{plane}" for plane in BIT_PLANE_COLUMNS))
            for side in ("own", "other")
        ]
        matched = left.join(
            right, join_condition & self._reaches(lengths, fingerprints), "left_semi"
        )
        return matched.select("node", "cell")

    def _reaches(
        self, lengths: Sequence[Column], fingerprints: Sequence[Column]
    ) -> Column:
        """Check whether two bucket members pass the length and fingerprint prefilters."""
        max_length = greatest(*lengths)
        length_diff = F.abs(lengths[0] - lengths[1])
        passes_fingerprint_filter = (
            max_length <= SHORT_LINE_LENGTH
        ) | are_fingerprints_similar(*fingerprints)
        return passes_fingerprint_filter & (
            length_diff <= allowed_edits(max_length, self.min_similarity)
        )

    def _in_reach(self) -> Column:
        """Apply the ``_reaches`` prefilters to a row and its ``other_*`` columns."""
        lengths = col("length"), col("other_length")
        return self._reaches(lengths, (col("fingerprint"), col("other_fingerprint")))

    def _linked(self) -> Column:
        return are_similar(col("line"), col("other_line"), self.min_similarity)

    def _slices(self, n_bytes: int) -> Iterator[Callable[[Column], Column]]:
        """Yield a hash predicate for each batch needed to process ``n_bytes`` of data."""
        n_batches = max(ceil(n_bytes / self.step_bytes), 1)
        for batch_index in range(n_batches):
            yield _in_slice(batch_index, n_batches)

    def _in_mixed_cells(self, members: DataFrame) -> DataFrame:
        """Keep members of buckets with more than one rank, adding ``top_rank`` and ``n_parts``."""
        members = add_salt(members, "node")
        mixed_buckets = (
            members.groupBy("cell")
            .agg(
                F.ceil(count("*") / self.part_size).cast("int").alias("n_parts"),
                F.max("rank").alias("top_rank"),
                (F.min("rank") < F.max("rank")).alias("is_mixed"),
                collect_salt_bitmask(),
            )
            .where("is_mixed")
        )
        return members.join(explode_salts(mixed_buckets), ["cell", "salt"]).drop(
            "salt", "is_mixed"
        )

    def _neighbours(self, groups: DataFrame) -> DataFrame:
        """Pair each variant with its predecessor by length within a part, in its first few buckets."""
        first_buckets = explode(F.slice("cells", 1, NEIGHBOUR_BUCKETS)).alias("cell")
        columns = ("node", "fingerprint", "length")
        ranked = groups.select(*columns, col("node").alias("rank"), first_buckets)
        window = Window.partitionBy("cell", _hash_part_id()).orderBy("length", "node")
        lag_columns = {f"other_{name}": lag(name).over(window) for name in columns}
        return (
            self._in_mixed_cells(ranked)
            .withColumns(lag_columns)
            .where(self._in_reach())
            .select("node", "other_node", "length")
            .distinct()
        )

    def _compared(self, pairs: DataFrame, texts: DataFrame) -> Iterator[DataFrame]:
        """Verify pairs in batches, yielding ``node``, ``target``, ``length`` and ``is_linked``."""
        texts = texts.select("node", "line")
        for in_batch in self._slices(2 * _sum_column(pairs, col("length"))):
            batch_filter = in_batch(xxhash64("node"))
            yield (
                pairs.where(batch_filter)
                .join(texts.where(batch_filter), "node")
                .join(_add_other_prefix(texts), "other_node")
                .select("node", "other_node", "length", self._linked())
                .toDF("node", "target", "length", "is_linked")
            )

    def _unsettled(self, groups: DataFrame, steps: StepStore) -> DataFrame:
        """Return the variants that may still link to another group, with the ``cells`` to check.

        ``rank`` orders the groups by size. A probe (``seeks``) searches only higher-ranked groups,
        so a bucket's largest group never probes, and its members are kept only if they are
        candidates for some probe. ``is_even`` marks buckets whose largest group fits in one part.
        """
        sizes = prepare_for_skew_join(groups.groupBy("component").count())
        rank = struct("count", "component").alias("rank")
        groups_with_size = groups.join(sizes, "component")
        is_probe = col("rank") < col("top_rank")
        join_condition = (col("cell") == col("other_cell")) & self._in_reach()
        n_parts = least("n_parts", lit(MAX_PARTS)).alias("n_parts")
        is_balanced = (col("top_rank.count") <= self.part_size).alias("is_even")
        entry = struct("cell", n_parts, "seeks", "is_even")
        batches = []
        for in_batch in self._slices(MEMBER_BYTES * _sum_column(groups, size("cells"))):
            buckets = explode_outer(F.filter("cells", in_batch)).alias("cell")
            members = groups_with_size.select(
                "node", "fingerprint", "length", rank, buckets
            )
            with StepStore(groups.sparkSession) as temp_steps:
                mixed = self._in_mixed_cells(members).withColumn("seeks", is_probe)
                mixed = temp_steps.keep(mixed.select("*", is_balanced).drop("top_rank"))
                probes = mixed.where("seeks")
                targets = mixed.where(~col("seeks")).join(
                    _add_other_prefix(probes), join_condition, "left_semi"
                )
                candidates = probes.union(targets)
                batches.append(
                    steps.keep(candidates.select("node", "rank", entry.alias("entry")))
                )
        sorted_entries = sort_array(collect_list("entry")).alias("cells")
        return union_all(batches).groupBy("node", "rank").agg(sorted_entries)

    def _still_apart(self, unresolved: DataFrame) -> Iterator[DataFrame]:
        """Verify all cross-group candidate pairs in batches, yielding the edges between groups.

        Each text is replicated per bucket part rather than per pair. The join compares a pair only
        in the first bucket the two share, and skips known non-matches (``unlike``). A balanced
        bucket (``is_even``) puts its largest group in the last part. In such a bucket, a probe is
        sent only to its ``home`` part and later ones, and in the later ones checks smaller groups too.
        """
        in_last_part = col("is_even") & ~col("seeks")
        home_part = when(in_last_part, col("n_parts") - 1).otherwise(_hash_part_id())
        probed_parts = sequence(expr("IF(is_even, home, 0)"), col("n_parts") - 1)
        should_compare = (
            expr(
                "IF(is_even AND home < other_home, rank != other_rank, rank < other_rank)"
            )
            & self._in_reach()
            & ~arrays_overlap("earlier", "other_earlier")
            & ~array_contains("unlike", col("other_node")).eqNullSafe(True)
            & ~array_contains("other_unlike", col("node")).eqNullSafe(True)
        )

        def explode_members(entries: Column) -> DataFrame:
            earlier_buckets = F.filter(
                "cells.cell", lambda bucket: bucket < col("cell")
            )
            members = unresolved.select("*", inline_outer(entries))
            return members.withColumns(
                {"earlier": earlier_buckets, "home": home_part}
            ).drop("cells")

        def add_replica_count(acc: Column, entry: Column) -> Column:
            return acc + 1 + when(entry["seeks"], entry["n_parts"]).otherwise(0)

        row_bytes = MEMBER_BYTES + octet_length("line").cast("long") + 4 * size("cells")
        n_bytes = _sum_column(
            unresolved, row_bytes * aggregate("cells", lit(0), add_replica_count)
        )
        for in_batch in self._slices(n_bytes):
            entries = F.filter("cells", lambda entry: in_batch(entry["cell"]))
            targets = explode_members(entries).withColumn("part", col("home"))
            probes = explode_members(F.filter(entries, lambda entry: entry["seeks"]))
            probes = probes.withColumn("part", explode(probed_parts))
            # Force a sort-merge join: a broadcast would run all comparisons in the few scan tasks.
            yield (
                _add_other_prefix(targets, "cell", "part")
                .join(probes.hint("merge"), ["cell", "part"])
                .where(when(should_compare, self._linked()))
                .select("rank.component", "other_rank.component")
                .toDF("node", "target")
                .distinct()
            )
