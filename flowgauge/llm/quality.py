"""Quality rules: strip the lines that a host repeats across documents, and judge what is left.

Only hashes of lines are shuffled to count them. Texts cross a shuffle once, and only if the caller
selects the cleaned text. Everything is a built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowgauge.llm.corpus import DOC_KEY_COLUMNS, to_versioned_corpus
from flowgauge.llm.salting import explode_salts, add_salt, collect_salt_bitmask
from flowgauge.llm.steps import StepStore, materialize_result
from flowgauge.llm.text import (
    TERM_PATTERN,
    WORD_PATTERN,
    covered_positions,
    index_range,
    let,
    split_lines,
    empty_if_null,
    ngram_at,
    extract_terms,
    remove_lines,
    split_words,
)
from flowgauge.operators.joins import prepare_for_skew_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits by which lines are removed and documents rejected.

    A line is boilerplate on a host if more than ``max_line_documents`` of the host's documents
    hold it, and either more than ``max_line_share`` of them or more than ``share_ceiling``, so that
    a large host cannot hide its boilerplate. A document needs ``min_words`` both before and after
    the removal, must keep ``min_kept_percent`` of its words, and may have at most
    ``max_repeat_percent`` of them in five-word windows that it repeats.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.001
    min_words: int = 10
    min_kept_percent: int = 25
    max_repeat_percent: int = 20
    share_ceiling: int = 100


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Every document with its boilerplate lines removed, its measures and the verdict ``kept``.

    Measures of the text as it came: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, and ``base_failed`` if it is too short or repetitive. Of the removal:
    ``text``, ``n_boilerplate_lines``, ``n_boilerplate_words`` and ``is_depleted``.

    Lines compare by their letters and digits in lower case; those with neither always stay.
    Documents with the same text count once, so copies do not wipe each other out, and repeated
    rows each get the same result. Null is a host like any other. A null or empty text has no words
    and fails. Rows without ``doc_id`` are left out, and an empty table gives no rows.
    """
    corpus = to_versioned_corpus(docs, xxhash64(col(host).cast("string")).alias("host"))
    with StepStore(docs.sparkSession) as steps:
        boilerplate = materialize_result(
            _find_boilerplate(steps.keep(_hash_lines(corpus)), rules)
        )

    removed = empty_if_null("line_numbers")
    lost = coalesce("lost_words", lit(0))
    n_words = col("n_words")
    left = n_words - lost
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_little = (left < rules.min_words) | (
        100 * left < rules.min_kept_percent * n_words
    )
    outcome = {
        "text": remove_lines(col("text"), removed),
        "base_failed": (n_words < rules.min_words) | repetitive,
        "n_boilerplate_lines": size(removed).cast("long"),
        "n_boilerplate_words": lost,
        "is_depleted": (lost > 0) & too_little,
    }
    return (
        corpus.select("*", inline(array(_compute_text_metrics(col("text")))))
        .join(boilerplate, [*DOC_KEY_COLUMNS, "host"], "left")
        .withColumns(outcome)
        .withColumn("kept", ~col("base_failed") & ~col("is_depleted"))
        .drop("host", "line_numbers", "lost_words")
    )


def _hash_lines(corpus: DataFrame) -> DataFrame:
    lines = corpus.select(
        *DOC_KEY_COLUMNS,
        "host",
        posexplode(split_lines("text")).alias("line_no", "line"),
    )
    return lines.where(col("line").rlike(TERM_PATTERN)).select(
        *DOC_KEY_COLUMNS,
        "host",
        "line_no",
        xxhash64(extract_terms("line")).alias("line_hash"),
        size(split_words("line")).alias("n_words"),
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document that has any boilerplate: its ``line_numbers`` and their ``lost_words``."""
    lines = add_salt(lines, "doc_id")
    hosts = lines.groupBy("host").agg(count_distinct("version").alias("host_documents"))
    limit = least(
        rules.max_line_share * col("host_documents"), lit(rules.share_ceiling)
    )
    frequent = (
        lines.groupBy("host", "line_hash")
        .agg(count_distinct("version").alias("documents"), collect_salt_bitmask())
        .where(col("documents") > rules.max_line_documents)
        .join(prepare_for_skew_join(hosts), "host")
        .where(col("documents") > limit)
    )
    return (
        lines.join(explode_salts(frequent), ["host", "line_hash", "salt"], "left_semi")
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS, "host")
        .agg(
            collect_list("line_no").alias("line_numbers"),
            F.sum("n_words").alias("lost_words"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    worded = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def measured(words: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(coalesce(text, lit("")), lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(worded, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(split_words(text), measured)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Sorting brings equal windows together. Most texts repeat none and are spared the sort."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, n: Column) -> Column:
            before, after = (get(ordered, n + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return F.filter(ordered, has_twin)["start"]

    def covered(windows: Column) -> Column:
        placed = transform(
            windows, lambda w, n: struct(w.alias("window"), n.alias("start"))
        )
        starts = let(sort_array(placed), repeated_starts)
        return when(
            _count_duplicates(windows) > 0,
            size(covered_positions(starts, REPEAT_WINDOW)),
        ).otherwise(0)

    starts = index_range(size(words) - REPEAT_WINDOW + 1)
    return let(
        transform(starts, lambda start: ngram_at(words, start, REPEAT_WINDOW)), covered
    )
