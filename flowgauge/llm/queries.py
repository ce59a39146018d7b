"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from flowgauge.llm import token_files
from flowgauge.llm.corpus import read_table
from flowgauge.llm.decontamination import find_contamination
from flowgauge.llm.fuzzy_lines import dedup_lines
from flowgauge.llm.licenses.scan import scan_licenses
from flowgauge.llm.near_duplicates import near_duplicate_groups
from flowgauge.llm.pages.extraction import extract_main_text
from flowgauge.llm.pages.model import train
from flowgauge.llm.passages import remove_repeated_passages
from flowgauge.llm.quality import apply_quality_rules
from flowgauge.llm.secrets.scan import PATTERN_RULES, Span, scan_secrets
from flowgauge.llm.stages import TOKENIZER_FILE, pack_sequences
from flowgauge.llm.text import normalize_whitespace
from flowgauge.llm.tokens import Vocabulary
from flowgauge.sources.scratch import new_scratch_path

TOKEN_FILE_END_ID = 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their spans and the best license text coverage."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        _array_size("matches").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        array_max("matches.coverage").alias("best_coverage"),
        _format_structs("matches", "license", "start", "end").alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and return each document's word counts and digest."""
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within 2,048-token training sequences."""
    return pack_sequences(spark, _read_documents(spark, data_dir), data_dir).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_RULES),
        sha2(_format_structs(filter_spans(*PATTERN_RULES), *Span._fields), 256).alias(
            "base_sha256"
        ),
        _format_structs("spans", *Span._fields).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and ``kept`` flag."""
    evaluated = apply_quality_rules(_read_documents(spark, data_dir))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    boilerplate_columns = ["n_boilerplate_lines", "n_boilerplate_words", "is_depleted"]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", *boilerplate_columns
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC, then read back each document's location and checksum."""
    output_dir = new_scratch_path(spark)
    vocabulary = Vocabulary.named(TOKENIZER_FILE, TOKEN_FILE_END_ID)
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_dir, vocabulary
    )
    return token_files.compute_checksums(
        token_files.read_token_files(spark, output_dir)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint, "component_id", "is_representative")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a node classifier for the web pages, then use it to extract each page's main text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train(pages, new_scratch_path(spark)))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping benchmark items and word spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "is_contaminated",
        _array_size("overlaps").alias("n_overlaps"),
        _format_structs("overlaps", "item_id", "start", "end").alias("spans"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields by colons and structs by commas."""
    formatted = transform(
        structs, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")
