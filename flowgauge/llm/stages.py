"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, updating ``n_chars`` when the text changes. All stages drop rows without
``doc_id`` and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, min_by, to_json

from flowgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_versioned_corpus,
    read_table,
    restore_columns,
)
from flowgauge.llm.decontamination import find_contamination
from flowgauge.llm.fuzzy_lines import dedup_lines
from flowgauge.llm.near_duplicates import near_duplicate_groups
from flowgauge.llm.packing import pack_documents
from flowgauge.llm.quality import apply_quality_rules
from flowgauge.llm.tokens import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 1


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Strip boilerplate lines and drop documents that fail the quality rules, including null texts."""
    evaluated = apply_quality_rules(docs)
    return restore_columns(
        evaluated.where("kept"), docs, edited=col("n_boilerplate_lines") > 0
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus. Drop a document only if all its lines are removed."""
    is_edited = col("n_removed") > 0
    deduped = dedup_lines(docs).where(~is_edited | (col("n_removed") < col("n_lines")))
    return restore_columns(deduped, docs, is_edited)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row for the first document in each group. Texts with no words form a single group."""
    representatives = near_duplicate_groups(docs).where("is_representative")
    min_attributes = min_by("attributes", to_json("attributes")).alias("attributes")
    retained = to_versioned_corpus(docs).join(
        representatives, DOC_KEY_COLUMNS, "left_semi"
    )
    return restore_columns(
        retained.groupBy(*DOC_KEY_COLUMNS).agg(
            F.min("text").alias("text"), min_attributes
        ),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that overlap an item in the ``benchmark`` table, leaving other rows unchanged."""
    flagged = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return restore_columns(flagged.where(~col("is_contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk's position, token ids and their CRC-32."""
    chunks = pack_documents(docs, Vocabulary.named(TOKENIZER_FILE, PACKING_END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
