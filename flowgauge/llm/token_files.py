"""Store token ids as sorted ORC files that support full scans, stripe reads and ``doc_id`` lookups.

The output folder contains ``tokens`` (one file per shard, one row per document) and ``manifest``
(one row per shard). The manifest is written last and serves as the completion marker. ORC
run-length encodes the integers, and its stripes can be read in parallel. Row indexes and Bloom
filters on ``doc_id`` let a lookup skip row groups that do not contain the requested documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from flowgauge.llm.corpus import DOC_KEY_COLUMNS, to_versioned_corpus
from flowgauge.llm.tasks import map_batches, map_rows
from flowgauge.llm.tokens import ID_TYPE, Vocabulary

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, "
    "shard_start bigint"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Stripes control read parallelism; row groups control data skipping."""

    stripe_bytes: int = 16 * 2**20
    row_group_documents: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the Spark ORC writer options for this layout."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.row_group_documents,
            "orc.create.index": True,
            "orc.row.index.stride": self.row_group_documents,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize documents and write them to a new folder, globally sorted by ascending ``doc_id``.

    Sorting happens before tokenization because texts are smaller than their token ids and Spark
    reads the sort input twice. Null or empty text produces only the end-of-document id. Duplicate
    rows are kept, rows with a null ``doc_id`` are dropped, and empty input produces empty files.
    """
    sorted_docs = (
        to_versioned_corpus(docs)
        .repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    texts = sorted_docs.select("doc_id", col("text").cast("binary"))
    encoded = map_rows(texts, partial(_encode_shard, vocabulary), TOKENS_SCHEMA)
    encoded.write.options(**layout.options()).orc(f"{folder}/tokens")

    by_shard = _read_tokens(docs.sparkSession, folder).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("shard_start", shard_start).write.orc(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's token ``ids``, token count and global token offset (``start``).

    Filters on ``doc_id`` are pushed down to the ORC indexes. The manifest is broadcast because it
    has at most one row per shuffle partition of the write job.
    """
    shard_starts = read_manifest(spark, folder).select("shard", "shard_start")
    start = (col("shard_start") + col("shard_offset")).alias("start")
    joined = _read_tokens(spark, folder).join(broadcast(shard_starts), "shard")
    return joined.select("doc_id", start, "n_tokens", "ids")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which records each shard's document and token ranges."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{folder}/manifest")


def compute_checksums(tokenized_docs: DataFrame) -> DataFrame:
    """Return each document's ``start``, with ``n_tokens`` and ``ids_crc32`` of its stored ids."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(
        tokenized_docs.select("doc_id", "start", "ids"), _checksum_batches, schema
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{folder}/tokens")


def _encode_shard(vocabulary: Vocabulary, rows: Iterator[tuple]) -> Iterator[tuple]:
    shard, offset = TaskContext.get().partitionId(), 0
    for doc_id, ids in vocabulary.encode(rows):
        yield doc_id, shard, offset, len(ids), ids.astype(np.int32)
        offset += len(ids)


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
        checksums = [
            zlib.crc32(ids[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets)
        ]
        with_counts = batch.drop_columns("ids").append_column(
            "n_tokens", _to_int64_array(np.diff(offsets))
        )
        yield with_counts.append_column("ids_crc32", _to_int64_array(checksums))


def _to_int64_array(values: object) -> pa.Array:
    return pa.array(values, pa.int64())
