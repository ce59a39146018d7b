"""Pack documents into fixed-length training sequences with little padding and few splits.

Pieces are hash-partitioned by ``(doc_id, start)`` into batches of a fixed target size, and each
batch is packed by multiway differencing. The work therefore scales linearly with the corpus, no
source or group of duplicates can skew a batch, and the result is independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowgauge.llm.corpus import to_versioned_corpus
from flowgauge.llm.differencing import fill_windows
from flowgauge.llm.tasks import map_rows
from flowgauge.llm.tokens import ID_BYTES, Vocabulary

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_BATCH = 1024

# sequence_id = batch number * IDS_PER_BATCH + index of the sequence within the batch.
IDS_PER_BATCH = 2**24

PIECES_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
PACKED_PIECES_SCHEMA = (
    f"{PIECES_SCHEMA}, length bigint, sequence_id bigint, offset bigint"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    max_padding: float = 0.01,
    batch_pieces: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its
    ``length`` and ``ids`` (little-endian unsigned 32-bit), and its ``sequence_id`` and ``offset``.
    Documents are split at multiples of the capacity, and elsewhere only if a batch's padding
    fraction would otherwise exceed ``max_padding``. Sequence IDs are not consecutive.

    Null or empty text produces one piece containing the end token. Duplicate rows are packed
    separately, rows with a null ``doc_id`` are dropped, and empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding a share below one")
    texts = to_versioned_corpus(docs).select("doc_id", col("text").cast("binary"))
    pieces = map_rows(
        texts, partial(_tokenize_and_split, vocabulary, capacity), PIECES_SCHEMA
    )
    n_batches = max(ceil(_estimate_piece_count(texts, capacity) / batch_pieces), 1)

    def pack_group(key: tuple, batch: pa.Table) -> pa.Table:
        return _pack_batch(batch, key[0].as_py() * IDS_PER_BATCH, capacity, max_padding)

    batched = pieces.withColumn(
        "batch", pmod(xxhash64("doc_id", "start"), lit(n_batches))
    )
    return batched.groupBy("batch").applyInArrow(pack_group, PACKED_PIECES_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    Sequences are padded to the capacity, except those whose length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = call_function(
        "rpad", token_ids, (padded_length * ID_BYTES).cast("int"), padding
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded_ids.alias("ids"), "n_tokens", offsets)


def _estimate_piece_count(texts: DataFrame, capacity: int) -> int:
    """Estimate the piece count, assuming three bytes per token. Used only to size the batches."""
    n_bytes = coalesce(octet_length("text"), lit(0))
    return texts.agg(F.sum(1 + floor(n_bytes / (3 * capacity)))).first()[0] or 0


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, ids in vocabulary.encode(rows):
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def _pack_batch(
    batch: pa.Table, first_id: int, capacity: int, max_padding: float
) -> pa.Table:
    columns = ("doc_id", "start", "doc_tokens", "ids")
    pieces = sorted(zip(*(batch[column].to_pylist() for column in columns)))
    lengths = [len(ids) // ID_BYTES for *_, ids in pieces]
    rows = []
    for sequence_id, window in enumerate(
        fill_windows(lengths, capacity, max_padding), first_id
    ):
        offset = 0
        for piece_index, slice_start, length in sorted(window):
            doc_id, start, doc_tokens, ids = pieces[piece_index]
            slice_ids = ids[slice_start * ID_BYTES : (slice_start + length) * ID_BYTES]
            rows.append(
                (
                    doc_id,
                    start + slice_start,
                    doc_tokens,
                    slice_ids,
                    length,
                    sequence_id,
                    offset,
                )
            )
            offset += length
    return pa.table(
        list(map(list, zip(*rows))), [*columns, "length", "sequence_id", "offset"]
    )
