"""A Parquet table store with atomic batch commits.

Spark writes each batch to new subdirectories called segments. The batch becomes visible when a
small commit file is created in ``_commits``, recording the batch label and the active segments of
each table. A job that fails before committing leaves only unreferenced segments, and a restarted
job uses the labels to skip committed batches. Files are never overwritten or deleted, so writes
do not affect concurrent readers. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set

from flowgauge.functions.text import ticket_block
from flowgauge.operators.frames import create_local_df
from flowgauge.sources.files import HadoopPath
from flowgauge.sources.tables import to_ddl

log = logging.getLogger(__name__)

LABEL_PATTERN = r"[A-Za-z0-9_-]+"

BLOCK_COLUMN = "ticket_block"

# Once a tier has this many segments, they are compacted into one segment of the next tier. This
# keeps the segment count low while rewriting a row only once per eightfold growth in batch count.
SEGMENTS_PER_TIER = 8

# Below this size, shuffling the table is faster than counting a batch's keys.
LARGE_TABLE_BYTES = 256 * 2**20

MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_KEYS_SETTING = "spark.flowgauge.maxBroadcastKeys"


@dataclass(frozen=True)
class Table:
    """The definition of a stored Parquet table.

    Attributes:
        columns: column names and types.
        key: optional upsert key. New rows replace existing rows with the same key.
        partition: optional partition column, used for partition pruning. Must be the last column.
        by_ticket: whether to partition by the ``ticket_block`` of ``issue_key``, so that a batch
            reads only the partitions that can contain its tickets.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partition: str | None = None
    by_ticket: bool = False


class Segment(NamedTuple):
    """A directory of table data, with its compaction tier and size in bytes."""

    folder: str
    tier: int = 0
    size: int = 0


class Snapshot:
    """A view of the store's tables as of a given batch."""

    def __init__(
        self, store: Store, number: int, segments: Mapping[str, list[Segment]]
    ) -> None:
        self.store = store
        self.number = number
        self.segments = dict(segments)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.segments

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._current_rows(table, self.segments.get(table.name, []))

    def read_versions(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read current and superseded rows, optionally pruned to the ticket blocks in ``near``."""
        return self._scan(table, self.segments.get(table.name, []), near).drop(
            "segment"
        )

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Inner-join a keyed table with a narrow DataFrame that has one row per key.

        Only the matching ticket blocks are read, and superseded rows are filtered out after the
        join, so the cost scales with the batch size rather than the table size.
        """
        segments = self.segments.get(table.name, [])
        pruned_df = self._scan(table, segments, keys_df)
        return _get_latest_records(
            pruned_df.join(self.probe(table, keys_df), list(table.key)), table, segments
        )

    def paired(self, table: Table, df: DataFrame) -> DataFrame:
        """Run ``lookup`` for rows with non-key columns, probing large tables by key only."""
        if (
            sum(segment.size for segment in self.segments.get(table.name, []))
            <= LARGE_TABLE_BYTES
        ):
            return self.lookup(table, df)
        return self.lookup(table, df.select(*table.key)).join(df, list(table.key))

    def probe(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a narrow DataFrame if it has few rows and the table is large.

        The rows are counted because Spark estimates their size from the source files, and an
        overestimate makes it shuffle the whole table to look up a few keys.
        """
        if (
            sum(segment.size for segment in self.segments.get(table.name, []))
            <= LARGE_TABLE_BYTES
        ):
            return keys_df
        max_keys = int(
            self.store.spark.conf.get(
                MAX_BROADCAST_KEYS_SETTING, str(MAX_BROADCAST_KEYS)
            )
        )
        return broadcast(keys_df) if keys_df.count() <= max_keys else keys_df

    def _path(self, segment: Segment) -> str:
        return f"{self.store.folder}/{segment.folder}"

    def _scan(
        self, table: Table, segments: Sequence[Segment], near: DataFrame | None = None
    ) -> DataFrame:
        spark = self.store.spark
        columns = {**table.columns, "segment": "string"}
        if not segments:
            return create_local_df(spark, [], to_ddl(columns))
        read_schema = (
            {**columns, BLOCK_COLUMN: "bigint"} if table.by_ticket else columns
        )
        reader = spark.read.option("basePath", f"{self.store.folder}/{table.name}")
        df = reader.schema(to_ddl(read_schema)).parquet(*map(self._path, segments))
        if near is not None and table.by_ticket:
            df = df.where(
                col(BLOCK_COLUMN).isin(near.agg(collect_set(ticket_block())).first()[0])
            )
        return df.select(*columns)

    def _current_rows(self, table: Table, segments: Sequence[Segment]) -> DataFrame:
        return _get_latest_records(self._scan(table, segments), table, segments)


class Batch(Snapshot):
    """An uncommitted snapshot. Its writes are visible only to itself until it commits."""

    def __init__(self, previous: Snapshot) -> None:
        super().__init__(previous.store, previous.number + 1, previous.segments)
        self.previous = previous
        self._writes = count()

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the table has a key, and return the written rows."""
        new_segment = self._write(table, df)
        segments = [*self.segments.get(table.name, []), new_segment]
        while sum(s.tier == segments[-1].tier for s in segments) == SEGMENTS_PER_TIER:
            older = segments[:-SEGMENTS_PER_TIER]
            full_tier = segments[-SEGMENTS_PER_TIER:]
            compacted = self._write(
                table, self._current_rows(table, full_tier), full_tier[0].tier + 1
            )
            segments = [*older, compacted]
        self.segments[table.name] = segments
        return self._current_rows(table, [new_segment])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the written rows."""
        self.segments[table.name] = [self._write(table, df)]
        return self.read(table)

    def backfill(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with a bulk load, such as the full history.

        The segment is written at tier 1, so compacting the next few batches does not rewrite it.
        """
        self.segments[table.name] = [self._write(table, df, tier=1)]
        return self.read(table)

    def _new_segment(self, name: str, tier: int = 0) -> Segment:
        # Segment names sort in write order. The random suffix distinguishes retries of a batch.
        sequence_id = f"{self.number:09d}-{next(self._writes):03d}"
        return Segment(f"{name}/segment={sequence_id}-{uuid4().hex[:8]}", tier)

    def _write(self, table: Table, df: DataFrame, tier: int = 0) -> Segment:
        segment = self._new_segment(table.name, tier)
        cast_exprs = (
            f"CAST(`{name}` AS {data_type})"
            for name, data_type in table.columns.items()
        )
        df = df.selectExpr(*cast_exprs)
        partition_cols = [table.partition] if table.partition else []
        if table.by_ticket:
            partition_cols = [BLOCK_COLUMN, *partition_cols]
            df = df.withColumn(BLOCK_COLUMN, ticket_block()).hint(
                "rebalance", *partition_cols
            )
        df.write.partitionBy(*partition_cols).parquet(self._path(segment))
        return segment._replace(
            size=HadoopPath(self.store.spark, self._path(segment)).size()
        )


@dataclass(frozen=True)
class Store:
    """A directory containing a job's tables and commit log."""

    spark: SparkSession
    folder: str

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        batch_number = self._last_number()
        manifest = self._record(batch_number)["segments"] if batch_number else {}
        segments = {
            table: [Segment(*entry) for entry in manifest[table]] for table in manifest
        }
        return Snapshot(self, batch_number, segments)

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.current().read(table)

    def applied(self) -> list[str]:
        """Return the labels of committed batches, oldest first."""
        return [
            self._record(index + 1)["label"] for index in range(self._last_number())
        ]

    def apply_once(self, label: str, write_fn: Callable[[Batch], object]) -> bool:
        """Run ``write_fn`` in a batch unless ``label`` is committed. Return whether it ran."""
        for batch_number in map(int, self._attempt(label, "[0-9]*").matches()):
            if (
                self._commit(batch_number).exists()
                and self._record(batch_number)["label"] == label
            ):
                return False
        with self.batch(label) as batch:
            write_fn(batch)
        return True

    @contextmanager
    def batch(self, label: str) -> Iterator[Batch]:
        """Yield a new batch and commit it if the block exits without an exception."""
        batch = Batch(self.current())
        commit_path = self._commit(batch.number)
        marker_path = self._attempt(label, str(batch.number))
        yield batch
        if commit_path.exists():
            raise RuntimeError(
                f"another job wrote to {self.folder} during batch {label!r}"
            )
        if not marker_path.exists():
            marker_path.create(b"")
        commit_path.create(
            json.dumps({"label": label, "segments": batch.segments}).encode()
        )
        log.info("committed batch %d (%s) to %s", batch.number, label, self.folder)

    def superseded(self) -> list[str]:
        """List segment directories that are no longer in use, for a retention job to delete."""
        snapshot = self.current()
        active_folders = {
            segment.folder
            for segments in snapshot.segments.values()
            for segment in segments
        }
        return [
            f"{self.folder}/{table}/{name}"
            for table in snapshot.segments
            for name in HadoopPath(
                self.spark, f"{self.folder}/{table}/segment=*"
            ).matches()
            if f"{table}/{name}" not in active_folders
            and name < f"segment={snapshot.number + 1:09d}"
        ]

    def _last_number(self) -> int:
        """Find the last commit by exponential search. Numbers have no gaps, so no listing is needed."""
        upper_bound = 1
        while self._commit(upper_bound).exists():
            upper_bound *= 2
        candidates = range(1, upper_bound)
        return bisect_left(
            candidates,
            True,
            upper_bound // 2,
            key=lambda n: not self._commit(n).exists(),
        )

    def _record(self, batch_number: int) -> dict:
        return json.loads(self._commit(batch_number).read_text())

    def _commit(self, batch_number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/_commits/{batch_number:09d}.json")

    def _attempt(self, label: str, batch_number: str) -> HadoopPath:
        """Return the path of the empty marker file that maps a label to an attempted commit."""
        return HadoopPath(
            self.spark, f"{self.folder}/_labels/{_validate_label(label)}/{batch_number}"
        )


def _get_latest_records(
    df: DataFrame, table: Table, segments: Sequence[Segment]
) -> DataFrame:
    """Keep the rows from the latest segment for each key, or all rows if the table has no key."""
    if table.key and len(segments) > 1:
        latest_segment = F.max("segment").over(Window.partitionBy(*table.key))
        df = df.withColumn("newest", latest_segment).where("segment = newest")
    return df.drop("segment", "newest")


def _validate_label(label: str) -> str:
    if not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(f"a batch label takes letters, digits, '_' and '-': {label!r}")
    return label
