"""Skew-resistant window functions over per-key histories of any length.

A plain window sorts a key's whole history in one task, and a single automated ticket can account
for a third of the log. This module splits long histories into slices of roughly equal size and
partitions the window by key and slice. Slice boundaries come from a bounded sample. They only
affect how work is distributed: every row is processed, and any boundaries give the same result.

Each boundary is the actual first row of its slice, so it is also the row that follows the previous
slice. A one-row lead therefore needs only one shuffle, the same as a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from flowgauge.functions import with_pushdown_barrier
from flowgauge.operators.frames import union_all
from flowgauge.session import get_shuffle_partitions

# An aggregate that can be reapplied to its own partial results: F.sum, F.min or F.max.
Fold = Callable[[str], Column]

SLICE_COLUMN = "slice_no"

# Slices are much smaller than a shuffle partition so that hashing distributes them evenly.
SLICES_PER_PARTITION = 16
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 10_000
MIN_SLICE_ROWS_SETTING = "spark.flowgauge.minSliceRows"

SAMPLES_PER_SLICE = 8
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries of long histories: at most about ``MAX_SLICES`` rows, so safe to broadcast.

    Attributes:
        table: one row per long history: its key and ``cuts``, the first rows of its later slices.
        most: the maximum number of boundaries in any history.
        hit_copies: whether two boundaries are identical, meaning one row's duplicates fill a slice.
    """

    table: DataFrame
    most: int
    hit_copies: bool

    @classmethod
    def pick(
        cls, df: DataFrame, key: str, order_by: Sequence[str]
    ) -> SliceBoundaries | None:
        """Use every eighth sampled row as a boundary; return ``None`` if no history is long enough.

        The input is scanned once, at the sampling rate the minimum slice size requires. That sample
        estimates the row count and is downsampled to at most about
        ``SAMPLES_PER_SLICE * MAX_SLICES`` rows.
        """
        spark = df.sparkSession
        n_slices = min(get_shuffle_partitions(spark) * SLICES_PER_PARTITION, MAX_SLICES)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
        )
        row_struct = struct(
            *order_by, *(name for name in df.columns if name not in (key, *order_by))
        )
        boundaries = F.filter(
            "draws", lambda _, index: (index > 0) & (index % SAMPLES_PER_SLICE == 0)
        )
        sample_df = df.sample(
            min(SAMPLES_PER_SLICE / min_slice_rows, 1.0), seed=0
        ).persist()
        try:
            boundary_table = (
                sample_df.sample(
                    min(SAMPLES_PER_SLICE * n_slices / max(sample_df.count(), 1), 1.0),
                    seed=2**32,
                )
                .groupBy(key)
                .agg(sort_array(collect_list(row_struct)).alias("draws"))
                .where(array_size("draws") > SAMPLES_PER_SLICE)
                .select(key, boundaries.alias("cuts"))
                .withColumn("hit_copies", _has_equal_neighbours("cuts"))
                .toArrow()
            )
        finally:
            sample_df.unpersist()
        if not boundary_table.num_rows:
            return None
        schema = df.select(key, array(row_struct).alias("cuts")).schema.toNullable()
        return cls(
            spark.createDataFrame(boundary_table.select([key, "cuts"]), schema),
            pc.max(pc.list_value_length(boundary_table["cuts"])).as_py(),
            pc.any(boundary_table["hit_copies"]).as_py(),
        )

    def locate(self, df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
        """Add the slice number: 0 in a short history, else 1 + the boundaries at or before the row.

        The binary search is unrolled into projections so that it stays in generated code.
        """
        sliced_df = df.join(broadcast(self.table), key, "left")
        sliced_df = sliced_df.withColumn(SLICE_COLUMN, isnotnull("cuts").cast("int"))
        candidate_slice = col(SLICE_COLUMN) + col("stride")
        boundary_reached = _is_at_or_before(get("cuts", candidate_slice - 2), order_by)
        updated_slice = when(boundary_reached, candidate_slice).otherwise(
            col(SLICE_COLUMN)
        )
        for bit in reversed(range(self.most.bit_length())):
            sliced_df = sliced_df.withColumn("stride", lit(1 << bit)).withColumn(
                SLICE_COLUMN, updated_slice
            )
        return sliced_df.select(
            *df.columns, with_pushdown_barrier(col(SLICE_COLUMN)).alias(SLICE_COLUMN)
        )

    def slices(self, key: str) -> DataFrame:
        """Return one row per slice of a long history, with its upper bound ``next_cut``, if any."""
        upper_bounds = posexplode(array_append("cuts", lit(None))).alias(
            SLICE_COLUMN, "next_cut"
        )
        return broadcast(
            self.table.select(key, upper_bounds).withColumn(
                SLICE_COLUMN, col(SLICE_COLUMN) + 1
            )
        )


@dataclass(frozen=True)
class Histories:
    """Ordered rows per key. Create with ``Histories.of``, chain steps, then read ``rows``."""

    sliced: DataFrame
    key: str
    order: Sequence[str]
    cuts: SliceBoundaries | None

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> Histories:
        """Split ``df`` into slices. This costs an extra read, so pass a scan or materialized data.

        The key and ``order_by`` columns must be non-null (wrap a nullable key in a struct), and
        rows that tie on them must be exact duplicates. A boundary cannot separate a row's
        duplicates; if they alone would fill a slice, all duplicates are first collapsed by a
        partial aggregate.
        """
        boundaries = SliceBoundaries.pick(df, key, order_by)
        if boundaries is None:
            return cls(df.withColumn(SLICE_COLUMN, lit(0)), key, order_by, None)
        if boundaries.hit_copies:
            df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return cls(boundaries.locate(df, key, order_by), key, order_by, boundaries)

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including the columns added by each step."""
        return self.sliced.drop(SLICE_COLUMN, "copies")

    def join(self, lookup_df: DataFrame) -> Histories:
        """Inner-join a table with one row per key to each slice, reusing the window's shuffle."""
        if self.cuts is None:
            return replace(self, sliced=self.sliced.join(lookup_df, self.key))
        per_slice_df = lookup_df.join(
            self.cuts.slices(self.key), self.key, "left"
        ).fillna({SLICE_COLUMN: 0})
        return replace(
            self,
            sliced=self.sliced.join(
                per_slice_df.drop("next_cut"), [self.key, SLICE_COLUMN]
            ),
        )

    def accumulate(
        self, aggregates: Mapping[str, tuple[Fold, Column]], *, inclusive: bool = True
    ) -> Histories:
        """Add running aggregates, each given as ``name: (F.sum | F.min | F.max, value)``.

        Each slice gets one offset row that aggregates all preceding slices, so only one row per
        slice is ever shuffled by key alone. ``inclusive`` controls whether a row counts towards its
        own aggregate. Deduplicate first, as ``with_next`` does, if duplicates would change a total.
        """

        def build_running_aggs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in aggregates.items()
            }

        df = self.sliced.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        offsets_df = (
            df.where(col(SLICE_COLUMN) > 0)
            .groupBy(self.key, SLICE_COLUMN)
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                build_running_aggs(
                    Window.partitionBy(self.key).orderBy(SLICE_COLUMN), -1
                )
            )
        )
        # Offset rows have null order columns, so they sort first in their slice.
        combined_df = union_all([df, offsets_df])
        running_df = combined_df.withColumns(
            build_running_aggs(self._in_slice(), 0 if inclusive else -1)
        )
        return replace(self, sliced=running_df.where(isnotnull(self.order[0])))

    def with_next(self, *columns: str, keep_copies: bool = False) -> Histories:
        """Add ``next_<name>`` for the order columns and ``columns``; null on a key's last row.

        The columns must exist in the original input. Rows are deduplicated unless ``keep_copies``
        is set, in which case duplicates are treated as consecutive rows.
        """
        lead_names = {f"next_{name}": name for name in (*self.order, *columns)}
        leads = {
            new: lead(old).over(self._in_slice()) for new, old in lead_names.items()
        }
        result_df = self.sliced.withColumns(leads)
        if self.cuts is not None:
            boundary = when(isnull(f"next_{self.order[0]}"), col("next_cut"))
            result_df = (
                result_df.join(
                    self.cuts.slices(self.key), [self.key, SLICE_COLUMN], "left"
                )
                .withColumns(
                    {
                        new: coalesce(new, boundary[old])
                        for new, old in lead_names.items()
                    }
                )
                .drop("next_cut")
            )
        if not keep_copies:
            differs_from_next = lit(False)
            for name in self.order:
                differs_from_next |= ~col(name).eqNullSafe(col(f"next_{name}"))
            result_df = result_df.where(differs_from_next)
        elif self.cuts is not None and self.cuts.hit_copies:
            duplicates_df = _replicate_rows(
                self.sliced.where(col("copies") > 1), col("copies") - 1
            )
            duplicate_leads = {new: col(old) for new, old in lead_names.items()}
            result_df = result_df.unionByName(
                duplicates_df.withColumns(duplicate_leads)
            )
        return replace(self, sliced=result_df)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)


def with_slice_number(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add only ``SLICE_COLUMN``, which splits each key's rows into ranges of bounded size."""
    boundaries = SliceBoundaries.pick(df.select(key, *order_by), key, order_by)
    if boundaries is None:
        return df.withColumn(SLICE_COLUMN, lit(0))
    return boundaries.locate(df, key, order_by)


def _has_equal_neighbours(array_col: str) -> Column:
    duplicates = F.filter(
        array_col, lambda item, index: item == get(array_col, index + 1)
    )
    return array_size(duplicates) > 0


def _is_at_or_before(boundary: Column, order_by: Sequence[str]) -> Column:
    condition = boundary[order_by[-1]] <= col(order_by[-1])
    for name in reversed(order_by[:-1]):
        condition = (boundary[name] < col(name)) | (
            (boundary[name] == col(name)) & condition
        )
    return condition


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` (at least 1) times, spreading large counts across tasks."""
    remaining_counts = sequence(
        n_copies, lit(1).cast("long"), lit(-COPIES_PER_TASK).cast("long")
    )
    batch_size = least("left", lit(COPIES_PER_TASK)).cast("int")
    return (
        df.withColumn("left", explode(remaining_counts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "left")
        .withColumn("left", explode(array_repeat(lit(0), batch_size)))
        .drop("left")
    )
