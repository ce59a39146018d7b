"""Apply Python functions to each partition using Arrow batches of a few hundred rows."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from itertools import islice
from threading import Lock
from typing import TypeVar
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowgauge.sources.files import HadoopPath
from flowgauge.sources.scratch import ScratchFolder

Item = TypeVar("Item")

PACKAGE_NAME = "flowgauge"
ROWS_PER_BATCH = 256

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields rows as plain tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chunks(func(_iter_rows(batches)), ROWS_PER_BATCH):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def chunks(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    """Yield consecutive lists of up to ``size`` items."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, whether or not it is installed there."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            path = f"{ScratchFolder(spark).path}/{PACKAGE_NAME}-modules.zip"
            HadoopPath(spark, path).create(_zip_modules())
            spark.sparkContext.addPyFile(path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        pending = [(PACKAGE_NAME, files(PACKAGE_NAME))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            columns = batch.slice(start, ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))
