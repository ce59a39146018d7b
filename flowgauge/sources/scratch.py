"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowgauge.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowgauge-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A private temporary directory under the shared checkpoint directory.

    It exists until the application exits, so lazily evaluated DataFrames can depend on it. When
    used as a context manager, it is deleted at the end of the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        self.path = self._folder.path

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, truncating its lineage.

        This also gives the planner accurate size statistics for choosing a join strategy.
        """
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path for temporary output that is retained until the application exits."""
    return f"{ScratchFolder(spark).path}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage for the lifetime of the application."""
    return ScratchFolder(df.sparkSession).keep(df)
