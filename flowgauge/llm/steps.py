"""Materialize intermediate results so operators do not retain several large shuffles at once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from flowgauge.sources.scratch import ScratchFolder

RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StepStore(ScratchFolder):
    """A ``ScratchFolder`` that compresses with zstd and cleans up shuffle files after each write.

    The shuffle files are no longer needed, but Spark would keep them until a later garbage
    collection. Early cleanup limits an operator's disk usage to its largest step, not the total.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet in the shared scratch folder and read it back."""
        path = f"{self.path}/{uuid4().hex}"
        previous_setting = self.spark.conf.get(RELEASE_SHUFFLES_SETTING)
        self.spark.conf.set(RELEASE_SHUFFLES_SETTING, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(RELEASE_SHUFFLES_SETTING, previous_setting)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize an operator's final step.

    The files are retained until the application ends because the operator's result reads from them.
    """
    return StepStore(df.sparkSession).keep(df)
