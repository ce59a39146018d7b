"""CSV format for job output: a header in every file, nulls as empty fields, text unmodified."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flowgauge.sources.tables import to_ddl

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so spread large outputs across more files.
ROWS_PER_FILE = 2_000_000

# Concurrent writers let a task skip the in-memory sort by partition columns. It only falls back
# to sorting the remaining rows beyond this many partitions (twenty years of monthly partitions).
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 240


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write CSV files to a new directory. Sorted rows stay sorted when read in file name order."""
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    if not partition_by:
        writer.csv(folder)
        return
    conf = df.sparkSession.conf
    previous_limit = conf.get(OPEN_FILES_SETTING, None)
    conf.set(OPEN_FILES_SETTING, max(int(previous_limit or 0), OPEN_FILES_PER_TASK))
    try:
        writer.partitionBy(*partition_by).csv(folder)
    finally:
        if previous_limit is None:
            conf.unset(OPEN_FILES_SETTING)
        else:
            conf.set(OPEN_FILES_SETTING, previous_limit)


def read_csv(spark: SparkSession, folder: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed row."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(to_ddl(columns)).csv(folder)
