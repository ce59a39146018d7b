"""Schemas and readers for the landed tables. Timestamps are ``timestamp_ntz`` in UTC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowgauge.session import get_shuffle_partitions
from flowgauge.sources.files import HadoopPath

TICKET_RECORD_COLUMNS = {
    "issue_type": "string",
    "current_status": "string",
    "priority": "string",
    "story_points": "int",
    "created": "timestamp_ntz",
    "resolved": "timestamp_ntz",
    "assignee_id": "string",
    "sprint": "string",
    "squad": "string",
}

SCHEMAS = {
    "changelog": {
        "change_id": "bigint",
        "issue_key": "string",
        "field": "string",
        "from_status": "string",
        "to_status": "string",
        "changed_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "issues": {"issue_key": "string", **TICKET_RECORD_COLUMNS},
    "issue_updates": {
        "update_id": "bigint",
        "issue_key": "string",
        **TICKET_RECORD_COLUMNS,
        "is_deleted": "boolean",
        "updated_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "incidents": {
        "incident_id": "string",
        "project_key": "string",
        "sprint": "string",
        "priority": "string",
        "opened_at": "timestamp_ntz",
        "caused_by": "string",
    },
    "assignees": {"assignee_id": "string", "assignee_name": "string"},
    "sprints": {
        "sprint": "string",
        "starts_at": "timestamp_ntz",
        "ends_at": "timestamp_ntz",
    },
    "projects": {
        "project_id": "string",
        "project_name": "string",
        "project_key": "string",
        "status": "string",
        "is_priority": "string",
    },
    "squad_projects": {"squad": "string", "project_key": "string"},
    "status_labels": {"raw_label": "string", "canon_label": "string"},
    "export_lines": {
        "line_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
}

MAX_BATCH_BYTES_SETTING = "spark.flowgauge.maxBatchBytes"
BATCH_BYTES_PER_PARTITION = 256 * 2**20


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that size batches to the cluster and never skip old files."""
    default_bytes = get_shuffle_partitions(spark) * BATCH_BYTES_PER_PARTITION
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, str(default_bytes))
    return {"maxBytesPerTrigger": max_bytes, "maxFileAge": "36500d"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of the named table."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)


@dataclass(frozen=True)
class Tables:
    """A reader for a directory with one ``<table>.parquet`` file or subdirectory per table.

    Each table in ``SCHEMAS`` is exposed as an attribute: ``Tables(spark, folder).issues``.
    """

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(
                f"no table named {name!r}; there are {', '.join(SCHEMAS)}"
            )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return read_landed(self.spark, self._path(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream that processes each file once."""
        path = self._path(name)
        if HadoopPath(self.spark, path).is_file():
            # A file stream requires a directory or a glob, so use a glob matching only this file.
            path = f"{self.folder}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        return reader.options(**stream_options(self.spark)).parquet(path)

    def register(self, *names: str) -> None:
        """Register the named tables as temporary views."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
