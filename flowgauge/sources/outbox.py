"""Publish job outputs to stable paths for downstream readers.

A run stages its outputs under ``_drafts``. Once all are complete, a single rename commits them, and
each is then moved to ``<folder>/<name>``. Previous versions are archived under ``_superseded``. A
run that fails while staging leaves published outputs unchanged, and an interrupted publish is
completed by the next run. Nothing is ever deleted. Each directory supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from flowgauge.sources.files import HadoopPath

DRAFTS = "_drafts"
COMMITTED = "_committed"
SUPERSEDED = "_superseded"

# Empty marker file identifying an output as written by this library, and so safe to replace.
OWNERSHIP_MARKER = "_FLOWGAUGE"


@dataclass(frozen=True)
class Outbox:
    """The directory where a job publishes outputs for downstream tools."""

    spark: SparkSession
    folder: str

    def folder_of(self, name: str) -> str:
        """Return the path of the named output, which is stable across runs."""
        return f"{self.folder}/{name}"

    def names(self) -> list[str]:
        """List the names of the outputs currently in this outbox."""
        return [name for name in self._at().children() if name[0] not in "_."]

    def superseded(self) -> list[str]:
        """List the archived and staging directories, oldest first within each group."""
        runs = (
            (subdir, run)
            for subdir in (SUPERSEDED, DRAFTS)
            for run in self._at(subdir).children()
        )
        return [self._at(*run).path for run in runs]

    @contextmanager
    def replacing(self) -> Iterator[Outbox]:
        """Yield an empty staging outbox. On success, its outputs replace those of the same name."""
        self._put_in_place()
        staging = Outbox(self.spark, self._at(DRAFTS, _generate_run_name()).path)
        yield staging
        for name in staging.names():
            if (
                self._at(name).exists()
                and not self._at(name, OWNERSHIP_MARKER).exists()
            ):
                raise FileExistsError(
                    f"{self.folder_of(name)} holds someone else's files"
                )
            staging._at(name, OWNERSHIP_MARKER).create(b"")
        staging._at().move_to(self._at(COMMITTED))
        self._put_in_place()

    def _put_in_place(self) -> None:
        committed = Outbox(self.spark, self.folder_of(COMMITTED))
        for name in committed.names():
            if self._at(name).exists():
                self._at(name).move_to(committed._at(f"_{name}"))
            committed._at(name).move_to(self._at(name))
        if committed._at().exists():
            committed._at().move_to(self._at(SUPERSEDED, _generate_run_name()))

    def _at(self, *segments: str) -> HadoopPath:
        return HadoopPath(self.spark, "/".join([self.folder, *segments]))


def _generate_run_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
