"""Fixtures for the sample corpus and for capturing intermediate plans and shuffle sizes."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowgauge.llm.steps import StepStore
from flowgauge.sources.scratch import ScratchFolder
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents as (doc_id, text, source) tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


@pytest.fixture
def step_plans(monkeypatch):
    plans, original_keep = [], StepStore.keep

    def capture_plan(store, df):
        plans.append(get_physical_plan(df))
        return original_keep(store, df)

    monkeypatch.setattr(StepStore, "keep", capture_plan)
    return plans


@pytest.fixture
def step_shuffles(spark, monkeypatch):
    """Record the shuffle bytes written by each materialized step."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(path.getPath()) for path in disk_manager.localDirs()]
    shuffle_bytes = []

    def list_shuffle_files():
        return {file for path in local_dirs for file in path.glob("*/shuffle_*.data")}

    def measure_shuffle(store, df):
        existing_files = list_shuffle_files()
        materialized_df = ScratchFolder.keep(store, df)
        shuffle_bytes.append(0)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                shuffle_bytes[-1] += file.stat().st_size
        return materialized_df

    monkeypatch.setattr(StepStore, "keep", measure_shuffle)
    return shuffle_bytes
