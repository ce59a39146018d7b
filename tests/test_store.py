"""Tests for atomic, idempotent store batches and scratch directory configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from flowgauge.operators.frames import create_local_df
from flowgauge.sources import store as stores
from flowgauge.sources.files import HadoopPath
from flowgauge.sources.scratch import ScratchFolder, get_shared_folder
from flowgauge.sources.store import MAX_BROADCAST_KEYS_SETTING, Store, Table
from flowgauge.sources.tables import to_ddl
from tests.support import (
    SimulatedJobFailure,
    get_physical_plan,
    rows_of,
    new_session_with_settings,
    stop,
)

COLUMNS = {"key": "string", "value": "int"}
KEYED_TABLE = Table("keyed", COLUMNS, key=["key"])
LOG_TABLE = Table("log", COLUMNS, partition="value")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def add(batch, table, *rows):
    return batch.add(table, create_local_df(batch.store.spark, rows, to_ddl(COLUMNS)))


def test_new_store_is_empty(store):
    assert (store.applied(), store.superseded(), rows_of(store.read(KEYED_TABLE))) == (
        [],
        [],
        [],
    )


def test_upsert_replaces_all_existing_rows_for_key(spark, store):
    store.apply_once(
        "one", lambda batch: add(batch, KEYED_TABLE, ("a", 1), ("a", 2), ("b", 3))
    )
    store.apply_once(
        "two", lambda batch: add(batch, KEYED_TABLE, ("a", 4), ("a", 5), ("c", None))
    )
    assert rows_of(store.read(KEYED_TABLE)) == [
        ("a", 4),
        ("a", 5),
        ("b", 3),
        ("c", None),
    ]
    keys_df = create_local_df(spark, [("a",), ("z",)], "key string")
    assert rows_of(store.current().lookup(KEYED_TABLE, keys_df)) == [("a", 4), ("a", 5)]


@pytest.mark.parametrize(("most", "is_shuffled"), [("2", False), ("1", True)])
def test_large_table_shuffles_only_above_broadcast_key_limit(
    spark, tmp_path, monkeypatch, most, is_shuffled
):
    monkeypatch.setattr(stores, "LARGE_TABLE_BYTES", 100)
    settings = {
        MAX_BROADCAST_KEYS_SETTING: most,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    store = Store(new_session_with_settings(spark, settings), str(tmp_path))
    store.apply_once("one", lambda batch: add(batch, KEYED_TABLE, ("a", 1), ("b", 2)))
    matched_df = store.current().lookup(
        KEYED_TABLE, create_local_df(store.spark, [("a",), ("z",)], "key string")
    )
    assert rows_of(matched_df) == [("a", 1)]
    assert ("hashpartitioning" in get_physical_plan(matched_df)) == is_shuffled


def test_lookup_uses_partition_pruning(spark, store, monkeypatch):
    table = Table(
        "tickets",
        {"issue_key": "string", "value": "int"},
        ["issue_key"],
        by_ticket=True,
    )
    keys_df = create_local_df(spark, [("A-1",), ("A-90000",)], "issue_key string")
    monkeypatch.setattr(HadoopPath, "children", stop)
    for rows in ([], [("A-1", 1), ("A-5000", 2)], [("A-1", 3)]):
        with store.batch("load") as batch:
            batch.add(table, create_local_df(spark, rows, to_ddl(table.columns)))
        assert rows_of(store.current().lookup(table, keys_df)) == rows[:1]
    versions_df = store.current().read_versions(table, near=keys_df)
    assert rows_of(versions_df) == [("A-1", 1), ("A-1", 3)]
    assert "PartitionFilters: [ticket_block" in get_physical_plan(versions_df)
    assert rows_of(store.current().lookup(table, keys_df.limit(0))) == []


def test_apply_once_is_idempotent_per_label(store):
    def write(batch):
        add(batch, LOG_TABLE, ("a", 1))

    assert [store.apply_once(label, write) for label in ("1", "11", "1")] == [
        True,
        True,
        False,
    ]
    assert (store.applied(), store.read(LOG_TABLE).count()) == (["1", "11"], 2)
    with pytest.raises(ValueError, match="label"):
        store.apply_once("../*", stop)


def test_batch_number_is_resolved_without_listing_commits(store, monkeypatch):
    listed_paths = []
    original_matches = HadoopPath.matches
    monkeypatch.setattr(HadoopPath, "children", stop)
    monkeypatch.setattr(
        HadoopPath,
        "matches",
        lambda self: listed_paths.append(self.path) or original_matches(self),
    )
    for batch_number in range(1, 20):
        assert store.apply_once(f"load-{batch_number}", lambda batch: None)
        assert store.current().number == batch_number
    assert not store.apply_once("load-3", stop)
    assert not [path for path in listed_paths if "_commits" in path]


def test_failed_batch_can_be_retried_after_its_number_is_reused(store):
    original_create = HadoopPath.create
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            HadoopPath,
            "create",
            lambda self, data: stop() if data else original_create(self, data),
        )
        store.apply_once("stopped", lambda batch: None)
    assert store.apply_once("other", lambda batch: None)
    assert store.apply_once("stopped", lambda batch: None)


def test_failed_batch_leaves_tables_unchanged_and_can_be_retried(store):
    store.apply_once("one", lambda batch: add(batch, KEYED_TABLE, ("a", 1)))
    with pytest.raises(SimulatedJobFailure), store.batch("two") as batch:
        add(batch, KEYED_TABLE, ("a", 2))
        add(batch, LOG_TABLE, ("a", 2))
        assert rows_of(batch.read(KEYED_TABLE)) == [("a", 2)]
        stop()
    assert (rows_of(store.read(KEYED_TABLE)), rows_of(store.read(LOG_TABLE))) == (
        [("a", 1)],
        [],
    )
    assert store.superseded() == []
    assert store.apply_once("two", lambda batch: add(batch, KEYED_TABLE, ("a", 3)))
    assert rows_of(store.read(KEYED_TABLE)) == [("a", 3)]
    assert len(store.superseded()) == 1


def test_concurrent_write_conflict_rejects_later_commit(store):
    with pytest.raises(RuntimeError, match="another job"), store.batch(
        "slow"
    ) as slow_batch:
        add(slow_batch, KEYED_TABLE, ("a", 1))
        store.apply_once("fast", lambda batch: add(batch, KEYED_TABLE, ("a", 2)))
    assert rows_of(store.read(KEYED_TABLE)) == [("a", 2)]


def test_compaction_preserves_rows_and_existing_snapshots(store, monkeypatch):
    monkeypatch.setattr(stores, "SEGMENTS_PER_TIER", 2)
    rows = [("abc"[n % 3], n) for n in range(5)]
    snapshots = []
    for row in rows:
        with store.batch("load") as batch:
            add(batch, KEYED_TABLE, row)
            add(batch, LOG_TABLE, row)
        snapshots.append(store.current())
    assert [segment.tier for segment in store.current().segments["keyed"]] == [2, 0]
    assert rows_of(store.read(KEYED_TABLE)) == sorted(dict(rows).items())
    assert rows_of(store.read(LOG_TABLE)) == sorted(rows)
    assert rows_of(snapshots[0].read(KEYED_TABLE)) == rows[:1]


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch = ScratchFolder(spark)
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == checkpoint_dir
    assert not Path(scratch.path).exists()
    assert Path(other_scratch.path).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
