"""Merge batches of inserts, updates and deletes into a stored ticket table.

Deleted tickets are kept as tombstones, so a late-arriving older record cannot restore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from flowgauge.model.versions import UPDATE_ORDER
from flowgauge.operators.ranking import get_latest_per_key
from flowgauge.sources.store import Batch, Store, Table
from flowgauge.sources.tables import SCHEMAS

OUTPUT_COLUMNS = {
    **SCHEMAS["issues"],
    "outcome": "string",
    "updated_at": "timestamp_ntz",
}
TICKETS = Table(
    "tickets",
    {**OUTPUT_COLUMNS, "update_id": "bigint", "is_deleted": "boolean"},
    key=["issue_key"],
    by_ticket=True,
)


def before_updates(issues: DataFrame) -> DataFrame:
    """Build the initial rows. Their version columns are null, so any update supersedes them."""
    null_version = dict.fromkeys(UPDATE_ORDER, lit(None))
    return issues.withColumns(
        {**null_version, "outcome": lit("kept"), "is_deleted": lit(False)}
    )


def seed(store: Store, issues: DataFrame) -> bool:
    """Create the table if it does not exist. Return whether anything was written."""
    return store.apply_once(
        "seed", lambda batch: batch.replace(TICKETS, before_updates(issues))
    )


def upsert(store: Store, updates: DataFrame, label: str) -> bool:
    """Upsert a batch of records, idempotently by label. Return whether anything was written."""
    keys = updates.select("issue_key").distinct()

    def write_batch(batch: Batch) -> None:
        batch.add(TICKETS, merged(batch.lookup(TICKETS, keys), updates))

    return store.apply_once(label, write_batch)


def merged(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each ticket's latest update, if it is newer than the stored row or the key is new."""
    stored = stored.select(
        "issue_key",
        struct(*UPDATE_ORDER).alias("stored_version"),
        (col("outcome") != "inserted").alias("was_seeded"),
    )
    is_newer = isnull("stored_version") | (
        struct(*UPDATE_ORDER) > col("stored_version")
    )
    return (
        get_latest_per_key(updates, ["issue_key"], UPDATE_ORDER)
        .join(stored, "issue_key", "left")
        .where(is_newer)
        .withColumn("outcome", when(col("was_seeded"), "updated").otherwise("inserted"))
    )


def live(tickets: DataFrame) -> DataFrame:
    """Filter out tombstones and select the output columns."""
    return tickets.where(~col("is_deleted")).select(*OUTPUT_COLUMNS)


def read(store: Store) -> DataFrame:
    """Read all non-deleted tickets, each with its ``outcome``: kept, updated or inserted."""
    return live(store.read(TICKETS))
