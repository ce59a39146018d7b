"""Incrementally sync a stored delivery table with the changelog, tickets and portfolio.

The table has one row per ticket key ever seen, holding its latest record and milestones. A ticket
created or restored later therefore retains its earlier history, and a stale record cannot undo a
delete. Milestone timestamps only decrease and record versions only increase, so duplicate and
out-of-order feed rows are safe. A run reads and writes only the affected tickets, except that a
portfolio change requires a full key scan to find the tickets in the changed projects.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from flowgauge.functions.text import project_key
from flowgauge.model.changes import milestones
from flowgauge.model.delivery import MODEL_COLUMNS
from flowgauge.operators.frames import create_local_df, sum_columns, union_all
from flowgauge.plans.upsert import before_updates
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.store import Batch, Store, Table
from flowgauge.sources.tables import to_ddl
from flowgauge.workflow import STANDARD, Workflow

log = logging.getLogger(__name__)

ATTRIBUTE_COLUMNS = dict.fromkeys(
    ["squad", "sprint", "issue_type", "assignee_id"], "string"
)
MILESTONE_COLUMNS = {
    "started_at": "timestamp_ntz",
    "done_at": "timestamp_ntz",
    "is_rework": "int",
}

# Field order matters: structs compare field by field, so the maximum is the latest record.
RECORD_FIELDS = {
    "updated_at": "timestamp_ntz",
    "update_id": "bigint",
    "is_deleted": "boolean",
    **ATTRIBUTE_COLUMNS,
}

# A live ticket explodes into one delivery row per priority flag in its project's portfolio entries.
DELIVERED_FIELDS = {
    **ATTRIBUTE_COLUMNS,
    "cycle_time_hours": "double",
    "is_rework": "int",
    "flags": "array<string>",
}

TICKETS = Table(
    "synced_delivery",
    {
        "issue_key": "string",
        "record": f"struct<{to_ddl(RECORD_FIELDS)}>",
        **MILESTONE_COLUMNS,
        "delivered": f"struct<{to_ddl(DELIVERED_FIELDS)}>",
        "revisions": "bigint",
    },
    key=["issue_key"],
    by_ticket=True,
)
PORTFOLIO = Table("portfolio", {"project_key": "string", "flags": "array<string>"})
RECONCILIATION = Table("balance", {"live_tickets": "bigint", "stored_rows": "bigint"})


class ReconciliationCounts(NamedTuple):
    """Ticket and row counts that must match. Duplicate portfolio entries cause a mismatch."""

    live_tickets: int
    stored_rows: int


def sync(
    store: Store,
    label: str,
    *,
    issues: DataFrame | None = None,
    changes: DataFrame | None = None,
    updates: DataFrame | None = None,
    portfolio: DataFrame | None = None,
    workflow: Workflow = STANDARD,
) -> bool:
    """Merge the given inputs, idempotently by label. Return whether anything was written.

    ``issues`` is the ticket snapshot from before any ``updates``. A ``portfolio`` fully overwrites
    the stored one. A warning is logged if the ``balance`` counts do not match after the run.
    """

    def write_batch(batch: Batch) -> None:
        input_dfs = [create_local_df(store.spark, [], to_ddl(TICKETS.columns))]
        if issues is not None:
            input_dfs.append(_pack_records(before_updates(issues)))
        if updates is not None:
            input_dfs.append(_pack_records(updates))
        if changes is not None:
            input_dfs.append(
                milestones(changes, workflow).select("issue_key", *MILESTONE_COLUMNS)
            )
        if portfolio is not None:
            input_dfs.append(_replace_portfolio(batch, portfolio))
        incoming_df = _merge_ticket_parts(input_dfs)
        flags_df = batch.read(PORTFOLIO)
        with ScratchFolder(store.spark) as scratch:
            if batch.holds(TICKETS):
                incoming_df = scratch.keep(incoming_df)
                old_df = scratch.keep(
                    batch.lookup(TICKETS, incoming_df.select("issue_key"))
                )
                tickets = _merge_ticket_parts([old_df, incoming_df])
                new_df = batch.add(
                    TICKETS, _recompute_delivery(tickets, flags_df, workflow)
                )
                counts = union_all(
                    [
                        batch.read(RECONCILIATION),
                        _count_deltas(old_df, -1),
                        _count_deltas(new_df, 1),
                    ]
                )
            else:
                # The first run backfills the full history, with no existing rows to merge.
                counts = _count_deltas(
                    batch.backfill(
                        TICKETS, _recompute_delivery(incoming_df, flags_df, workflow)
                    ),
                    1,
                )
            batch.replace(
                RECONCILIATION,
                counts.agg(*sum_columns(*RECONCILIATION.columns)).fillna(0),
            )

    was_applied = store.apply_once(label, write_batch)
    live_tickets, stored_rows = balance(store)
    if live_tickets != stored_rows:
        log.warning(
            "after %s, %d rows stand for %d tickets", label, stored_rows, live_tickets
        )
    return was_applied


def balance(store: Store) -> ReconciliationCounts:
    """Return the counts of non-deleted tickets and of delivery table rows."""
    return ReconciliationCounts(*(store.read(RECONCILIATION).first() or (0, 0)))


def read(store: Store) -> DataFrame:
    """Read the delivery model, with the number of runs that changed each ticket's rows."""
    is_priority = explode("delivered.flags").alias("is_priority")
    exploded_df = store.read(TICKETS).select(
        "issue_key", "delivered.*", is_priority, "revisions"
    )
    return exploded_df.select(*MODEL_COLUMNS, "revisions")


def _pack_records(records: DataFrame) -> DataFrame:
    fields = (
        col(name).cast(dtype).alias(name) for name, dtype in RECORD_FIELDS.items()
    )
    return records.select("issue_key", struct(*fields).alias("record"))


def _replace_portfolio(batch: Batch, portfolio: DataFrame) -> DataFrame:
    """Overwrite the portfolio and return the keys of stored tickets whose priority flags changed."""
    flags = sort_array(collect_list(struct("is_priority")))["is_priority"]
    old_df = batch.read(PORTFOLIO)
    new_df = batch.replace(
        PORTFOLIO, portfolio.groupBy("project_key").agg(flags.alias("flags"))
    )
    changed_projects = old_df.subtract(new_df).union(new_df.subtract(old_df))
    if not batch.holds(TICKETS) or changed_projects.isEmpty():
        return create_local_df(batch.store.spark, [], "issue_key string")
    keys = batch.read_versions(TICKETS).select("issue_key")
    return keys.join(changed_projects, project_key() == col("project_key"), "left_semi")


def _merge_ticket_parts(partial_dfs: list[DataFrame]) -> DataFrame:
    """Merge partial ticket records into one row per ticket."""
    min_aggs = (F.min(name).alias(name) for name in ("started_at", "done_at"))
    max_columns = ("record", "is_rework", "delivered", "revisions")
    max_aggs = (F.max(name).alias(name) for name in max_columns)
    return union_all(partial_dfs).groupBy("issue_key").agg(*min_aggs, *max_aggs)


def _recompute_delivery(
    tickets: DataFrame, portfolio: DataFrame, workflow: Workflow
) -> DataFrame:
    """Recompute each ticket's ``delivered`` struct and increment ``revisions`` if it changed."""
    delivery_struct = struct(
        *(col("record")[name].alias(name) for name in ATTRIBUTE_COLUMNS),
        workflow.hours("started_at", "done_at").alias("cycle_time_hours"),
        zeroifnull("is_rework").alias("is_rework"),
        coalesce("flags", array(lit(None).cast("string"))).alias("flags"),
    )
    new_delivered = when(~col("record.is_deleted"), delivery_struct)
    revisions = zeroifnull("revisions") + (
        ~new_delivered.eqNullSafe(col("delivered"))
    ).cast("int")
    joined_df = tickets.join(portfolio, project_key() == col("project_key"), "left")
    return joined_df.withColumns({"delivered": new_delivered, "revisions": revisions})


def _count_deltas(tickets: DataFrame, sign: int) -> DataFrame:
    return tickets.select(
        (sign * (~col("record.is_deleted")).cast("long")).alias("live_tickets"),
        (sign * array_size("delivered.flags")).alias("stored_rows"),
    )
