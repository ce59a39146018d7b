"""Incrementally refresh a stored delivery table from newly loaded changelog rows.

Each ticket stores its first start and completion times alongside its metrics. These can only
decrease and the rework flag is never reset, so runs need no history and loads are order-independent.

Changes for unknown keys are dropped, as in the delivery model. Use ``enrol`` to insert tickets
created after the table was seeded. If tickets can also be updated or deleted, or the portfolio
can change, use ``sync`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, struct

from flowgauge.model.changes import milestones
from flowgauge.model.delivery import MODEL_COLUMNS, with_milestones, with_priority
from flowgauge.plans.loads import arrival_period
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.store import Batch, Store, Table
from flowgauge.workflow import STANDARD, Workflow

HISTORY_COLUMNS = {
    "refreshed_in": "date",
    "started_at": "timestamp_ntz",
    "done_at": "timestamp_ntz",
}
DELIVERY = Table(
    "delivery", {**MODEL_COLUMNS, **HISTORY_COLUMNS}, key=["issue_key"], by_ticket=True
)

# Per-column functions that merge the stored value with the incoming one.
MERGE_FUNCTIONS = {
    "started_at": least,
    "done_at": least,
    "is_rework": greatest,
    "refreshed_in": greatest,
}


def build_initial_rows(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Build the table's initial rows, before any changelog rows are applied."""
    null_columns = dict.fromkeys(["cycle_time_hours", *HISTORY_COLUMNS], lit(None))
    return with_priority(issues, projects).withColumns(
        {**null_columns, "is_rework": lit(0)}
    )


def seed(store: Store, issues: DataFrame, projects: DataFrame) -> bool:
    """Create the table if it does not exist. Return whether anything was written."""
    if store.current().holds(DELIVERY):
        return False
    initial_df = build_initial_rows(issues, projects)
    return store.apply_once("seed", lambda batch: batch.replace(DELIVERY, initial_df))


def refresh(
    store: Store, load: DataFrame, label: str, workflow: Workflow = STANDARD
) -> bool:
    """Merge a changelog load, idempotently by label. Return whether anything was written."""

    def write_batch(batch: Batch) -> None:
        with ScratchFolder(store.spark) as scratch:
            # Materialize the updates so that the key lookup does not rescan the load.
            updates = scratch.keep(get_ticket_updates(load, workflow))
            batch.add(DELIVERY, merged(batch.paired(DELIVERY, updates), workflow))

    return store.apply_once(label, write_batch)


def enrol(
    store: Store,
    issues: DataFrame,
    changelog: DataFrame,
    projects: DataFrame,
    workflow: Workflow = STANDARD,
) -> int:
    """Insert missing tickets with their history backfilled. Return the number of rows inserted."""
    with store.batch("enrolment") as batch:
        new_issues = issues.join(batch.read(DELIVERY), "issue_key", "left_anti")
        tickets = with_milestones(new_issues, _compute_milestones(changelog, workflow))
        return batch.add(DELIVERY, with_priority(tickets, projects)).count()


def get_ticket_updates(load: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Return one row per ticket with a status change, with incoming values in a ``new`` struct."""
    return _compute_milestones(load, workflow).select(
        "issue_key", struct(*MERGE_FUNCTIONS).alias("new")
    )


def merged(tickets: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Merge incoming values into stored tickets already joined with ``get_ticket_updates``."""
    merged_columns = {
        name: merge_fn(name, f"new.{name}")
        for name, merge_fn in MERGE_FUNCTIONS.items()
    }
    hours = workflow.hours("started_at", "done_at")
    return tickets.withColumns(merged_columns).withColumn("cycle_time_hours", hours)


def read(store: Store) -> DataFrame:
    """Read the delivery model, with the quarter in which each ticket's last status row arrived."""
    return store.read(DELIVERY).select(*MODEL_COLUMNS, "refreshed_in")


def _compute_milestones(changelog: DataFrame, workflow: Workflow) -> DataFrame:
    return milestones(
        changelog, workflow, refreshed_in=F.max(arrival_period("quarter"))
    )
