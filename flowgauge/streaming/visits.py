"""Incrementally maintained status visits, and alerts for reviews that exceed their target time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from flowgauge.functions.calendar import month_of
from flowgauge.functions.durations import MICROS_PER_HOUR, add_micros
from flowgauge.model.changes import LOG_ORDER, STATUS_COLUMNS, get_status_changes
from flowgauge.model.visits import is_closed, build_status_visits
from flowgauge.operators.frames import union_all
from flowgauge.operators.histories import Histories
from flowgauge.operators.joins import prepare_for_skew_join
from flowgauge.operators.ranking import get_latest_per_key
from flowgauge.reports.reviews import REVIEW_TARGET_HOURS
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.store import Batch, Snapshot, Table
from flowgauge.streaming.runner import StreamJob
from flowgauge.workflow import STANDARD, Workflow

ENTRY_CHANGE_COLUMNS = {"change_id": "bigint", "issue_key": "string"}
TIMESTAMP_TYPE = "timestamp_ntz"

VISITS = Table(
    "visits",
    {
        **ENTRY_CHANGE_COLUMNS,
        "status": "string",
        "entered_at": TIMESTAMP_TYPE,
        "left_at": TIMESTAMP_TYPE,
        "left_month": "string",
    },
    key=["change_id"],
    partition="left_month",
    by_ticket=True,
)
ALERTS = Table(
    "alerts",
    {
        **ENTRY_CHANGE_COLUMNS,
        "entered_at": TIMESTAMP_TYPE,
        "due_at": TIMESTAMP_TYPE,
        "left_at": TIMESTAMP_TYPE,
        "is_withdrawn": "boolean",
    },
    key=[*ENTRY_CHANGE_COLUMNS],
    by_ticket=True,
)
PENDING_ALERTS = Table(
    "not_yet_due", {**ENTRY_CHANGE_COLUMNS, "entered_at": TIMESTAMP_TYPE}
)
MAX_EVENT_TIME = Table("clock", {"changed_at": TIMESTAMP_TYPE})

# Sentinel ``left_month`` value for open visits. It sorts after every real month.
OPEN_PARTITION = "open"


def merge_visits(batch: Batch, changes: DataFrame) -> DataFrame:
    """Merge status changes into the stored visits and return the new or shortened visits.

    The scan is pruned to the batch's ticket blocks, from the month of its earliest change onward.
    Each ticket's history is re-sorted only from its earliest new change.
    """
    events = changes.select(
        "issue_key", *LOG_ORDER, "to_status", lit(False).alias("is_known")
    )
    with ScratchFolder(batch.store.spark) as scratch:
        if batch.holds(VISITS):
            events = events.unionByName(
                scratch.keep(_read_affected_changes(batch, changes))
            )
        # A redelivered change sorts immediately before its stored copy and does not open a visit.
        histories = Histories.of(events, "issue_key", [*LOG_ORDER, "is_known"])
        is_duplicate = col("next_change_id").eqNullSafe(col("change_id"))
        is_unchanged = col("is_known") & coalesce("next_is_known", lit(True))
        changed_visits = build_status_visits(histories).where(
            ~is_duplicate & ~is_unchanged
        )
        left_month = coalesce(month_of("left_at"), lit(OPEN_PARTITION))
        return batch.add(VISITS, changed_visits.withColumn("left_month", left_month))


def _read_affected_changes(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Read each ticket's stored changes, starting with the last one before its earliest new change.

    Superseded visit versions are also read, which avoids deduplicating the whole table. They can
    only add older changes, and the grouping keeps just the latest of those.
    """
    earliest_changes = changes.groupBy("issue_key").agg(
        F.min("changed_at").alias("since")
    )
    # Grouping by one struct does not rely on the join's partitioning, so Spark can split skewed
    # join partitions.
    group_key = struct(
        "issue_key", when(col("entered_at") >= col("since"), col("change_id"))
    )
    candidates = (
        snapshot.read_versions(VISITS, near=changes)
        .where(
            col("left_month") >= changes.agg(month_of(F.min("changed_at"))).first()[0]
        )
        .join(
            snapshot.probe(VISITS, prepare_for_skew_join(earliest_changes)), "issue_key"
        )
        .where(~is_closed() | (col("left_at") >= col("since")))
        .select(
            "issue_key",
            col("entered_at").alias("changed_at"),
            "change_id",
            col("status").alias("to_status"),
            group_key.alias("slot"),
        )
    )
    existing_changes = get_latest_per_key(candidates, ["slot"], LOG_ORDER)
    return existing_changes.drop("slot").withColumn("is_known", lit(True))


def time_in_status(changelog: DataFrame, workflow: Workflow = STANDARD) -> StreamJob:
    """Write status visits as they close. A late-arriving change splits the visit it falls in."""

    def read_closed_visits(snapshot: Snapshot) -> DataFrame:
        hours = workflow.hours("entered_at", "left_at")
        closed_visits = snapshot.read(VISITS).where(is_closed()).drop("left_month")
        return closed_visits.withColumn("hours_in_status", hours)

    stream_df = get_status_changes(changelog, workflow).select(
        "issue_key", *LOG_ORDER, "to_status"
    )
    return StreamJob(stream_df, merge_visits, read_closed_visits)


def review_alerts(
    changelog: DataFrame,
    workflow: Workflow = STANDARD,
    target_hours: float = REVIEW_TARGET_HOURS,
) -> StreamJob:
    """Alert when the max event time passes a review's due time, even if its ticket is inactive.

    A subsequent change closes the alert. A late-arriving change that ends the review on time
    withdraws it. Open reviews that are not yet due are stored separately, so only they are
    re-evaluated in each batch.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        event_times = union_all(
            [batch.read(MAX_EVENT_TIME), batch_df.select("changed_at")]
        )
        max_event_time = batch.replace(
            MAX_EVENT_TIME, event_times.agg(F.max("changed_at").alias("changed_at"))
        ).scalar()
        changed_visits = merge_visits(batch, get_status_changes(batch_df, workflow))
        changed_visits = changed_visits.where(col("status") == workflow.review)
        reviews = (
            union_all(
                [
                    changed_visits,
                    batch.read(PENDING_ALERTS).join(
                        changed_visits, "change_id", "left_anti"
                    ),
                ]
            )
            .withColumn(
                "due_at",
                add_micros("entered_at", round(target_hours * MICROS_PER_HOUR)),
            )
            .withColumn(
                "is_withdrawn", coalesce("left_at", max_event_time) <= col("due_at")
            )
        )
        on_time_reviews = reviews.where("is_withdrawn")
        invalidated_alerts = batch.lookup(
            ALERTS, on_time_reviews.select(*ENTRY_CHANGE_COLUMNS)
        )
        overdue_reviews = reviews.where(~col("is_withdrawn"))
        batch.add(
            ALERTS,
            union_all(
                [
                    overdue_reviews,
                    invalidated_alerts.withColumn("is_withdrawn", lit(True)),
                ]
            ),
        )
        batch.replace(PENDING_ALERTS, on_time_reviews.where(~is_closed()))

    def read_valid_alerts(snapshot: Snapshot) -> DataFrame:
        return snapshot.read(ALERTS).where(~col("is_withdrawn")).drop("is_withdrawn")

    stream_df = changelog.select("issue_key", *LOG_ORDER, "field", *STATUS_COLUMNS)
    return StreamJob(stream_df, process_batch, read_valid_alerts)
