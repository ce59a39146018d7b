"""Derive each ticket's latest record and SCD Type 2 history from the update feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from flowgauge.operators.histories import Histories
from flowgauge.operators.ranking import get_latest_per_key
from flowgauge.sources.scratch import materialize
from flowgauge.sources.tables import TICKET_RECORD_COLUMNS

# Sort order for a ticket's records, based on event time rather than arrival time.
UPDATE_ORDER = ("updated_at", "update_id")

# Ticket attributes needed to reproduce historical reports.
TRACKED_COLUMNS = ("squad", "sprint", "assignee_id")


def get_latest_records(updates: DataFrame) -> DataFrame:
    """Return each ticket's latest record, including deletes, with its ``n_versions`` count."""
    records = updates.select(
        "issue_key", *TICKET_RECORD_COLUMNS, "is_deleted", "update_id", "updated_at"
    )
    n_versions = count_distinct("update_id").alias("n_versions")
    return get_latest_per_key(records, ["issue_key"], UPDATE_ORDER, n_versions)


def build_scd2_history(
    updates: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per interval in which a ticket existed with unchanged ``tracked_columns``.

    ``valid_to`` is exclusive, and null for the current version. If several of a ticket's records
    share a timestamp, only the one with the highest ``update_id`` is used.
    """
    state = when(~col("is_deleted"), struct(*tracked_columns)).alias("state")
    records = updates.select("issue_key", *UPDATE_ORDER, state)
    deduplicated = get_latest_per_key(
        records, ["issue_key", "updated_at"], ["update_id"]
    )

    # Emit each version from its last record, where the next record's timestamp gives valid_to.
    is_state_boundary = ~col("state").eqNullSafe(col("next_state"))
    is_version_end = is_state_boundary & col("state").isNotNull()
    running_aggs = {
        "earlier_versions": (F.sum, is_version_end.cast("long")),
        "last_turn": (F.max, when(is_state_boundary, col("next_updated_at"))),
        "first_seen": (F.min, col("updated_at")),
    }
    return (
        Histories.of(
            materialize(deduplicated.drop("update_id")), "issue_key", ["updated_at"]
        )
        .with_next("state")
        .accumulate(running_aggs, inclusive=False)
        .rows.where(is_version_end)
        .select(
            "issue_key",
            (coalesce("earlier_versions", lit(0)) + 1).alias("version_no"),
            "state.*",
            coalesce("last_turn", "first_seen", "updated_at").alias("valid_from"),
            col("next_updated_at").alias("valid_to"),
        )
    )
