"""Incrementally maintained per-ticket tables and the reports derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flowgauge.model.changes import milestones
from flowgauge.operators.frames import sum_columns, union_all
from flowgauge.plans import refresh, upsert
from flowgauge.reports.dashboard import summarize_squad_totals
from flowgauge.reports.tallies import ADDITIVE_METRICS, aggregate_ticket_metrics
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.store import Batch, Snapshot, Table
from flowgauge.streaming.runner import StreamJob
from flowgauge.workflow import STANDARD, Workflow

CYCLE_TIMES = Table(
    "cycle_times",
    {
        "issue_key": "string",
        "started_at": "timestamp_ntz",
        "done_at": "timestamp_ntz",
        "cycle_time_hours": "double",
        "is_rework": "int",
        "last_status": "string",
    },
    key=["issue_key"],
)


@dataclass(frozen=True)
class IncrementalTotals:
    """Per-group totals over a stored ticket table, updated incrementally as tickets change.

    Attributes:
        groups: the string columns to group by.
        amounts: the integer metric columns. The first must be the group's ticket count.
        count: aggregates a subset of ticket rows into ``groups`` and ``amounts``.
        merged: merges existing ticket rows with incoming updates and returns the rows to upsert.
    """

    name: str
    tickets: Table
    groups: Sequence[str]
    amounts: Sequence[str]
    count: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def table(self) -> Table:
        """The table that stores the totals."""
        columns = dict.fromkeys(self.groups, "string") | dict.fromkeys(
            self.amounts, "bigint"
        )
        return Table(self.name, columns)

    def seed(self, batch: Batch, tickets: DataFrame) -> None:
        """Write the initial tickets and their totals."""
        batch.replace(self.table, self.count(batch.replace(self.tickets, tickets)))

    def adjust(self, batch: Batch, updates: DataFrame) -> None:
        """Upsert changed tickets, subtract their old values from the totals and add the new ones."""
        with ScratchFolder(batch.store.spark) as scratch:
            existing_df = scratch.keep(
                batch.lookup(self.tickets, updates.select("issue_key").distinct())
            )
            changed_df = batch.add(self.tickets, self.merged(existing_df, updates))
            previous_totals = self.count(
                existing_df.join(changed_df, "issue_key", "left_semi")
            )
            retractions = previous_totals.withColumns(
                {name: -col(name) for name in self.amounts}
            )
            totals = (
                union_all([batch.read(self.table), retractions, self.count(changed_df)])
                .groupBy(*self.groups)
                .agg(*sum_columns(*self.amounts))
            )
            batch.replace(self.table, totals.where(col(self.amounts[0]) > 0))


def cycle_time(changelog: DataFrame, workflow: Workflow = STANDARD) -> StreamJob:
    """Upsert the cycle time, rework flag and current status of changed tickets.

    This runs the batch aggregation directly on the stream. Spark keeps one small state row per
    ticket, so each micro-batch reads only its own changes.
    """
    return StreamJob(
        milestones(changelog, workflow).select(*CYCLE_TIMES.columns),
        lambda batch, changed_df: batch.add(CYCLE_TIMES, changed_df),
        lambda snapshot: snapshot.read(CYCLE_TIMES),
    )


def squad_summary(
    changelog: DataFrame,
    issues: DataFrame,
    projects: DataFrame,
    workflow: Workflow = STANDARD,
) -> StreamJob:
    """Maintain the squad summary from the change feed. Issues and projects are static inputs."""

    def merge_changes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        updates = refresh.get_ticket_updates(changes, workflow)
        return refresh.merged(existing_df.join(updates, "issue_key"), workflow)

    totals = IncrementalTotals(
        "squad_tallies",
        refresh.DELIVERY,
        ["squad"],
        ADDITIVE_METRICS,
        lambda df: aggregate_ticket_metrics(df, "squad"),
        merge_changes,
    )
    return StreamJob(
        changelog.where(col("field") == workflow.status_field),
        totals.adjust,
        lambda snapshot: summarize_squad_totals(snapshot.read(totals.table)),
        seed=lambda batch: totals.seed(
            batch, refresh.build_initial_rows(issues, projects)
        ),
    )


def board_counts(
    updates: DataFrame, issues: DataFrame, workflow: Workflow = STANDARD
) -> StreamJob:
    """Maintain ticket and point totals per squad and status across inserts, updates and deletes."""

    def aggregate_tickets(tickets: DataFrame) -> DataFrame:
        status = workflow.canonical("current_status").alias("status")
        return (
            upsert.live(tickets)
            .groupBy("squad", status)
            .agg(
                F.count("*").alias("tickets"),
                F.count("story_points").alias("pointed"),
                F.sum("story_points").alias("points"),
            )
        )

    def read_totals(snapshot: Snapshot) -> DataFrame:
        points = when(col("pointed") > 0, col("points"))
        return snapshot.read(totals.table).withColumn("points", points).drop("pointed")

    group_cols = ["squad", "status"]
    metric_cols = ["tickets", "pointed", "points"]
    totals = IncrementalTotals(
        "board_counts",
        upsert.TICKETS,
        group_cols,
        metric_cols,
        aggregate_tickets,
        upsert.merged,
    )
    return StreamJob(
        updates,
        totals.adjust,
        read_totals,
        seed=lambda batch: totals.seed(batch, upsert.before_updates(issues)),
    )
