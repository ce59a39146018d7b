"""Pre-publication checks that reconcile counts in the model layers with the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from flowgauge.model.layers import Layers
from flowgauge.operators.frames import union_all

RESULT_COLUMNS = {
    "check_name": "string",
    "expected": "bigint",
    "actual": "bigint",
    "is_match": "boolean",
    "is_blocking": "boolean",
}


class Check(NamedTuple):
    """An equality check between two named counts. A blocking mismatch prevents publication."""

    name: str
    expected: str
    actual: str
    is_blocking: bool


MODELED_ROWS = Check("modeled_rows", "tickets", "model_rows", True)
COMPLETED_TICKETS = Check("completed_tickets", "done_in_log", "cycle_rows", True)
REPORTED_COMPLETED = Check(
    "reported_completed", "done_in_log", "completed_in_model", False
)
PROJECT_KEYS = Check("project_keys", "keyed_projects", "distinct_project_keys", False)
CHECKS = (MODELED_ROWS, COMPLETED_TICKETS, REPORTED_COMPLETED, PROJECT_KEYS)


class ReconciliationError(Exception):
    """Raised when a blocking check fails. ``failures`` holds the failed checks' result rows."""

    def __init__(self, failures: Sequence[Row]) -> None:
        lines = (
            f"{row.check_name}: expected {row.expected}, got {row.actual}"
            for row in failures
        )
        super().__init__("; ".join(lines))
        self.failures = failures


def run_reconciliation_checks(
    layers: Layers, checks: Sequence[Check] = CHECKS, of_log: DataFrame | None = None
) -> DataFrame:
    """Return one result row per check, computing only the counts that the checks require.

    Pass the result of ``compute_changelog_counts`` as ``of_log`` to reuse precomputed counts.
    """
    required_counts = {
        name for check in checks for name in (check.expected, check.actual)
    }
    count_dfs = [
        compute_changelog_counts(layers) if of_log is None else of_log,
        *_compute_table_counts(layers),
    ]
    counts = union_all(
        df for df in count_dfs if required_counts.intersection(df.columns)
    )
    results = [
        struct(
            lit(check.name).alias("check_name"),
            F.max(check.expected).alias("expected"),
            F.max(check.actual).alias("actual"),
            (F.max(check.expected) == F.max(check.actual)).alias("is_match"),
            lit(check.is_blocking).alias("is_blocking"),
        )
        for check in checks
    ]
    return counts.agg(array(*results).alias("results")).select(inline("results"))


def raise_on_blocking_failures(results: Iterable[Row]) -> None:
    """Raise ``ReconciliationError`` on any blocking mismatch from ``run_reconciliation_checks``."""
    failures = [row for row in results if row.is_blocking and not row.is_match]
    if failures:
        raise ReconciliationError(failures)


def compute_changelog_counts(layers: Layers) -> DataFrame:
    """Return the two counts that depend only on the changelog, one per row."""
    done = layers.canonical_changelog.where(
        col("to_status_canon") == layers.workflow.done
    )
    done_count = done.agg(count_distinct("issue_key").alias("done_in_log"))
    return union_all(
        [done_count, layers.cycle_time.agg(count("*").alias("cycle_rows"))]
    )


def _compute_table_counts(layers: Layers) -> list[DataFrame]:
    """Return the issue, delivery model and project counts as a single-row DataFrame per table."""
    return [
        layers.issues.agg(count("*").alias("tickets")),
        layers.delivery_model.agg(
            count("*").alias("model_rows"),
            count("cycle_time_hours").alias("completed_in_model"),
        ),
        layers.projects.agg(
            count("project_key").alias("keyed_projects"),
            count_distinct("project_key").alias("distinct_project_keys"),
        ),
    ]
