"""Completion time and probability estimates, including tickets that cycle time excludes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    product,
    when,
)

from flowgauge.functions.durations import MICROS_PER_DAY, micros_between
from flowgauge.functions.rounding import floor_div
from flowgauge.model.changes import (
    STATUS_COLUMNS,
    latest_change_time,
    get_status_changes,
)
from flowgauge.model.delivery import ticket_facts
from flowgauge.operators.frames import sum_columns
from flowgauge.workflow import STANDARD, Workflow

# Squads with more statuses than this use fixed-point iteration instead of a dense matrix solve.
MAX_MATRIX_STATUSES = 2000


def completion_survival(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute each squad's Kaplan-Meier curve: the fraction of started tickets still open by day.

    Unfinished tickets are right-censored when dropped, or otherwise at the latest changelog time.
    """
    dropped_at = when(
        col("last_status").isin(*workflow.dropped), col("last_changed_at")
    )
    observed_until = coalesce("done_at", dropped_at, latest_change_time(changelog))
    days = floor_div(micros_between("started_at", observed_until), MICROS_PER_DAY).cast(
        "int"
    )
    squad_window = Window.partitionBy("squad")
    conditional_survival = 1 - col("finished") / col("at_risk")
    return (
        ticket_facts(issues, changelog, workflow)
        .groupBy("squad", days.alias("day_no"))
        .agg(count("*").alias("leaving"), count("done_at").alias("finished"))
        .where(col("day_no") >= 0)
        .withColumn(
            "at_risk", F.sum("leaving").over(squad_window.orderBy(desc("day_no")))
        )
        .where(col("finished") > 0)
        .withColumn(
            "open_share",
            product(conditional_survival).over(squad_window.orderBy("day_no")),
        )
        .select("squad", "day_no", "at_risk", "finished", "open_share")
    )


def completion_odds(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Compute the probability that a ticket ends up done or dropped, per squad and status.

    Spark aggregates the changelog into status transition counts per squad. This small set of
    counts defines an absorbing Markov chain, which is solved exactly, with cycles of any length.
    """

    def solve_directly(
        source, target, transition_probs, exit_probs: np.ndarray
    ) -> np.ndarray:
        transition_matrix = np.zeros((len(exit_probs), len(exit_probs)))
        transition_matrix[source, target] = transition_probs
        # Mask closed cycles: they make the system singular and have zero absorption probability.
        can_exit = exit_probs.any(axis=1)
        while (
            frontier := ~can_exit & transition_matrix[:, can_exit].any(axis=1)
        ).any():
            can_exit |= frontier
        return np.linalg.solve(
            np.eye(len(exit_probs)) - transition_matrix * can_exit, exit_probs
        )

    def solve_iteratively(
        source, target, transition_probs, exit_probs: np.ndarray
    ) -> np.ndarray:
        probs, next_probs = None, exit_probs
        while not np.array_equal(probs, next_probs):
            probs, next_probs = next_probs, exit_probs.copy()
            np.add.at(next_probs, source, transition_probs[:, None] * probs[target])
        return probs

    def compute_absorption_probs(transitions: pd.DataFrame) -> pd.DataFrame:
        source, statuses = pd.factorize(transitions["from_status"], sort=True)
        target = statuses.get_indexer(transitions["to_status"])
        outgoing_counts = transitions.groupby(source)["moves"].sum().to_numpy()
        transition_probs = transitions["moves"].to_numpy() / outgoing_counts[source]
        exit_probs = np.zeros((len(statuses), 2))
        np.add.at(
            exit_probs,
            source,
            transition_probs[:, None]
            * transitions[["is_done", "is_dropped"]].to_numpy(),
        )
        solver = (
            solve_directly
            if len(statuses) <= MAX_MATRIX_STATUSES
            else solve_iteratively
        )
        is_internal = target >= 0
        probs = (
            solver(
                source[is_internal],
                target[is_internal],
                transition_probs[is_internal],
                exit_probs,
            ).clip(0, 1)
            + 0.0
        )
        return pd.DataFrame(
            {
                "squad": transitions["squad"].iloc[0],
                "status": statuses,
                "moves": outgoing_counts,
                "p_done": probs[:, 0],
                "p_dropped": np.minimum(probs[:, 1], 1 - probs[:, 0]),
            }
        )

    return (
        get_status_changes(changelog, workflow)
        .where(~col("from_status").isin(workflow.closed) & col("to_status").isNotNull())
        .groupBy("issue_key", *STATUS_COLUMNS)
        .agg(count_distinct("change_id").alias("moves"))
        .join(issues, "issue_key")
        .groupBy("squad", *STATUS_COLUMNS)
        .agg(*sum_columns("moves"))
        .withColumn("is_done", col("to_status") == workflow.done)
        .withColumn("is_dropped", col("to_status").isin(*workflow.dropped))
        .groupBy("squad")
        .applyInPandas(
            compute_absorption_probs,
            "squad string, status string, moves bigint, p_done double, p_dropped double",
        )
    )
