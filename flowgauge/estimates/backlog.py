"""Monte Carlo forecast of the weeks each squad needs to clear its backlog, from past throughput."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowgauge.functions.calendar import period_of
from flowgauge.functions.durations import MICROS_PER_WEEK
from flowgauge.model.changes import first_entry, latest_change_time
from flowgauge.model.delivery import ticket_facts
from flowgauge.workflow import STANDARD, Workflow

CONFIDENCES = {"weeks_p50": 0.50, "weeks_p85": 0.85, "weeks_p95": 0.95}

# Enough simulations to estimate a probability to within about 0.002.
NUM_SIMULATIONS = 2**16


def backlog_forecast(
    issues: DataFrame, changelog: DataFrame, workflow: Workflow = STANDARD
) -> DataFrame:
    """Estimate the minimum weeks to clear each squad's never-closed tickets, per confidence level.

    Each simulated week samples its throughput from the squad's weekly history. The history runs
    from the first closed ticket up to, but excluding, the changelog's final partial week, and
    includes weeks with zero throughput. The forecast is 0 if there are no open tickets, and
    otherwise null if there is no history. Spark aggregates tickets to one row per squad and week;
    the simulation samples from those rows with a fixed seed.
    """
    count_columns = ["open_tickets", "history_weeks", *CONFIDENCES]

    def estimate_weeks(
        history: np.ndarray, open_tickets: int, confidence: float
    ) -> int:
        # Binary lifting: double the simulated horizon, then build the week count bit by bit, so a
        # thousand weeks take ten steps.
        permute = np.random.default_rng(0).permutation
        horizon_totals = [np.tile(history, NUM_SIMULATIONS // len(history) + 1)]
        while (horizon_totals[-1] >= open_tickets).mean() < max(CONFIDENCES.values()):
            horizon_totals.append(horizon_totals[-1] + permute(horizon_totals[-1]))
        insufficient_weeks, closed_totals = 0, 0
        for bit in reversed(range(len(horizon_totals) - 1)):
            candidate_totals = closed_totals + permute(horizon_totals[bit])
            if (candidate_totals >= open_tickets).mean() < confidence:
                insufficient_weeks = insufficient_weeks + 2**bit
                closed_totals = candidate_totals
        return insufficient_weeks + 1

    def forecast_squad(weekly_counts: pd.DataFrame) -> pd.DataFrame:
        open_tickets = weekly_counts.loc[
            weekly_counts["weeks_ago"].isna(), "count"
        ].sum()
        past_weeks = weekly_counts[weekly_counts["weeks_ago"] > 0]
        history = np.bincount(past_weeks["weeks_ago"].astype(int), past_weeks["count"])[
            1:
        ].astype(np.int64)
        if open_tickets and len(history):
            estimates = [
                estimate_weeks(history, open_tickets, level)
                for level in CONFIDENCES.values()
            ]
        else:
            estimates = [None if open_tickets else 0] * len(CONFIDENCES)
        row = weekly_counts["squad"].iloc[0], open_tickets, len(history), *estimates
        return pd.DataFrame([row], columns=["squad", *count_columns])

    tickets = ticket_facts(
        issues, changelog, workflow, closed_at=first_entry(*workflow.closed)
    )
    return (
        tickets.groupBy("squad", period_of("closed_at", MICROS_PER_WEEK).alias("week"))
        .count()
        .withColumn(
            "weeks_ago",
            period_of(latest_change_time(changelog), MICROS_PER_WEEK) - col("week"),
        )
        .groupBy("squad")
        .applyInPandas(
            forecast_squad,
            ", ".join(["squad string", *(f"{n} bigint" for n in count_columns)]),
        )
    )
