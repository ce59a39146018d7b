"""Unregularized OLS and Poisson regression: Spark aggregates, the driver solves a small system.

Both must detect when the data have no unique best fit, which a general-purpose solver would hide.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    ln,
    log1p,
    when,
)

from flowgauge.functions.text import project_key
from flowgauge.model.delivery import with_any_priority
from flowgauge.operators.frames import create_local_df
from flowgauge.reports.incidents import count_distinct_incidents
from flowgauge.reports.tallies import rework_share, aggregate_ticket_metrics
from flowgauge.sources.scratch import materialize

# Terms are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11

# Newton's method converges in a few iterations if a finite fit exists, and never otherwise.
MAX_NEWTON_STEPS = 60
CONVERGENCE_TOLERANCE = 1e-7

# If no finite fit exists, some fitted mean falls far below this fraction of the mean count.
NEAR_ZERO_RATIO = 1e-12


def cycle_time_drivers(tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Fit OLS for log cycle hours on priority, rework, type and size, with squad fixed effects.

    Using within-squad covariances is equivalent to fitting one intercept per squad. A
    coefficient of -0.1 means about 10% less time, all else being equal.
    """
    terms = {
        "priority": col("on_priority"),
        "rework": col("is_rework"),
        "bug": col("issue_type") == "Bug",
        "log_points": ln("story_points"),
    }
    variables = {**terms, "log_hours": ln("cycle_time_hours")}
    # Merging partial covariances leaves floating-point error where the result should be zero, which
    # would look like real variance. Only include a variable for squads in which it is not constant.
    has_variance = {name: F.min(name) < F.max(name) for name in variables}
    cross_products = {
        f"{left}_by_{right}": when(
            has_variance[left] & has_variance[right],
            covar_pop(left, right) * F.count("*"),
        )
        for left, right in combinations_with_replacement(variables, 2)
    }
    n_tickets, *upper_triangle = (
        with_any_priority(tickets, projects)
        .where((col("cycle_time_hours") > 0) & (col("story_points") > 0))
        .withColumns({name: value.cast("double") for name, value in variables.items()})
        .groupBy("squad")
        .agg(
            F.count("*").alias("n"),
            *(total.alias(name) for name, total in cross_products.items()),
        )
        .agg(*(coalesce(F.sum(name), lit(0)) for name in ("n", *cross_products)))
        .first()
    )
    moments = _build_symmetric_matrix(upper_triangle, len(variables))
    solution = _solve_normal_equations(moments[:-1, :-1], moments[:-1, -1])
    coefficients = [None] * len(terms) if solution is None else solution.tolist()
    rows = [(term, value, n_tickets) for term, value in zip(terms, coefficients)]
    schema = "term string, coefficient double, tickets bigint"
    return create_local_df(tickets.sparkSession, rows, schema)


def incident_rate_model(
    tickets: DataFrame, incidents: DataFrame, sprints: DataFrame
) -> DataFrame:
    """Return incidents per project and sprint, with the count predicted from volume and rework."""
    join_keys = ["project_key", "sprint"]
    observed = materialize(
        aggregate_ticket_metrics(tickets, project_key().alias("project_key"), "sprint")
        .join(sprints, "sprint", "left_semi")
        .join(count_distinct_incidents(incidents), join_keys, "left")
        .select(*join_keys, "completed", rework_share(), "incidents")
        .fillna({"incidents": 0})
    )
    terms = [log1p("completed"), col("rework_share")]
    return observed.withColumn(
        "expected_incidents", fit_poisson_mean(observed, "incidents", terms)
    )


def fit_poisson_mean(df: DataFrame, count: str, terms: Sequence[Column]) -> Column:
    """Fit a log-linear Poisson model with an intercept and return its mean as a column expression.

    The expression is null if no unique finite fit exists. Otherwise, failure to converge raises
    ``ArithmeticError``. Each iteration of Newton's method runs one aggregation.
    """
    terms = [lit(1.0), *terms]
    null_mean = lit(None).cast("double")

    def predict_mean(coefficients: np.ndarray) -> Column:
        return exp(
            sum(term * value for term, value in zip(terms, coefficients.tolist()))
        )

    mean_count = df.agg(avg(count)).first()[0]
    if not mean_count:
        return null_mean

    fitted, actual = col("fitted"), col(count)
    agg_exprs = (
        F.sum(when(actual > 0, actual * ln(fitted)).otherwise(0) - fitted),
        array(*(F.sum((actual - fitted) * term) for term in terms)),
        array(
            *(F.sum(fitted * a * b) for a, b in combinations_with_replacement(terms, 2))
        ),
    )
    best_coefs = np.zeros(len(terms))
    best_loglik = -np.inf
    step = np.eye(len(terms))[0] * np.log(mean_count)
    for _ in range(MAX_NEWTON_STEPS):
        trial_df = df.withColumn("fitted", predict_mean(best_coefs + step))
        loglik, gradient, fisher_info = trial_df.agg(*agg_exprs).first()
        if not (loglik > best_loglik or np.isclose(loglik, best_loglik, 1e-10)):
            step = step / 2
            continue
        best_coefs = best_coefs + step
        best_loglik = loglik
        step = _solve_normal_equations(
            _build_symmetric_matrix(fisher_info, len(terms)), np.array(gradient)
        )
        if step is None:
            return null_mean
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return predict_mean(best_coefs + step)
    min_fitted = df.agg(F.min(predict_mean(best_coefs))).first()[0]
    if min_fitted > NEAR_ZERO_RATIO * mean_count:
        raise ArithmeticError(
            f"the Poisson fit did not settle in {MAX_NEWTON_STEPS} steps"
        )
    return null_mean


def _build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_normal_equations(moments: np.ndarray, rhs: np.ndarray) -> np.ndarray | None:
    """Solve the normal equations, or return ``None`` if the terms are collinear."""
    scale = np.sqrt(moments.diagonal())
    if not (scale > 0).all():
        return None
    correlations = moments / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, rhs / scale) / scale
