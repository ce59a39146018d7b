"""Predictions for new tickets, using only features available at creation time.

Both models are additive, with one coefficient per category seen in training. Unseen categories
are ignored. Tickets with identical features are aggregated into weighted rows before training, so
solver iterations never scan ticket-level data.

Training requires ``ticket_facts`` rows; scoring only needs plain ticket records.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    lit,
    ln,
)

from flowgauge.functions.durations import moment
from flowgauge.functions.text import strict_project_key
from flowgauge.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2024, 10, 1)

# These columns and the ticket key prefix are the only features the models may use.
CATEGORICAL_FEATURES = ("squad", "issue_type", "priority", "story_points")

# The solver stops when an iteration's relative improvement falls below ``tol``.
SOLVER_PARAMS = {"tol": 1e-10, "maxIter": 1000, "standardization": False}

# The partition count depends only on the example count, so sums are reproducible across clusters.
EXAMPLES_PER_TASK = 1_000_000

# L2 regularization strength, as the equivalent number of tickets shrinking each coefficient.
SHRINKAGE = 30.0

# Further digits depend on the order in which partial sums are added.
PREDICTION_DECIMALS = 6


def train_rework_risk(
    tickets: DataFrame, model_folder: str, before: datetime = TRAIN_BEFORE
) -> None:
    """Fit a logistic regression on tickets created before the cutoff; save it to a new folder."""
    train_df = tickets.where(col("created") < moment(before))
    examples = train_df.groupBy(
        _build_categorical_features().alias("traits"), col("is_rework").alias("label")
    ).count()
    _train(
        LogisticRegression(family="binomial", **SOLVER_PARAMS),
        examples,
        model_folder,
        unknown=0.5,
    )


def score_rework_risk(tickets: DataFrame, model_folder: str) -> DataFrame:
    """Add ``risk``, the probability of rework after review, using the saved model."""
    return _score(tickets, model_folder, "risk", col("prediction"))


def train_cycle_time(
    tickets: DataFrame, model_folder: str, before: datetime = TRAIN_BEFORE
) -> None:
    """Fit a linear regression for log cycle hours and save it to a new folder.

    Only tickets created and finished before the cutoff are used. Cycle times are long-tailed, so
    their geometric mean is close to the median, which minimizes absolute error.
    """
    train_df = tickets.where(
        (col("cycle_time_hours") > 0)
        & (greatest("created", "done_at") < moment(before))
    )
    log_hours = ln("cycle_time_hours").cast("decimal(14,12)")
    examples = train_df.groupBy(_build_categorical_features().alias("traits")).agg(
        avg(log_hours).cast("double").alias("label"), count("*").alias("count")
    )
    _train(
        LinearRegression(solver="l-bfgs", **SOLVER_PARAMS),
        examples,
        model_folder,
        unknown=0.0,
    )


def score_cycle_time(tickets: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_hours`` using the saved model."""
    return _score(tickets, model_folder, "predicted_hours", exp("prediction"))


# Maps each model name to its training and scoring functions.
MODELS = {
    "rework_risk": (train_rework_risk, score_rework_risk),
    "cycle_time": (train_cycle_time, score_cycle_time),
}


def filter_created_since(
    tickets: DataFrame, since: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return tickets created at or after ``since``, the holdout set for that training cutoff."""
    return tickets.where(col("created") >= moment(since))


def _build_categorical_features() -> Column:
    """Build an array of feature tokens such as ``squad=Ops``; a null value yields just the name.

    Keys without a hyphen share one prefix so that each does not become its own category.
    """
    features = {name: col(name) for name in CATEGORICAL_FEATURES} | {
        "prefix": strict_project_key()
    }
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def _train(
    estimator: Estimator, examples: DataFrame, model_folder: str, unknown: float
) -> None:
    """Fit and save a model, falling back to a constant: the only label, or ``unknown`` if none."""
    with ScratchFolder(examples.sparkSession) as scratch:
        examples = scratch.keep(examples)
        summary = examples.agg(
            count("*"), F.sum("count"), F.min("label"), F.max("label")
        )
        n_examples, n_tickets, min_label, max_label = summary.first()
        if min_label == max_label:
            log.warning(
                "the tickets teach nothing: the model gives every ticket the same answer"
            )
            constant = float(unknown if min_label is None else min_label)
            statement = f"SELECT *, {constant!r}D AS prediction FROM __THIS__"
            PipelineModel([SQLTransformer(statement=statement)]).save(model_folder)
            return
        # Safe to collect: with one token per coefficient, this is no larger than the model.
        vocabulary = (
            examples.select(explode("traits")).distinct().toArrow()[0].to_pylist()
        )
        encoder = CountVectorizerModel.from_vocabulary(
            sorted(vocabulary), "traits", "features"
        )
        estimator.setWeightCol("count").setRegParam(SHRINKAGE / n_tickets)
        partitioned_df = examples.repartition(
            1 + n_examples // EXAMPLES_PER_TASK, "traits"
        )
        sorted_df = partitioned_df.sortWithinPartitions("traits", "label")
        Pipeline(stages=[encoder, estimator]).fit(sorted_df).save(model_folder)


def _score(
    tickets: DataFrame, model_folder: str, output_col: str, score: Column
) -> DataFrame:
    scored = PipelineModel.load(model_folder).transform(
        tickets.withColumn("traits", _build_categorical_features())
    )
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    return scored.select(
        *tickets.columns, F.round(score, PREDICTION_DECIMALS).alias(output_col)
    )
