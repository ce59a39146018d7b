"""K-means clustering of finished tickets into delivery patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_or,
    col,
    count_if,
    log1p,
    rint,
)

from flowgauge.model.changes import get_status_changes
from flowgauge.model.visits import (
    sum_hours_where,
    build_ticket_histories,
    build_status_visits,
)
from flowgauge.session import run_concurrently
from flowgauge.sources.scratch import ScratchFolder, materialize
from flowgauge.workflow import STANDARD, Workflow

SCORE_COLUMNS = ("work_score", "review_score", "bounce_score")

# Cluster centres are fitted on grid cells of this width, weighted by ticket count. Scores are
# log-scaled, so the number of cells stays small regardless of ticket volume.
CELL_WIDTH = 0.05
CELL_PARTITIONS = 2

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest cost.
SEEDS = (1, 2, 3, 4)


def delivery_scores(changelog: DataFrame, workflow: Workflow = STANDARD) -> DataFrame:
    """Compute ``log1p`` of work hours, review hours and rework count for each finished ticket."""
    is_rework = workflow.is_rework().alias("is_bounce")
    return (
        build_status_visits(
            build_ticket_histories(get_status_changes(changelog, workflow), is_rework)
        )
        .groupBy("issue_key")
        .agg(
            log1p(sum_hours_where(col("status") == workflow.start)).alias("work_score"),
            log1p(sum_hours_where(col("status") == workflow.review)).alias(
                "review_score"
            ),
            log1p(count_if("is_bounce")).alias("bounce_score"),
            bool_or(col("status") == workflow.done).alias("is_finished"),
        )
        .where("is_finished")
        .drop("is_finished")
    )


def delivery_patterns(
    changelog: DataFrame, workflow: Workflow = STANDARD, n_clusters: int = 4
) -> DataFrame:
    """Add the nearest cluster to ``delivery_scores`` as ``pattern``; 1 has the lowest score sum."""
    scores = materialize(delivery_scores(changelog, workflow))

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2 for name, value in zip(SCORE_COLUMNS, centre)
        )

    distances = array(*map(squared_distance, _fit_cluster_centers(scores, n_clusters)))
    nearest_cluster = array_position(distances, array_min(distances))
    return scores.withColumn("pattern", nearest_cluster.cast("int"))


def _fit_cluster_centers(scores: DataFrame, n_clusters: int) -> list[list[float]]:
    spark = scores.sparkSession
    cell_keys = [
        (rint(col(name) / CELL_WIDTH) * CELL_WIDTH).alias(name)
        for name in SCORE_COLUMNS
    ]
    kmeans = KMeans(k=n_clusters, weightCol="count", maxIter=100, tol=CELL_WIDTH / 50)
    with ScratchFolder(spark) as scratch:
        cell_counts = scratch.keep(scores.groupBy(*cell_keys).count())
        first_cells = cell_counts.select(*SCORE_COLUMNS).head(n_clusters + 1)
        if len(first_cells) <= n_clusters:
            return sorted(map(list, first_cells), key=_center_sort_key) or [
                [0.0] * len(SCORE_COLUMNS)
            ]
        # Fixed partitioning and sort order make initialization independent of input partitioning.
        points = (
            cell_counts.repartition(CELL_PARTITIONS, *SCORE_COLUMNS)
            .sortWithinPartitions(*SCORE_COLUMNS)
            .withColumn("features", array_to_vector(array(*SCORE_COLUMNS)))
        )
        models = run_concurrently(
            spark, lambda seed: kmeans.fit(points, {kmeans.seed: seed}), SEEDS
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centre.tolist() for centre in best_model.clusterCenters()),
        key=_center_sort_key,
    )


def _center_sort_key(centre: list[float]) -> tuple:
    return sum(centre), centre
