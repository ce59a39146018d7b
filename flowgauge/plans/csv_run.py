"""End-to-end batch pipeline from a folder of raw CSV exports to the five dashboard extracts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowgauge.model.layers import Layers
from flowgauge.operators.ranking import get_latest_per_key
from flowgauge.plans.catalog import SOURCE_TABLES, load_sources
from flowgauge.plans.extracts import publish
from flowgauge.sources.outbox import Outbox
from flowgauge.workflow import STANDARD, Workflow


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    workflow: Workflow = STANDARD,
    *,
    optional: Collection[str] = (),
    by_header: bool = False,
) -> Outbox:
    """Load the exports into ``sources`` and publish to ``extracts``, both in the output folder.

    Tickets and projects are deduplicated by key, keeping the last exported line. Line order also
    breaks ties between changes with the same timestamp. Returns the published outbox.

    Every source the extracts read must have a file unless listed in ``optional``, since the quality
    checks would pass on empty input. See ``load_sources`` for all validation errors.
    """
    sources_folder = f"{output_folder}/sources"
    optional = {*optional, "sprints"}
    catalog = load_sources(
        spark, input_folder, sources_folder, optional=optional, by_header=by_header
    )
    source_dfs = {name: catalog.read(table) for name, table in SOURCE_TABLES.items()}
    layers = Layers.over(
        _deduplicate_by_key(source_dfs["issues"], "issue_key"),
        source_dfs["changelog"].withColumnRenamed("line_id", "change_id"),
        _deduplicate_by_key(source_dfs["projects"], "project_key"),
        workflow,
    )
    return publish(layers, source_dfs["incidents"], f"{output_folder}/extracts")


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the last line for each key, plus all lines with a null key."""
    has_key = col(key).isNotNull()
    return get_latest_per_key(df.where(has_key), [key], ["line_id"]).unionByName(
        df.where(~has_key)
    )
