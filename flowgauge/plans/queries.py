"""Queries that run each batch job once on a folder of landed tables, writing to a scratch folder.

Each returns its output as read back. To persist the output, call the job with an output folder.
"""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from flowgauge.audits.reconciliation import ReconciliationError
from flowgauge.functions.durations import moment
from flowgauge.functions.sql_functions import quote_sql_string
from flowgauge.model.layers import Layers
from flowgauge.model.queries import cycle_time, delivery_model
from flowgauge.operators.frames import create_local_df
from flowgauge.plans import (
    catalog,
    csv_run,
    extracts,
    handoffs,
    refresh,
    upsert,
    warehouse,
)
from flowgauge.plans.loads import iter_loads_by_period
from flowgauge.sources.exports import unpacked
from flowgauge.sources.outbox import Outbox
from flowgauge.sources.positions import with_file_positions, with_file_metadata
from flowgauge.sources.records import SOURCES, get_rejected_rows
from flowgauge.sources.scratch import ScratchFolder, new_scratch_path
from flowgauge.sources.store import Store
from flowgauge.sources.tables import Tables, to_ddl
from flowgauge.workflow import STANDARD, Workflow

log = logging.getLogger(__name__)

INITIAL_LOAD_CUTOFF = datetime(2024, 10, 1)

# Every source is optional when replaying an archive, since some may be missing from it.
ALL_SOURCE_NAMES = tuple(catalog.SOURCE_TABLES)

DELIVERY_WITH_REVIEW_HOURS_SQL = """
    SELECT *
    FROM vw_squad_delivery
    LEFT JOIN (
        SELECT issue_key, sum(hours_in_status) AS review_hours
        FROM int_time_in_status
        WHERE status = :review
        GROUP BY issue_key
    ) USING (issue_key)
"""


def csv_to_extracts(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Run the batch pipeline on the archived CSV exports and return all five extracts as text."""
    # Use one file name per source to preserve export order, regardless of the original names.
    file_name = concat("source_name", lit(".csv"))
    with unpacked(
        Tables(spark, data_dir).export_lines.withColumn("file_name", file_name)
    ) as input_dir:
        output_dir = new_scratch_path(spark)
        publication = csv_run.run(
            spark, input_dir, output_dir, workflow, optional=ALL_SOURCE_NAMES
        )
    return extracts.read_as_text(publication)


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archived CSV exports as ``exported_*`` and return a load summary of all lines."""
    with unpacked(Tables(spark, data_dir).export_lines) as input_dir:
        loaded = catalog.load_sources(
            spark, input_dir, new_scratch_path(spark), optional=ALL_SOURCE_NAMES
        )
    catalog.register(loaded, prefix="exported_")
    return catalog.summarize_load(loaded)


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived lines that fail schema validation, each with its rejection reason."""
    lines = Tables(spark, data_dir).export_lines
    rejected_df = get_rejected_rows(*(source.parse(lines) for source in SOURCES))
    with Store(spark, new_scratch_path(spark)).batch("validation") as batch:
        quarantine_df = batch.replace(catalog.QUARANTINE, rejected_df)
    return quarantine_df.drop("line_text").withColumn(
        "line_no", col("line_no").cast("int")
    )


def _publish(
    tables: Tables,
    workflow: Workflow,
    output_dir: str,
    updated_issues: DataFrame | None = None,
    summary: extracts.ChangelogSummary | None = None,
) -> Outbox | None:
    """Publish, or return None if reconciliation fails. ``updated_issues`` also triggers a diff."""
    issues = tables.issues if updated_issues is None else updated_issues
    layers = Layers.over(issues, tables.changelog, tables.projects, workflow)
    try:
        return extracts.publish(
            layers,
            tables.incidents,
            output_dir,
            report_changes=issues is updated_issues,
            summary=summary,
        )
    except ReconciliationError as error:
        log.warning("nothing was published: %s", error)
        return None


def publish_extracts(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Publish the five extracts if reconciliation passes, and return the manifest either way."""
    publication = _publish(Tables(spark, data_dir), workflow, new_scratch_path(spark))
    if publication is None:
        unpublished_rows = [
            (extract.name, False, None, None) for extract in extracts.EXTRACTS
        ]
        return create_local_df(
            spark, unpublished_rows, to_ddl(extracts.MANIFEST_COLUMNS)
        )
    return extracts.read_metadata(publication, "manifest")


def published_rows(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Publish the five extracts and return their rows as text (empty if reconciliation fails)."""
    publication = _publish(Tables(spark, data_dir), workflow, new_scratch_path(spark))
    if publication is None:
        return create_local_df(spark, [], to_ddl(extracts.TEXT_COLUMNS))
    return extracts.read_as_text(publication)


def publication_changes(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Publish the extracts before and after applying ticket updates, and return the diff."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark)
    layers = Layers.over(tables.issues, tables.changelog, tables.projects, workflow)
    summary = extracts.ChangelogSummary(layers, ScratchFolder(spark))
    _publish(tables, workflow, output_dir, summary=summary)
    ticket_store = Store(spark, new_scratch_path(spark))
    upsert.seed(ticket_store, tables.issues)
    upsert.upsert(ticket_store, tables.issue_updates, "all")
    publication = _publish(
        tables, workflow, output_dir, upsert.read(ticket_store), summary
    )
    if publication is None:
        return create_local_df(spark, [], to_ddl(extracts.CHANGE_COLUMNS))
    return extracts.read_metadata(publication, extracts.CHANGES)


def delivery_extract(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Write the ticket-level extract as sorted CSV and return its rows numbered in file order."""
    model = delivery_model(spark, data_dir, workflow)
    exported_df = handoffs.export_delivery(model, new_scratch_path(spark))
    numbered_df = with_file_positions(
        with_file_metadata(exported_df), ScratchFolder(spark)
    )
    return numbered_df.select(col("position").alias("row_no"), *exported_df.columns)


def cycle_time_export(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Export each completed ticket's cycle time as CSV, with a header and nulls as empty fields."""
    cycle_time_df = cycle_time(spark, data_dir, workflow)
    return handoffs.export_csv(cycle_time_df, new_scratch_path(spark), "cycle_time")


def changelog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the changelog as CSV partitioned by month. Null strings are returned as empty."""
    changelog = Tables(spark, data_dir).changelog
    return handoffs.export_changelog(changelog, new_scratch_path(spark)).fillna("")


def issue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each ticket's squad, sprint and assignee."""
    return handoffs.store_versions(
        Tables(spark, data_dir).issue_updates, new_scratch_path(spark)
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Incrementally refresh a stored delivery table, with one run per arrival quarter."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_scratch_path(spark))
    refresh.seed(store, tables.issues, tables.projects)
    for load, label in iter_loads_by_period("quarter", tables.changelog, "change_id"):
        refresh.refresh(store, load, label, workflow)
    return refresh.read(store)


def issue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into a stored copy of the tickets, in weekly batches."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_scratch_path(spark))
    upsert.seed(store, tables.issues)
    for load, label in iter_loads_by_period("week", tables.issue_updates, "update_id"):
        upsert.upsert(store, load, label)
    return upsert.read(store)


def warehouse_views(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Define the six SQL views and query them for each ticket's metrics and hours in review."""
    warehouse.define_views(Tables(spark, data_dir), workflow)
    return spark.sql(DELIVERY_WITH_REVIEW_HOURS_SQL, {"review": workflow.review})


def view_sizes(
    spark: SparkSession, data_dir: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Define the six SQL views and return each view's name and row count."""
    warehouse.define_views(Tables(spark, data_dir), workflow)
    count_queries = (
        f"SELECT '{v}' AS view_name, count(*) AS n_rows FROM {v}"
        for v in warehouse.VIEWS
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def shared_views(
    spark: SparkSession,
    data_dir: str,
    workflow: Workflow = STANDARD,
    first_load_before: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Deploy catalog views and read totals from another session before and after a second load."""
    tables = Tables(spark, data_dir)
    reader_session = spark.newSession()
    database = f"trial_{uuid4().hex}"
    is_initial_load = col("loaded_at") < moment(first_load_before)

    def load_and_collect_totals(load: DataFrame, stage: str) -> list[tuple]:
        warehouse.land(load, database, "changelog", stage)
        totals = warehouse.compute_control_totals(
            reader_session, database, workflow
        ).collect()
        return [(stage, *row) for row in totals]

    spark.sql(
        f"CREATE DATABASE {database} LOCATION {quote_sql_string(new_scratch_path(spark))}"
    )
    try:
        warehouse.deploy_views(spark, database, workflow)
        for name in ("issues", "projects"):
            warehouse.land(tables.read(name), database, name, "all")
        rows = load_and_collect_totals(
            tables.changelog.where(is_initial_load), "before"
        )
        rows += load_and_collect_totals(
            tables.changelog.where(~is_initial_load), "after"
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    schema = "stage string, view_name string, n_rows bigint, control_total bigint"
    return create_local_df(spark, rows, schema)
