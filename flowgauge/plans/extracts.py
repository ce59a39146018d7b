"""Atomically publish the dashboard's five CSV extracts once reconciliation checks pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from flowgauge.audits.reconciliation import (
    RESULT_COLUMNS,
    compute_changelog_counts,
    raise_on_blocking_failures,
    run_reconciliation_checks,
)
from flowgauge.functions.rounding import tenths
from flowgauge.functions.text import row_text
from flowgauge.model.delivery import MODEL_COLUMNS
from flowgauge.model.layers import Layers
from flowgauge.operators.frames import create_local_df, union_all
from flowgauge.reports import dashboard, flow, quality
from flowgauge.session import run_concurrently
from flowgauge.sources.csv_output import read_csv, write_csv
from flowgauge.sources.outbox import Outbox
from flowgauge.sources.scratch import ScratchFolder
from flowgauge.sources.tables import to_ddl

MANIFEST_COLUMNS = {
    "extract_name": "string",
    "is_published": "boolean",
    "n_rows": "bigint",
    "control_total": "double",
}

# Metadata written alongside the extracts: totals read back from the files, and check results.
METADATA_SCHEMAS = {"manifest": MANIFEST_COLUMNS, "checks": RESULT_COLUMNS}

TEXT_COLUMNS = {"extract_name": "string", "row_text": "string"}
CHANGES = "changes"
CHANGE_COLUMNS = {**TEXT_COLUMNS, "n_before": "bigint", "n_after": "bigint"}


@dataclass(frozen=True)
class ChangelogSummary:
    """Changelog aggregates used by a publication, each computed lazily and cached.

    They do not depend on tickets or projects, so publications with the same changelog and
    workflow can share an instance until its ``scratch`` folder is cleaned up.
    """

    layers: Layers
    scratch: ScratchFolder

    @cached_property
    def milestones(self) -> DataFrame:
        """Materialized milestones, one row per ticket with changelog history."""
        return self.scratch.keep(self.layers.milestones)

    @cached_property
    def counts(self) -> DataFrame:
        """The two reconciliation counts from ``compute_changelog_counts``."""
        counts = compute_changelog_counts(
            replace(self.layers, milestones=self.milestones)
        )
        return create_local_df(self.scratch.spark, counts.collect(), counts.schema)

    @cached_property
    def bottleneck(self) -> DataFrame:
        """Materialized bottleneck report, one row per status with a completed visit."""
        return self.scratch.keep(flow.bottleneck(self.layers.time_in_status))


@dataclass(frozen=True)
class Extract:
    """Definition of a published table.

    Attributes:
        build: builds the sorted rows from the model layers, changelog summary and incidents.
        columns: the schema that consumers can rely on.
        control: the column summed for the manifest's control total, so consumers can verify a copy.
    """

    name: str
    build: Callable[[Layers, ChangelogSummary, DataFrame], DataFrame]
    columns: Mapping[str, str]
    control: str

    def read(self, publication: Outbox) -> DataFrame:
        """Read this extract from the published CSV files."""
        return read_csv(
            publication.spark, publication.folder_of(self.name), self.columns
        )


def sort_model(model: DataFrame) -> DataFrame:
    """Sort the delivery model for export."""
    return model.orderBy("squad", "sprint", "issue_key", "is_priority")


def _build_delivery_model(
    layers: Layers, summary: ChangelogSummary, incidents: DataFrame
) -> DataFrame:
    return sort_model(layers.delivery_model)


def _build_squad_summary(
    layers: Layers, summary: ChangelogSummary, incidents: DataFrame
) -> DataFrame:
    return dashboard.squad_summary(layers.delivery_model).orderBy(
        dashboard.slowest_squad_first()
    )


def _build_bottleneck(
    layers: Layers, summary: ChangelogSummary, incidents: DataFrame
) -> DataFrame:
    return summary.bottleneck.orderBy(flow.longest_wait_first())


def _build_throughput_quality(
    layers: Layers, summary: ChangelogSummary, incidents: DataFrame
) -> DataFrame:
    throughput = dashboard.sprint_throughput(layers.delivery_model)
    report = quality.throughput_quality(throughput, incidents, layers.projects)
    return report.orderBy(quality.by_sprint_name())


def _build_priority_comparison(
    layers: Layers, summary: ChangelogSummary, incidents: DataFrame
) -> DataFrame:
    report = dashboard.priority_comparison(layers.delivery_model)
    return report.orderBy(dashboard.fastest_bucket_first())


EXTRACTS = (
    Extract(
        "delivery_model",
        _build_delivery_model,
        MODEL_COLUMNS,
        control="cycle_time_hours",
    ),
    Extract(
        "squad_summary",
        _build_squad_summary,
        dashboard.SQUAD_SUMMARY_COLUMNS,
        control="avg_cycle_hours",
    ),
    Extract(
        "bottleneck",
        _build_bottleneck,
        {"status": "string", "avg_hours_in_status": "double", "n": "bigint"},
        control="avg_hours_in_status",
    ),
    Extract(
        "throughput_quality",
        _build_throughput_quality,
        {
            "sprint": "string",
            "squad": "string",
            "completed": "bigint",
            "rework_pct": "double",
            "post_release_incidents": "bigint",
        },
        control="post_release_incidents",
    ),
    Extract(
        "priority_comparison",
        _build_priority_comparison,
        {"bucket": "string", "tickets": "bigint", "avg_cycle_hours": "double"},
        control="avg_cycle_hours",
    ),
)


def publish(
    layers: Layers,
    incidents: DataFrame,
    output_dir: str,
    *,
    report_changes: bool = False,
    summary: ChangelogSummary | None = None,
) -> Outbox:
    """Build and reconcile the model, then overwrite each extract at ``<output_dir>/<name>``.

    The manifest and check results are written alongside the extracts. Once requested, a row-level
    diff is also written on this and every later run. If the job fails mid-write, or a blocking
    check raises ``ReconciliationError``, the previous publication is left unchanged.

    To publish several sets of tickets against one changelog, pass the same ``summary`` each time.
    """
    spark = incidents.sparkSession
    publication = Outbox(spark, output_dir)
    with ScratchFolder(spark) as scratch, publication.replacing() as staging:
        summary = summary or ChangelogSummary(layers, scratch)
        layers = layers.built(scratch, summary.milestones)
        check_results = run_reconciliation_checks(
            layers, of_log=summary.counts
        ).collect()
        raise_on_blocking_failures(check_results)

        def write_extract(extract: Extract) -> tuple:
            write_csv(
                extract.build(layers, summary, incidents),
                staging.folder_of(extract.name),
            )
            total = coalesce(F.sum(tenths(extract.control)), lit(0)) / 10
            return (
                extract.name,
                True,
                *extract.read(staging).agg(count("*"), total).first(),
            )

        metadata = {
            "manifest": run_concurrently(spark, write_extract, EXTRACTS),
            "checks": check_results,
        }
        for name, rows in metadata.items():
            metadata_df = create_local_df(
                spark, rows, to_ddl(METADATA_SCHEMAS[name])
            ).coalesce(1)
            write_csv(metadata_df, staging.folder_of(name))
        if report_changes or CHANGES in publication.names():
            write_csv(
                diff_publications(publication, staging), staging.folder_of(CHANGES)
            )
    return publication


def read_metadata(publication: Outbox, name: str) -> DataFrame:
    """Read a publication's ``manifest``, ``checks`` or ``changes`` table."""
    columns = CHANGE_COLUMNS if name == CHANGES else METADATA_SCHEMAS[name]
    return read_csv(publication.spark, publication.folder_of(name), columns)


def read_as_text(publication: Outbox) -> DataFrame:
    """Return every published row serialized as ``row_text``, skipping unpublished extracts."""
    published_names = publication.names()
    text_dfs = [
        extract.read(publication).select(lit(extract.name), row_text(extract.columns))
        for extract in EXTRACTS
        if extract.name in published_names
    ]
    empty_df = create_local_df(publication.spark, [], to_ddl(TEXT_COLUMNS))
    return union_all(df.toDF(*TEXT_COLUMNS) for df in [*text_dfs, empty_df])


def diff_publications(before: Outbox, after: Outbox) -> DataFrame:
    """Return rows whose counts differ between two publications. A modified row appears twice."""
    is_later = col("is_later").isNotNull()
    return (
        union_all(
            [
                read_as_text(before),
                read_as_text(after).withColumn("is_later", lit(True)),
            ]
        )
        .groupBy(*TEXT_COLUMNS)
        .agg(count_if(~is_later).alias("n_before"), count_if(is_later).alias("n_after"))
        .where("n_before <> n_after")
    )
