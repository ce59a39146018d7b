"""The command line: one subcommand for each job that a scheduler or an analyst would start."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowgauge.audits.queries import reconciliation_gate
from flowgauge.audits.reconciliation import (
    ReconciliationError,
    raise_on_blocking_failures,
)
from flowgauge.learning import forecasts
from flowgauge.model.layers import Layers
from flowgauge.model.queries import delivery_model, ticket_facts
from flowgauge.plans import (
    catalog,
    csv_run,
    extracts,
    handoffs,
    refresh,
    sync,
    upsert,
    warehouse,
)
from flowgauge.registry import all_queries
from flowgauge.session import build_session
from flowgauge.sources.csv_output import write_csv
from flowgauge.sources.exports import restore_files
from flowgauge.sources.outbox import Outbox
from flowgauge.sources.records import RefusedExports
from flowgauge.sources.store import Store
from flowgauge.sources.tables import Tables, read_landed
from flowgauge.streaming import defects, drop_folder, status_log, tickets, visits
from flowgauge.streaming.runner import StreamJob
from flowgauge.workflow import STANDARD, Workflow

MAX_DISPLAY_ROWS = 50

# The extracts that are short enough to print after a run.
SUMMARY_EXTRACTS = ("squad_summary", "bottleneck", "priority_comparison")

STREAM_JOBS: dict[str, Callable[[Tables, Workflow], StreamJob]] = {
    "csv_drop": lambda t, rules: drop_folder.csv_drop(t.spark, t.folder),
    "changelog_ingest": lambda t, rules: status_log.changelog_ingest(
        t.stream("changelog"), rules
    ),
    "rework_windows": lambda t, rules: status_log.rework_windows(
        t.stream("changelog"), rules
    ),
    "cycle_time": lambda t, rules: tickets.cycle_time(t.stream("changelog"), rules),
    "time_in_status": lambda t, rules: visits.time_in_status(
        t.stream("changelog"), rules
    ),
    "review_alerts": lambda t, rules: visits.review_alerts(
        t.stream("changelog"), rules
    ),
    "squad_summary": lambda t, rules: tickets.squad_summary(
        t.stream("changelog"), t.issues, t.projects, rules
    ),
    "board_counts": lambda t, rules: tickets.board_counts(
        t.stream("issue_updates"), t.issues, rules
    ),
    "escaped_defects": lambda t, rules: defects.escaped_defects(
        t.stream("incidents"), t.stream("changelog"), rules
    ),
}

ARGUMENT_HELP = {
    "data_dir": "folder of landed Parquet tables",
    "csv_dir": "folder of raw CSV exports",
    "input_dir": "folder of landed tables; for csv_drop, the drop folder",
    "output_dir": "folder in which the job keeps its output",
    "load": "Parquet file or folder with the newly arrived rows",
    "label": "name of this load; one that was already applied is skipped",
    "model_dir": "folder of the saved model",
    "date": "the UTC day that divides older tickets from newer ones, such as 2024-10-01",
    "statement": "a query over the landed tables and the six views",
    "database": "catalog database that holds the landed tables and the six views",
    "--save": "write the result to this new folder instead of showing its first rows",
}

FLAG_HELP = {
    "--by-header": "find each file's columns by its header instead of by position",
    "--report-changes": "also write the rows that differ from the last publication",
}

# What a run of sync may be given, and the landed table that each is shaped like.
SYNC_FEEDS = {
    "issues": "issues",
    "changes": "changelog",
    "updates": "issue_updates",
    "portfolio": "projects",
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV exports, reconcile the model and publish the five extracts."""
    how = {"optional": args.optional, "by_header": args.by_header}
    _show_publication(
        csv_run.run(spark, args.csv_dir, args.output_dir, args.workflow, **how)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV exports into typed tables, quarantining bad lines."""
    how = {"optional": args.optional, "by_header": args.by_header}
    _show(
        catalog.summarize_load(
            catalog.load_sources(spark, args.csv_dir, args.output_dir, **how)
        )
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Write the archived export lines back into a new folder of CSV files, to load them again."""
    restore_files(Tables(spark, args.data_dir).export_lines, args.csv_dir)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the reconciliation gate. Exits with 1 if a blocking check fails."""
    results = reconciliation_gate(spark, args.data_dir, args.workflow).collect()
    for row in results:
        print(f"{row.check_name}: expected {row.expected}, got {row.actual}")
    raise_on_blocking_failures(results)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the five extracts from landed tables, if the reconciliation gate allows it."""
    tables = Tables(spark, args.data_dir)
    layers = Layers.over(
        tables.issues, tables.changelog, tables.projects, args.workflow
    )
    how = {"report_changes": args.report_changes}
    _show_publication(
        extracts.publish(layers, tables.incidents, args.output_dir, **how)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Replace one table handed to other tools."""
    tables = Tables(spark, args.data_dir)
    if args.name == "changelog":
        handoffs.export_changelog(tables.changelog, args.output_dir)
    elif args.name == "versions":
        handoffs.store_versions(tables.issue_updates, args.output_dir)
    else:
        model = delivery_model(spark, args.data_dir, args.workflow)
        handoffs.export_delivery(model, args.output_dir)
    _status(spark, args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of the change log into the stored delivery table."""
    tables = Tables(spark, args.data_dir)
    store = Store(spark, args.output_dir)
    refresh.seed(store, tables.issues, tables.projects)
    load = read_landed(spark, args.load, "changelog")
    _print_batch_status(
        args.label, refresh.refresh(store, load, args.label, args.workflow)
    )


def _enrol(spark: SparkSession, args: Namespace) -> None:
    """Add to the stored delivery table the tickets that it lacks, with their history so far."""
    tables = Tables(spark, args.data_dir)
    store = Store(spark, args.output_dir)
    added = refresh.enrol(
        store, tables.issues, tables.changelog, tables.projects, args.workflow
    )
    print(f"rows added: {added}")


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Bring a stored delivery table in line with new changes, ticket records or projects."""
    given = {name: path for name in SYNC_FEEDS if (path := getattr(args, name))}
    feeds = {
        name: read_landed(spark, path, SYNC_FEEDS[name]) for name, path in given.items()
    }
    store = Store(spark, args.output_dir)
    _print_batch_status(
        args.label, sync.sync(store, args.label, workflow=args.workflow, **feeds)
    )
    print("live tickets: {}, stored rows: {}".format(*sync.balance(store)))


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of ticket records into the stored ticket table."""
    store = Store(spark, args.output_dir)
    upsert.seed(store, Tables(spark, args.data_dir).issues)
    load = read_landed(spark, args.load, "issue_updates")
    _print_batch_status(args.label, upsert.upsert(store, load, args.label))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job. Without --every, it stops once it has caught up."""
    job = STREAM_JOBS[args.name](Tables(spark, args.input_dir), args.workflow)
    if args.every:
        job.start(args.output_dir, args.every).awaitTermination()
    else:
        _show(job.catch_up(args.output_dir))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the tickets from before a date, and save it in a new folder."""
    train, _ = forecasts.MODELS[args.name]
    facts = ticket_facts(spark, args.data_dir, args.workflow)
    train(facts, args.model_dir, datetime.fromisoformat(args.date))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to the tickets created from a date on. It needs no change log."""
    _, score = forecasts.MODELS[args.name]
    issues = Tables(spark, args.data_dir).issues
    newer = forecasts.filter_created_since(issues, datetime.fromisoformat(args.date))
    _show_or_save(score(newer, args.model_dir), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the queries that 'list' names."""
    query = all_queries()[args.name]
    takes_rules = "workflow" in inspect.signature(query).parameters
    _show_or_save(
        query(spark, args.data_dir, *([args.workflow] if takes_rules else [])), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Define the six model views and run a statement of your own."""
    warehouse.define_views(Tables(spark, args.data_dir), args.workflow)
    _show_or_save(spark.sql(args.statement), args)


def _deploy(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the six model views in a catalog database, for other sessions to read."""
    warehouse.deploy_views(spark, args.database, args.workflow)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append one load to a table beneath the deployed views."""
    load = read_landed(spark, args.load, args.name)
    _print_batch_status(
        args.label, warehouse.land(load, args.database, args.name, args.label)
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """List an output folder's applied batches, and its current and superseded subfolders."""
    store = Store(spark, args.output_dir)
    outbox = Outbox(spark, args.output_dir)
    print("applied", *store.applied())
    stored = store.current().segments
    for name in outbox.names():
        segments = [
            f"{store.folder}/{segment.folder}" for segment in stored.get(name, [])
        ]
        print("current", name, *(segments or [outbox.folder_of(name)]))
    for folder in store.superseded() + outbox.superseded():
        print("superseded", folder)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_batch_status(label: str, was_applied: bool) -> None:
    print(f"{label}: {'applied' if was_applied else 'skipped, already applied'}")


def _show_or_save(rows: DataFrame, args: Namespace) -> None:
    if not args.save:
        _show(rows)
    elif args.format == "csv":
        write_csv(rows, args.save)
    else:
        rows.write.parquet(args.save)


def _show_publication(publication: Outbox) -> None:
    for name in extracts.METADATA_SCHEMAS:
        _show(extracts.read_metadata(publication, name))
    for extract in extracts.EXTRACTS:
        print(extract.name, publication.folder_of(extract.name))
        if extract.name in SUMMARY_EXTRACTS:
            _show(extract.read(publication))


def _workflow_file(path: str) -> Workflow:
    return Workflow.from_json(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("flowgauge", description="Delivery analytics on Spark.")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--workflow",
        type=_workflow_file,
        default=STANDARD,
        help="JSON file of workflow rules",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name and describe every query.")

    def add(
        handler: Callable, *arguments: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        summary = handler.__doc__
        command = commands.add_parser(
            handler.__name__[1:], help=summary, description=summary
        )
        command.set_defaults(handler=handler)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            if argument in FLAG_HELP:
                command.add_argument(
                    argument, action="store_true", help=FLAG_HELP[argument]
                )
            else:
                command.add_argument(argument, help=ARGUMENT_HELP[argument])
        if "--save" in arguments:
            command.add_argument(
                "--format", choices=["parquet", "csv"], default="parquet"
            )
        return command

    for handler in (_run, _load):
        add(handler, "csv_dir", "output_dir", "--by-header").add_argument(
            "--optional",
            nargs="+",
            default=[],
            choices=catalog.SOURCE_TABLES,
            help="may have no file",
        )
    add(_restore, "data_dir", "csv_dir")
    add(_check, "data_dir")
    add(_publish, "data_dir", "output_dir", "--report-changes")
    add(_export, "data_dir", "output_dir", names=["changelog", "delivery", "versions"])
    add(_refresh, "data_dir", "output_dir", "load", "label")
    add(_enrol, "data_dir", "output_dir")
    syncing = add(_sync, "output_dir", "label")
    for feed, table in SYNC_FEEDS.items():
        syncing.add_argument(
            f"--{feed}", help=f"Parquet file or folder shaped like {table}"
        )
    add(_upsert, "data_dir", "output_dir", "load", "label")
    stream = add(_stream, "input_dir", "output_dir", names=list(STREAM_JOBS))
    stream.add_argument(
        "--every", help="keep running, with a batch so often, as in '5 minutes'"
    )
    add(_train, "data_dir", "model_dir", "date", names=list(forecasts.MODELS))
    add(_score, "data_dir", "model_dir", "date", "--save", names=list(forecasts.MODELS))
    add(_query, "data_dir", "--save", names=list(all_queries()))
    add(_sql, "data_dir", "statement", "--save")
    add(_deploy, "database")
    add(_land, "database", "load", "label", names=warehouse.LANDED_TABLES)
    add(_status, "output_dir")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    try:
        args.handler(spark or build_session(args.master), args)
    except ReconciliationError as error:
        print(f"reconciliation failed: {error}", file=sys.stderr)
        return 1
    except RefusedExports as error:
        print(f"exports refused: {error}", file=sys.stderr)
        return 1
    return 0
