"""The model as six layered SQL views over the landed tables, with durations in whole clock hours."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowgauge.functions.sql_functions import register_functions, quote_sql_string
from flowgauge.functions.text import KEY_SEPARATOR
from flowgauge.sources.tables import SCHEMAS, Tables, to_ddl
from flowgauge.workflow import STANDARD, Transition, Workflow

LANDED_TABLES = ("issues", "changelog", "projects")

# Views in dependency order, each mapped to the expression summed for the control total that
# consumers use to verify their results. Each view is defined in views/<name>.sql.
CONTROL_EXPRESSIONS = {
    "stg_changelog": "CAST(to_status_canon = :done AS INT)",
    "int_cycle_time": "cycle_time_hours",
    "int_time_in_status": "hours_in_status",
    "int_rework": "is_rework",
    "int_issue_priority": "CAST(is_priority = 'Yes' AS INT)",
    "vw_squad_delivery": "cycle_time_hours",
}
VIEWS = tuple(CONTROL_EXPRESSIONS)


def define_views(tables: Tables, workflow: Workflow = STANDARD) -> None:
    """Register the landed tables, and create or replace this session's temporary views.

    The views are plain SQL. Defining them reads no data, and table names resolve at query time,
    so they pick up tables that are re-registered later.
    """
    tables.register(*LANDED_TABLES)
    register_functions(tables.spark)
    for view in VIEWS:
        tables.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS\n{_render_view_sql(view, workflow)}"
        )


def deploy_views(
    spark: SparkSession, database: str, workflow: Workflow = STANDARD
) -> None:
    """Create or replace persistent views in a database, for every session sharing the catalog.

    The database and landed tables are created empty if they do not exist; see ``land``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    schema_prefix = f"{_quote_identifier(database)}."
    for name in LANDED_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {schema_prefix}{name} ({to_ddl(SCHEMAS[name])}) "
            "USING parquet PARTITIONED BY (load_label string)"
        )
    for view in VIEWS:
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema_prefix}{view} AS\n{_render_view_sql(view, workflow, schema_prefix)}"
        )


def land(df: DataFrame, database: str, name: str, label: str) -> bool:
    """Append to a deployed table, idempotently by label. Return whether anything was written.

    Each load is a new partition. Sessions cache file listings but fetch partitions from the
    catalog on every query, so readers see the load without refreshing the table.
    """
    table = f"{_quote_identifier(database)}.{name}"
    if not df.sparkSession.table(table).where(col("load_label") == label).isEmpty():
        return False
    df.select(*SCHEMAS[name], lit(label)).write.insertInto(table)
    return True


def compute_control_totals(
    spark: SparkSession, database: str, workflow: Workflow = STANDARD
) -> DataFrame:
    """Return the row count and control total of each deployed view, as seen by this session."""
    queries = (
        f"SELECT '{view}' AS view_name, count(*) AS n_rows, "
        f"zeroifnull(sum({control_expr})) AS control_total FROM {_quote_identifier(database)}.{view}"
        for view, control_expr in CONTROL_EXPRESSIONS.items()
    )
    return spark.sql(" UNION ALL ".join(queries), {"done": workflow.done})


def _render_view_sql(view: str, workflow: Workflow, schema_prefix: str = "") -> str:
    def render_template(name: str, **extra_vars: str) -> str:
        template_text = (files("flowgauge.plans") / "views" / f"{name}.sql").read_text(
            "utf-8"
        )
        return Template(template_text).substitute(
            schema=schema_prefix,
            status_field=quote_sql_string(workflow.status_field),
            start=quote_sql_string(workflow.start),
            done=quote_sql_string(workflow.done),
            canonical_to_status=_canonical_status_sql("to_status", workflow),
            canonical_from_status=_canonical_status_sql("from_status", workflow),
            is_rework_move=_transition_predicate_sql(workflow.rework_moves),
            clock_hour="24L * unix_date(CAST(changed_at AS DATE)) + hour(changed_at)",
            project_key=f"substring_index(issue_key, {quote_sql_string(KEY_SEPARATOR)}, 1)",
            **extra_vars,
        )

    return render_template(view, milestones=render_template("milestones"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _canonical_status_sql(column: str, workflow: Workflow) -> str:
    synonyms = workflow.synonyms.items()
    cases = " ".join(
        f"WHEN {quote_sql_string(raw)} THEN {quote_sql_string(canonical)}"
        for raw, canonical in synonyms
    )
    return f"CASE {column} {cases} ELSE {column} END" if cases else column


def _transition_predicate_sql(transitions: Sequence[Transition]) -> str:
    predicates = [
        f"(from_status_canon = {quote_sql_string(source)} AND to_status_canon = {quote_sql_string(target)})"
        for source, target in transitions
    ]
    return " OR ".join(predicates) or "FALSE"
