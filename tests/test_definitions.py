"""Compare queries with their SQL definitions, where defined, on sample, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from flowgauge.definitions import has_definition
from flowgauge.operators.histories import MIN_SLICE_ROWS_SETTING
from flowgauge.registry import all_queries
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    new_session_with_settings,
)

QUERIES = {name: query for name, query in all_queries().items() if has_definition(name)}

# The edge-case tables are tiny, so these settings force the code paths used for large tables.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryResult(NamedTuple):
    rows: pa.Table
    defined: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently on one dataset, each in its own Spark session."""
    data_dir = request.getfixturevalue(request.param)
    settings = LARGE_DATA_SETTINGS if request.param == "awkward_dir" else {}

    def run_query(name: str) -> QueryResult:
        result = QUERIES[name](new_session_with_settings(spark, settings), data_dir)
        return QueryResult(
            result.toArrow(),
            run_sql_definition(name, data_dir),
            get_physical_plan(result),
        )

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    selected_queries = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition_with_scalable_plan(outcomes, name):
    result = outcomes[name].result()
    assert result.rows.schema.types == result.defined.schema.types
    assert_same_rows(result.rows, result.defined)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]
