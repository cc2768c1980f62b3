"""Queries with an exact result match their reference SQL, and no query plan uses an unscalable operator."""

import pytest

from cabgrid.operators.joins import BROADCAST_LIMIT_SETTING
from cabgrid.plans.catalog import get_all_queries, has_sql, load_sql
from cabgrid.sources.scratch import checkpoint
from tests.comparing import assert_same_rows, run_sql

QUERIES = get_all_queries()
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, record, tables, name):
    data_dir = request.getfixturevalue(tables)
    with record() as metrics:
        result = QUERIES[name](spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(data_dir, load_sql(name)))
    assert metrics.step_names() and not metrics.step_names() & UNSCALABLE_OPERATORS


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_sql_uses_no_unscalable_operators(
    spark, record, awkward_dir, name
):
    with record() as metrics:
        QUERIES[name](spark, awkward_dir).toArrow()
    assert metrics.step_names() and not metrics.step_names() & UNSCALABLE_OPERATORS


def test_operators_upstream_of_checkpoint_are_recorded(spark, record):
    with record() as metrics:
        checkpoint(spark.range(3).crossJoin(spark.range(3))).count()
    assert metrics.step_names() & UNSCALABLE_OPERATORS


@pytest.mark.parametrize(
    "name",
    [
        "report_history_job",
        "trips_with_map_boxes",
        "route_fare_outliers",
        "merge_trip_feed",
        "feed_corrections",
        "top_routes_change_log",
        "fastest_paths_from_hub",
    ],
)
def test_result_is_unchanged_with_broadcast_disabled(
    spark, configure, awkward_dir, name
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, load_sql(name))
    )
