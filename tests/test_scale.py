"""Scalability tests: column pruning, balanced shuffles and no reliance on executor-local state."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid import TripArchive, routed_trips
from cabgrid.operators import (
    change_log,
    fleet,
    flows,
    route_stats,
    routes,
    sharing,
    trip_checks,
    windows,
)
from cabgrid.operators.feed import latest_messages
from cabgrid.operators.line_checks import measure_out_of_order_dropoffs
from cabgrid.plans import network, reports
from cabgrid.plans.catalog import load_sql
from cabgrid.plans.inputs import load_feed, load_trips
from cabgrid.schema import COORDINATE_COLUMNS, TIME_COLUMNS, TRIP_FIELDS
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_df, make_trip
from tests.plan_reading import get_formatted_plan, measure_shuffle_sizes

NUM_TRIPS = 90_000
NUM_PARTITIONS = 32
# For each scenario, the columns in which a third of the trips share the same values.
SKEW_SCENARIOS = {
    "one cab on one route": ("medallion", "hack_license", *COORDINATE_COLUMNS),
    "one moment": TIME_COLUMNS,
    "copies of one record": tuple(TRIP_FIELDS),
}
ROUTED_TRIP_QUERIES = [
    routes.route_usage,
    route_stats.top_destinations,
    windows.rank_window_routes,
    windows.peak_windows,
    windows.gaining_routes,
    flows.hourly_net_flow,
    fleet.cab_overlaps,
    fleet.empty_legs,
    fleet.working_shifts,
    sharing.sharing_potential,
    trip_checks.count_copies,
    latest_messages,
]


@pytest.fixture(scope="module", params=SKEW_SCENARIOS)
def skewed(request, spark, tmp_path_factory) -> DataFrame:
    """Return two weeks of skewed synthetic trips with their routes, stored in two Parquet files."""

    def random_int_sql(column: str, num_values: int) -> str:
        seed_sql = (
            "if(id % 3 = 0, 0L, id)"
            if column in SKEW_SCENARIOS[request.param]
            else "id"
        )
        return f"pmod(xxhash64({seed_sql}, '{column}'), {num_values})"

    pickup_sql = f"TIMESTAMP_NTZ '2023-05-01' + INTERVAL 1 SECOND * {random_int_sql('pickup_datetime', 14 * 86_400)}"
    column_exprs = {
        **{
            name: f"cast(1 + {random_int_sql(name, 2000)} AS {dtype})"
            for name, dtype in TRIP_FIELDS.items()
        },
        **{
            name: f"{-74.2 if 'long' in name else 40.5} + {random_int_sql(name, 10**6)} * 4e-7"
            for name in COORDINATE_COLUMNS
        },
        "pickup_datetime": pickup_sql,
        "dropoff_datetime": f"{pickup_sql} + INTERVAL 1 SECOND * (60 + {random_int_sql('dropoff_datetime', 900)})",
        "received_at": pickup_sql,
        "message_id": "id",
    }
    path = str(tmp_path_factory.mktemp("skewed") / "trips")
    trips_df = spark.range(0, NUM_TRIPS, 1, 2).select(
        *(expr(sql).alias(name) for name, sql in column_exprs.items())
    )
    routed_trips(trips_df).write.parquet(path)
    return spark.read.parquet(path)


def assert_evenly_shuffled(df: DataFrame) -> None:
    shuffle_sizes = measure_shuffle_sizes(df)
    assert max(map(max, shuffle_sizes)) < 0.15 * max(map(sum, shuffle_sizes))


@pytest.mark.parametrize("operator", ROUTED_TRIP_QUERIES)
def test_hot_keys_do_not_skew_shuffles(configure, skewed, operator):
    configure("spark.sql.shuffle.partitions", str(NUM_PARTITIONS))
    assert_evenly_shuffled(operator(skewed))


@pytest.mark.parametrize(
    "line_id", ["id", "id * 1000000000", "if(id = 7, 1000000000000000, id)"]
)
def test_order_check_partitions_large_file_evenly_for_any_line_id_distribution(
    spark, configure, record, line_id
):
    configure("spark.sql.shuffle.partitions", str(NUM_PARTITIONS))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = spark.range(0, NUM_TRIPS, 1, 2).selectExpr(
        f"{line_id} AS line_id",
        "'depot.csv' AS source_file",
        "',,,2023-05-01 12:00:00' AS line",
    )
    with record() as metrics:
        assert measure_out_of_order_dropoffs(lines_df, block_lines=500).collect() == [
            ("depot.csv", NUM_TRIPS, 0, 0, None)
        ]
    assert max(map(max, metrics.shuffled_rows())) < 0.15 * NUM_TRIPS


def test_change_log_splits_burst_in_sparse_history_across_time_slices(
    spark, monkeypatch
):
    comparison_counts = []
    original_lists = change_log._lists

    def lists_spy(intervals_df, times_df, limit):
        sizes_df = (
            intervals_df.groupBy("slice_us")
            .count()
            .join(times_df.groupBy("slice_us").count(), "slice_us")
        )
        comparison_counts.extend(
            num_intervals * num_times
            for _, num_intervals, num_times in sizes_df.collect()
        )
        return original_lists(intervals_df, times_df, limit)

    monkeypatch.setattr(change_log, "_lists", lists_spy)
    sparse_trips = [make_trip(pickup=-5 * i - 9, dropoff=-5 * i) for i in range(4000)]
    burst_trips = [
        make_trip(f"{i % 9 + 1}.1", dropoff=11 + i / 2000) for i in range(6000)
    ]
    change_log.compute_top_route_changes(
        routed_trips(make_df(spark, sparse_trips + burst_trips))
    )
    assert (
        max(comparison_counts) < 0.15 * sum(comparison_counts)
        and sum(comparison_counts) < 6000**2 / 50
    )


def test_top_routes_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, sample_dir
):
    plan = get_formatted_plan(reports.top_routes_cell(spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert len(read_schema.split(",")) == 8
    assert (
        "GreaterThan(trip_distance,0.0)" in pushed_filters
        and "LessThanOrEqual(pickup_latitude," in pushed_filters
    )
    assert "TakeOrderedAndProject" in plan and plan.count("hashpartitioning") == 1


def test_archive_read_applies_corrections_without_shuffle(spark, sample_dir, tmp_path):
    archive = TripArchive(spark, str(tmp_path))
    archive.store(load_trips(spark, sample_dir))
    archive.merge_feed(load_feed(spark, sample_dir))
    assert measure_shuffle_sizes(archive.read()) == []


def test_iterative_result_survives_loss_of_executor_state(spark, awkward_dir):
    paths_df = network.fastest_paths_from_hub(spark, awkward_dir)
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
        jvm_context.env().executorId()
    )
    assert jvm_context.getPersistentRDDs().isEmpty()
    assert_same_rows(paths_df, run_sql(awkward_dir, load_sql("fastest_paths_from_hub")))
