"""Partitioning each cab's trips into blocks affects the shuffle but never the result."""

import random

import pytest
from pyspark.sql import DataFrame

from cabgrid.functions.times import HOUR, MINUTE, from_micros
from cabgrid.operators import fleet
from cabgrid.operators.joins import BROADCAST_LIMIT_SETTING
from cabgrid.operators.routes import routed_trips
from cabgrid.plans.catalog import get_all_queries, load_sql
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_df, make_trip, write_tables

NUM_TRIPS = 60_000
OPERATORS = [fleet.cab_overlaps, fleet.empty_legs]
QUERIES = ["overlapping_cab_trips", "cab_empty_routes"]


def make_regular_trips(
    spark, medallion_expr: str = "id % 100", slot_expr: str = "id div 100"
) -> DataFrame:
    """Build synthetic 10-minute routed trips in 16 partitions, with pickup slots 15 minutes apart."""
    trips = spark.range(0, NUM_TRIPS, 1, 16).selectExpr(
        f"md5(string({medallion_expr})) AS medallion",
        f"({slot_expr}) * {15 * MINUTE} AS pickup_us",
        f"pickup_us + {10 * MINUTE} AS dropoff_us",
        "1001 AS start_id",
        "2002 AS end_id",
    )
    return trips.withColumns(
        {
            f"{prefix}_datetime": from_micros(f"{prefix}_us")
            for prefix in ("pickup", "dropoff")
        }
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case trips: adjacent, tied, duplicated, reversed, hours long, or missing a cab or timestamp."""
    rng = random.Random(4)
    cabs = [None, "", "CAB1", *["hot"] * 8, *(f"cab{i}" for i in range(30))]
    trips = []
    for _ in range(1200):
        pickup = 5 * rng.randrange(-150, 150)
        dropoff = pickup + rng.choice([5, 5, 10, 15] * 10 + [0, -5, 60, 400])
        cells = rng.choices(("3.1", "3.10", "3.2", "30.1"), k=2)
        trips.append(make_trip(*cells, pickup, dropoff, medallion=rng.choice(cabs)))
    trips += rng.choices(trips, k=60)
    trips += [
        {**rng.choice(trips), column: None}
        for column in ("pickup_datetime", "dropoff_datetime") * 5
    ]
    return write_tables(tmp_path_factory.mktemp("odd"), trips=trips)


@pytest.mark.parametrize("operator", OPERATORS)
def test_unskewed_trips_are_shuffled_once(spark, record, operator):
    with record() as metrics:
        operator(make_regular_trips(spark)).collect()
    assert len([rows for rows in metrics.rows_sent() if rows > 0.1 * NUM_TRIPS]) == 1
    assert sum(metrics.rows_sent()) < 1.1 * NUM_TRIPS


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize(
    "turn", ["id div 100", "if(id % 3 = 0, 0, id div 100)"], ids=["cab", "copies"]
)
def test_skewed_cab_is_distributed_across_tasks(
    spark, configure, record, operator, turn
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with record() as metrics:
        operator(
            make_regular_trips(spark, "if(id % 3 = 0, 0, id % 100)", turn)
        ).collect()
    assert max(map(max, metrics.shuffled_rows())) < 0.15 * NUM_TRIPS


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize(
    ("period", "rides"),
    [(fleet.PERIOD, fleet.PERIOD_RIDES), (3 * HOUR, 1000), (3 * HOUR, 4), (HOUR, 0)],
)
def test_results_are_independent_of_block_size(
    spark, monkeypatch, odd_dir, name, period, rides
):
    monkeypatch.setattr(fleet, "PERIOD", period)
    monkeypatch.setattr(fleet, "PERIOD_RIDES", rides)
    assert_same_rows(
        get_all_queries()[name](spark, odd_dir), run_sql(odd_dir, load_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_large_skewed_cab_list_is_not_broadcast(
    spark, configure, monkeypatch, record, odd_dir, name
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(fleet, "PERIOD_RIDES", 30)
    with record() as metrics:
        result = get_all_queries()[name](spark, odd_dir).toArrow()
    assert_same_rows(result, run_sql(odd_dir, load_sql(name)))
    assert "BroadcastExchange" not in metrics.step_names()


def test_multi_month_trip_overlaps_all_trips_in_its_interval(spark):
    offset_minutes = 4 * fleet.PERIOD // MINUTE
    intervals = [
        (-offset_minutes, offset_minutes),
        (0, 10),
        (10, 20),
        (30, 40),
        (offset_minutes, offset_minutes + 10),
    ]
    trips = make_df(
        spark, [make_trip(pickup=start, dropoff=end) for start, end in intervals]
    )
    assert fleet.cab_overlaps(trips).collect() == [("cab", 5, 4, 3, 2)]


def test_empty_leg_follows_multi_month_trip_unless_another_trip_starts_during_it(spark):
    offset_minutes = 4 * fleet.PERIOD // MINUTE
    intervals = [
        (-offset_minutes, offset_minutes),
        (offset_minutes + 2, offset_minutes + 10),
    ]
    trips = [
        make_trip("1.1", "2.2", *interval, medallion=cab)
        for cab in ("cab", "busy")
        for interval in intervals
    ]
    routed_df = routed_trips(make_df(spark, [*trips, make_trip(medallion="busy")]))
    assert fleet.empty_legs(routed_df).collect() == [("2.2", "1.1", 1, 120.0)]
