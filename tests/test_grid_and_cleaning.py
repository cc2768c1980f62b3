"""Tests for grid arithmetic and trip validation rules."""

import math

import pytest

from cabgrid.functions.cells import DEFAULT_GRID as GRID
from cabgrid.functions.cells import Grid, cell_name, parent_cell
from cabgrid.jobs.cleaning import sort_out_trips
from cabgrid.operators.cleaning import kept_trips, with_rejection_reasons
from cabgrid.operators.routes import grid_cells, label_trips
from tests.comparing import assert_same_rows
from tests.made_up import make_df, make_trip

VALID_TRIP = make_trip()
REJECTION_CASES = [
    ({}, ""),
    ({"pickup_datetime": VALID_TRIP["dropoff_datetime"]}, "time"),
    ({"pickup_datetime": None}, "time"),
    ({"pickup": 10, "dropoff": 0}, ""),
    ({"trip_distance": 0.0, "total_amount": -1.0}, "distance,total"),
    ({"trip_distance": math.nan, "total_amount": math.inf}, ""),
    ({"dropoff_longitude": VALID_TRIP["pickup_longitude"]}, "longitude"),
    ({"dropoff_latitude": VALID_TRIP["pickup_latitude"]}, "latitude"),
    ({"pickup_latitude": -0.0}, "zero,grid"),
    ({"pickup_latitude": math.nan}, "grid"),
    ({"pickup_latitude": math.nan, "dropoff_latitude": math.nan}, "latitude,grid"),
    ({"dropoff_longitude": None}, "longitude,zero,grid"),
    ({"dropoff_longitude": math.nextafter(GRID.east, 0)}, "grid"),
    ({"medallion": None, "fare_amount": None, "trip_time_in_secs": None}, ""),
]


def test_default_grid_matches_published_bounds():
    assert (GRID.west, GRID.east) == (-74.916425778, -73.211958978)
    assert (GRID.south, GRID.north) == (40.129716015450946, 41.47718277793747)


@pytest.mark.parametrize(
    "settings",
    [{"size": 0}, {"size": 1000}, {"cell_width": 0}, {"cell_height": math.nan}],
)
def test_rejects_invalid_grid_settings(settings):
    with pytest.raises(ValueError):
        Grid(**settings)


def test_corners_map_to_first_and_last_cells(spark):
    diagonal_trip = make_trip(
        pickup_longitude=GRID.west,
        pickup_latitude=GRID.north,
        dropoff_longitude=GRID.east,
        dropoff_latitude=GRID.south,
    )
    labelled_df = label_trips(
        make_df(spark, [diagonal_trip, make_trip("3.10", "3.1")])
    ).select("start_cell", "end_cell")
    assert labelled_df.collect() == [("1.1", "300.300"), ("3.10", "3.1")]


def test_custom_grid_centres_map_to_their_own_cells(spark):
    grid = Grid(
        origin_longitude=13.1,
        origin_latitude=-33.5,
        cell_width=0.003,
        cell_height=0.002,
        size=40,
    )
    cells = grid_cells(spark, grid).withColumn(
        "found", grid.cell_id("centre_longitude", "centre_latitude")
    )
    assert cells.filter("found = cell_id").select("cell").distinct().count() == 1600


def test_parent_cells_share_the_grid_origin(spark):
    cells = spark.createDataFrame(
        [(3010, 2), (1001, 10), (300300, 4), (11020, 10)], "id int, factor int"
    )
    names = cells.withColumn("id", parent_cell("id", "factor")).select(cell_name("id"))
    assert [name for (name,) in names.collect()] == ["2.5", "1.1", "75.75", "2.2"]


def test_rejection_reasons_list_every_failed_rule(spark):
    validated_df = with_rejection_reasons(
        make_df(spark, [make_trip(**overrides) for overrides, _ in REJECTION_CASES])
    )
    assert [row.reasons for row in validated_df.collect()] == [
        reasons for _, reasons in REJECTION_CASES
    ]


def test_clean_and_quarantine_split_is_complete_and_idempotent(spark, tmp_path):
    trips = make_df(
        spark, [make_trip(**overrides) for overrides, _ in REJECTION_CASES] * 2
    )
    for _ in range(2):
        clean_df, quarantine_df = sort_out_trips(trips, str(tmp_path / "sorted"))
    assert_same_rows(clean_df, kept_trips(trips))
    assert_same_rows(clean_df.union(quarantine_df.drop("reasons")), trips)
