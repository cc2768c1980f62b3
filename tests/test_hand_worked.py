"""Small synthetic cases with expected results calculated by hand, independently of the reference SQL."""

import math

from cabgrid.jobs.cleaning import recover_trips
from cabgrid.plans import quality, routes, timelines
from tests.made_up import (
    at,
    cell_centre,
    make_df,
    make_message,
    make_trip,
    write_tables,
)


def result(spark, tmp_path, query, **tables) -> list[tuple]:
    return sorted(map(tuple, query(spark, write_tables(tmp_path, **tables)).collect()))


def test_shareable_trips(spark, tmp_path):
    # Both of cab a's trips match cab b's, the first exactly five minutes apart. Cab c is one second too late for b.
    pickups = [("a", 0), ("a", 1), ("b", 5), ("c", 10 + 1 / 60), (None, 5)]
    trips = [
        make_trip(pickup=minute, dropoff=30, medallion=cab) for cab, minute in pickups
    ]
    actual = result(
        spark,
        tmp_path,
        routes.shareable_trips,
        trips=[*trips, make_trip("3.3", medallion="d")],
    )
    assert actual == [("10.10", "20.20", 5, 3, 2)]


def test_driver_shifts(spark, tmp_path):
    # The gap is measured from the long trip's dropoff at minute 100, not the short trip's at minute 20.
    trips = [
        make_trip(pickup=0, dropoff=100),
        make_trip(pickup=10, dropoff=20, medallion="other"),
        make_trip(pickup=220, dropoff=230, total_amount=math.inf),
        make_trip(pickup=240, dropoff=421),
        make_trip(pickup=351, dropoff=360, medallion=None),
    ]
    assert result(spark, tmp_path, routes.driver_shifts, trips=trips) == [
        ("licence", at(0), at(230), 3, 2, 22.0),
        ("licence", at(351), at(360), 1, 0, 11.0),
    ]


def test_overlapping_cab_trips(spark, tmp_path):
    # The long trip overlaps three others, two of which also overlap each other. Trip (60, 70) is only adjacent.
    intervals = [(0, 60), (0, 60), (10, 30), (20, 40), (40, 50), (60, 70), (90, 80)]
    trips = [make_trip(pickup=start, dropoff=end) for start, end in intervals] + [
        make_trip(medallion="alone")
    ]
    assert result(spark, tmp_path, quality.overlapping_cab_trips, trips=trips) == [
        ("cab", 5, 4, 4, 3)
    ]


def test_cab_empty_routes(spark, tmp_path):
    # Gaps of 0, 30, 31 and 4 minutes; the last leg crosses midnight.
    trips = [
        make_trip("1.1", "2.2", start, end)
        for start, end in [(0, 10), (10, 20), (50, 60), (91, 718)]
    ]
    actual = result(
        spark,
        tmp_path,
        routes.cab_empty_routes,
        trips=[*trips, make_trip("2.2", "5.5", 722, 730)],
    )
    assert actual == [("2.2", "1.1", 2, 900.0), ("2.2", "2.2", 1, 240.0)]


def test_route_peak_windows(spark, tmp_path):
    # The 30-minute windows (bounds inclusive) ending at minutes 29, 30 and 41 each contain three trips.
    intervals = [(0, 10), (11, 20), (25, 30), (31, 41), (-1, 29)]
    trips = [make_trip(pickup=start, dropoff=end) for start, end in intervals] + [
        make_trip("3.3", dropoff=31)
    ]
    assert result(spark, tmp_path, timelines.route_peak_windows, trips=trips) == [
        ("10.10", "20.20", 3, at(29), 5),
        ("3.3", "20.20", 0, at(31), 1),
    ]


def test_cell_through_traffic(spark, tmp_path):
    # The diagonal only touches the corners of 2.1 and 1.2. The flatter line changes rows inside column 2.
    trips = [make_trip("1.1", "3.3"), *[make_trip("3.2", "1.1")] * 2]
    assert result(spark, tmp_path, routes.cell_through_traffic, trips=trips) == [
        ("1.1", 3, 0, None, None),
        ("2.1", 2, 2, "3.2", "1.1"),
        ("2.2", 3, 3, "3.2", "1.1"),
        ("3.2", 2, 0, None, None),
        ("3.3", 1, 0, None, None),
    ]


def test_recovered_trips(spark, tmp_path):
    # The first invalid trip starts exactly ten minutes after a dropoff. The second ends too early to be imputed.
    prev_trip = make_trip(pickup=0, dropoff=10)
    next_trip = make_trip("5.5", pickup=35, dropoff=45)
    invalid_trips = [
        make_trip(pickup=20, dropoff=end, pickup_latitude=0.0, dropoff_longitude=None)
        for end in (30, 24)
    ]
    clean_df, quarantine_df = recover_trips(
        make_df(spark, [prev_trip, next_trip, *invalid_trips]), str(tmp_path)
    )
    coord_cols = [
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    ]
    imputed = [
        *(prev_trip[name] for name in coord_cols[2:]),
        *(next_trip[name] for name in coord_cols[:2]),
    ]
    assert clean_df.count() == 3 and clean_df.filter("filled = 'both'").select(
        coord_cols
    ).collect() == [tuple(imputed)]
    assert [
        row.asDict() for row in quarantine_df.drop("reasons").collect()
    ] == invalid_trips[1:]


def test_late_message_impact(spark, tmp_path):
    # The final ranking is 1.1, 2.2, 3.3, with 3, 2 and 1 trips; two trips from 1.1 are received ten minutes late.
    lags = [("1.1", 0), ("1.1", 10), ("1.1", 10), ("2.2", 0), ("2.2", 1), ("3.3", 5)]
    feed = [
        make_message(i, 25 + lag, make_trip(start, dropoff=25))
        for i, (start, lag) in enumerate(lags)
    ]
    actual = result(spark, tmp_path, quality.late_message_impact, trip_feed=feed)
    assert actual == [
        (at(0), at(30), *row)
        for row in [(1, 3, 1, 2), (5, 3, 0, 2), (15, 3, 0, 0), (60, 3, 0, 0)]
    ]


def test_feed_corrections(spark, tmp_path):
    trips = [
        make_trip(medallion=cab) for cab in ("tipped", "tipped", "restored", "quiet")
    ]
    feed = [
        make_message(
            1, 20, make_trip(medallion="tipped", tip_amount=2.0, payment_type=None)
        ),
        make_message(9, 20, make_trip(medallion="restored", total_amount=0.0)),
        make_message(3, 21, make_trip(medallion="restored")),
        make_message(4, 22, make_trip(medallion="new")),
    ]
    actual = result(
        spark, tmp_path, quality.feed_corrections, trips=trips, trip_feed=feed
    )
    assert (
        actual
        == [("tipped", "licence", at(0), at(10), 1, "payment_type,tip_amount")] * 2
    )


def test_map_coverage_gaps(spark, tmp_path):
    # The bounding box ends at the centre of cell 10.10, and its east bound is exclusive.
    longitude, latitude = cell_centre("10.10")
    box = {
        "box_id": 1,
        "district": "west",
        "west": -75.0,
        "east": longitude,
        "south": 41.0,
        "north": 42.0,
    }
    trips = [
        make_trip(end="2.2", pickup_longitude=longitude + offset)
        for offset in (-0.001, 0, 0.002)
    ]
    actual = result(
        spark, tmp_path, quality.map_coverage_gaps, trips=trips, grid_map=[box]
    )
    assert actual == [("10.10", 3, 2, longitude, longitude + 0.002, latitude, latitude)]
