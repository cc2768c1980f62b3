"""Tests that wall-clock timestamps round-trip through microseconds in any session time zone."""

from datetime import datetime, timedelta

import pytest

from cabgrid.functions.times import from_micros, to_micros
from tests.made_up import make_df, make_trip

TIMES = [
    datetime(2023, 3, 12, 2, 30, 0, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1582, 10, 10),
    datetime(9999, 12, 30),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("in_tasks", [False, True], ids=["interpreted", "generated"])
def test_micros_round_trip_ignores_time_zone_and_dst(spark, configure, zone, in_tasks):
    configure("spark.sql.session.timeZone", zone)
    trips_df = make_df(
        spark, [make_trip(dropoff_datetime=timestamp) for timestamp in [*TIMES, None]]
    )
    micros_df = (trips_df.repartition(1) if in_tasks else trips_df).select(
        to_micros("dropoff_datetime").alias("us")
    )
    expected = {
        ((timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1), timestamp)
        for timestamp in TIMES
    }
    assert set(micros_df.select("us", from_micros("us")).collect()) == {
        *expected,
        (None, None),
    }
