"""Trip duration and distance derived from timestamps and coordinates rather than meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.functions.numbers import haversine_miles
from cabgrid.functions.times import SECOND


def with_seconds(routed: DataFrame) -> DataFrame:
    """Add the trip duration as `seconds`; negative if the dropoff precedes the pickup."""
    return routed.withColumn("seconds", expr(f"(dropoff_us - pickup_us) / {SECOND}"))


def with_straight_miles(trips: DataFrame) -> DataFrame:
    """Add the haversine distance from pickup to dropoff as `straight_miles`, unless the column exists."""
    if "straight_miles" in trips.columns:
        return trips
    return trips.withColumn("straight_miles", haversine_miles())
