"""Pickup and dropoff aggregations: cell activity, hourly net flow and fleet load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabgrid.functions.cells import DEFAULT_GRID, Grid, cell_name
from cabgrid.functions.times import DAY, HOUR, MINUTE, floor_to, from_micros
from cabgrid.operators.routes import grid_cells
from cabgrid.operators.running import with_running_aggregates


def _count_trip_ends(routed: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count `pickups` and `dropoffs` in one pass, grouped by expressions over `cell_id` and `at_us`."""
    events = routed.selectExpr("""inline(array(
             struct(start_id AS cell_id, pickup_us AS at_us, true AS is_pickup),
             struct(end_id AS cell_id, dropoff_us AS at_us, false AS is_pickup)))""")
    return events.groupBy(*group_by).agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )


def compute_cell_activity(routed: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the centre and the pickup and dropoff counts of every grid cell, including empty cells."""
    cells = grid_cells(routed.sparkSession, grid).join(
        _count_trip_ends(routed, "cell_id"), "cell_id", "left"
    )
    return cells.drop("cell_id").fillna(0, ["pickups", "dropoffs"])


def hourly_net_flow(routed: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) and its running total per cell and clock hour."""
    hourly_counts = _count_trip_ends(
        routed, "cell_id", floor_to("at_us", HOUR).alias("hour_us")
    )
    net_flow = expr("dropoffs - pickups")
    return hourly_counts.select(
        cell_name("cell_id").alias("cell"),
        from_micros("hour_us").alias("hour_start"),
        "pickups",
        "dropoffs",
        net_flow.alias("net"),
        F.sum(net_flow)
        .over(Window.partitionBy("cell_id").orderBy("hour_us"))
        .alias("running_net"),
    )


def compute_fleet_load(routed: DataFrame) -> DataFrame:
    """Count the trips started, ended and in progress for each minute with a pickup or dropoff."""
    positive_duration_trips = routed.filter("pickup_datetime < dropoff_datetime")
    minute_counts = _count_trip_ends(
        positive_duration_trips, floor_to("at_us", MINUTE).alias("minute_us")
    )
    load = with_running_aggregates(
        minute_counts,
        [],
        "minute_us",
        DAY,
        {"in_progress": ("sum", "pickups - dropoffs")},
    )
    return load.withColumn("minute_start", from_micros("minute_us")).selectExpr(
        "minute_start", "pickups AS started", "dropoffs AS ended", "in_progress"
    )
