"""Time series of route and traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators import flows, windows
from cabgrid.operators.change_log import compute_top_route_changes
from cabgrid.plans.inputs import load_routed_trips


def sliding_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route in 30-minute windows that slide every 10 minutes."""
    return windows.count_window_routes(load_routed_trips(spark, data_dir))


def sliding_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes in each sliding window."""
    return windows.rank_window_routes(load_routed_trips(spark, data_dir))


def top_route_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive windows in which a route stays in the top ten."""
    return windows.find_top_route_streaks(load_routed_trips(spark, data_dir))


def top_routes_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropoff time at which the top-ten ranking for the trailing 30 minutes changes."""
    return compute_top_route_changes(load_routed_trips(spark, data_dir))


def route_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's busiest 30-minute window, without aligning to fixed time boundaries."""
    return windows.peak_windows(load_routed_trips(spark, data_dir))


def trending_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes per half hour with the largest increase over the previous half hour."""
    return windows.gaining_routes(load_routed_trips(spark, data_dir))


def cell_net_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow of cabs per cell."""
    return flows.hourly_net_flow(load_routed_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in progress across the fleet for each minute."""
    return flows.compute_fleet_load(load_routed_trips(spark, data_dir))
