"""Route, cell and cab aggregations over the full trip history."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators import fleet, route_stats, sharing, sketches
from cabgrid.operators.corridors import compute_through_traffic
from cabgrid.operators.flows import compute_cell_activity
from cabgrid.operators.map_boxes import build_district_matrix
from cabgrid.operators.routes import count_point_routes, route_usage
from cabgrid.plans.inputs import load_clean_trips, load_located_trips, load_routed_trips


def route_counts_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and cabs per cell-to-cell route."""
    return route_usage(load_routed_trips(spark, data_dir))


def route_counts_coord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per exact point-to-point route."""
    return count_point_routes(load_clean_trips(spark, data_dir))


def grid_cell_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs for every grid cell, including cells with no trips."""
    return compute_cell_activity(load_routed_trips(spark, data_dir))


def cell_through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose straight-line path crosses each cell and find its busiest pass-through route."""
    return compute_through_traffic(load_routed_trips(spark, data_dir))


def top_destinations_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent destinations for each origin cell."""
    return route_stats.top_destinations(load_routed_trips(spark, data_dir))


def top_routes_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes for each day of the week and hour."""
    return route_stats.get_weekly_top_routes(load_routed_trips(spark, data_dir))


def top_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten routes by revenue, with the portion paid by card."""
    return route_stats.get_top_earning_routes(load_routed_trips(spark, data_dir))


def top_routes_by_cell_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes at 1, 2, 4 and 10 times the base cell width."""
    return route_stats.get_top_routes_at_scales(load_routed_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail travel times per route."""
    return route_stats.compute_travel_times(load_routed_trips(spark, data_dir))


def route_direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic in the two directions between each pair of cells."""
    return route_stats.compute_direction_balance(load_routed_trips(spark, data_dir))


def district_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix of trips between districts, with totals."""
    return build_district_matrix(load_located_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips per route that could share a cab with another departing within five minutes."""
    return sharing.sharing_potential(load_routed_trips(spark, data_dir))


def cab_empty_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that cabs drive empty between a dropoff and the next pickup."""
    return fleet.empty_legs(load_routed_trips(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise trips into driver shifts per licence."""
    return fleet.working_shifts(load_routed_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point-to-point routes that account for at least 0.1% of all trips."""
    return sketches.find_frequent_point_routes(load_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and cab counts per day and trailing week."""
    return sketches.estimate_daily_distinct_counts(load_clean_trips(spark, data_dir))


def approx_cell_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per origin cell."""
    return sketches.estimate_cell_fare_quantiles(load_routed_trips(spark, data_dir))
