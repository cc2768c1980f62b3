"""Data quality checks for raw CSV lines, typed trips and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.jobs.cleaning import sort_out_trips
from cabgrid.operators import line_checks, trip_checks
from cabgrid.operators.cleaning import compute_cleaning_funnel
from cabgrid.operators.feed import Corrections
from cabgrid.operators.fleet import cab_overlaps
from cabgrid.operators.lateness import (
    compute_hourly_lateness,
    compute_ranking_errors_by_wait,
)
from cabgrid.operators.map_boxes import find_coverage_gaps
from cabgrid.operators.routes import routed_trips
from cabgrid.plans.inputs import (
    load_feed,
    load_lines,
    load_located_trips,
    load_routed_trips,
    load_trips,
)
from cabgrid.sources.scratch import new_scratch_path


def infer_trip_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from its values."""
    return line_checks.infer_column_types(load_lines(spark, data_dir))


def malformed_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that do not match the trip schema."""
    return line_checks.find_malformed_lines(load_lines(spark, data_dir))


def dropoff_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each CSV file deviates from dropoff time order."""
    return line_checks.measure_out_of_order_dropoffs(load_lines(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected trips and return them with all their rejection reasons."""
    _, quarantine_df = sort_out_trips(
        load_trips(spark, data_dir), new_scratch_path(spark, "sorted-trips")
    )
    return quarantine_df


def daily_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips dropped per day for missing values, invalid values and off-grid coordinates."""
    return compute_cleaning_funnel(load_trips(spark, data_dir))


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip records and count the occurrences of each."""
    return trip_checks.count_copies(load_trips(spark, data_dir))


def fare_entry_errors_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per licence whose amounts are missing or do not sum to the total."""
    return trip_checks.count_fare_errors_by_licence(load_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier relative to the route median."""
    return trip_checks.find_fare_outliers(load_routed_trips(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass cleaning but have implausible times, speed or distance."""
    return trip_checks.flag_implausible(load_routed_trips(spark, data_dir))


def overlapping_cab_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cabs whose trips overlap in time."""
    return cab_overlaps(load_trips(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the arrival delay of feed messages by hour."""
    return compute_hourly_lateness(load_feed(spark, data_dir))


def late_message_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each window's top-ten ranking error with an allowed lateness of 1, 5, 15 or 60 minutes."""
    return compute_ranking_errors_by_wait(routed_trips(load_feed(spark, data_dir)))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips that merging the feed would update, with the changed columns."""
    trips_df = load_trips(spark, data_dir)
    return Corrections(load_feed(spark, data_dir), trips_df).changes_to(trips_df)


def map_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup and dropoff locations that no map bounding box covers."""
    return find_coverage_gaps(load_located_trips(spark, data_dir))
