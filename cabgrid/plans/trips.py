"""Plans that clean, label, export, archive and correct trips."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.jobs.archive import TripArchive
from cabgrid.jobs.cleaning import clean_trip_files, recover_trips
from cabgrid.jobs.daily_counts import DailyRouteCounts
from cabgrid.jobs.exports import export_trips
from cabgrid.operators.cleaning import kept_trips, valid_trips
from cabgrid.operators.report import build_wide_report
from cabgrid.operators.routes import label_trips
from cabgrid.plans.inputs import (
    load_feed,
    load_clean_trips,
    load_lines,
    load_located_trips,
    load_trips,
)
from cabgrid.schema import TRIP_COLUMNS, TRIP_BASE_COLUMNS
from cabgrid.sources.scratch import new_scratch_path, temporary_folder
from cabgrid.sources.trips import read_trips_inferred, unpack_lines, write_trip_export


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips from the raw CSV. The raw data remains queryable in SQL as `raw_trips`."""
    csv_files = unpack_lines(
        load_lines(spark, data_dir), new_scratch_path(spark, "lines")
    )
    return clean_trip_files(spark, csv_files)


def recover_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips, including those with missing coordinates imputed from the cab's adjacent trips."""
    clean_df, _ = recover_trips(
        load_trips(spark, data_dir), new_scratch_path(spark, "recovered")
    )
    return clean_df


def trips_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips that pass all validation rules."""
    return valid_trips(load_trips(spark, data_dir))


def trips_in_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips that start and end within the grid."""
    return load_clean_trips(spark, data_dir)


def trips_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with their start and end cells."""
    return label_trips(load_trips(spark, data_dir))


def trips_with_map_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with their start and end bounding boxes and districts."""
    located_df = load_located_trips(spark, data_dir)
    return located_df.select(
        *TRIP_BASE_COLUMNS,
        "start_box_id",
        "start_district",
        "end_box_id",
        "end_district",
    )


def export_grid_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean trips to CSV and read them back."""
    return export_trips(load_trips(spark, data_dir), new_scratch_path(spark, "export"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean trips to CSV and read them back with schema inference."""
    path = new_scratch_path(spark, "export")
    write_trip_export(load_clean_trips(spark, data_dir), path)
    return read_trips_inferred(spark, path)


def _build_archive_from_lines(spark: SparkSession, data_dir: str) -> TripArchive:
    archive = TripArchive(spark, new_scratch_path(spark, "archive"))
    with temporary_folder(spark, "lines") as temp_dir:
        archive.load_files(unpack_lines(load_lines(spark, data_dir), f"{temp_dir}/csv"))
    return archive


def load_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV into a typed archive partitioned by dropoff date."""
    return (
        _build_archive_from_lines(spark, data_dir)
        .read()
        .selectExpr(*TRIP_COLUMNS, "dropoff_date")
    )


def archive_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw CSV and build the cell report, scanning only the row groups for its window."""
    archive = _build_archive_from_lines(spark, data_dir)
    window = archive.latest_window()
    return build_wide_report(kept_trips(archive.read_window(window)), window)


def merge_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trips, upsert the feed's new and corrected trips, and return the result."""
    archive = TripArchive(spark, new_scratch_path(spark, "archive"))
    archive.store(load_trips(spark, data_dir))
    archive.merge_feed(load_feed(spark, data_dir))
    return archive.read().selectExpr(*TRIP_COLUMNS, "message_id")


def refresh_daily_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to stored daily route counts and return the updated counts with their deltas."""
    trips_df = load_trips(spark, data_dir)
    daily_counts = DailyRouteCounts(spark, new_scratch_path(spark, "daily-counts"))
    daily_counts.store(trips_df)
    daily_counts.refresh(trips_df, load_feed(spark, data_dir))
    return daily_counts.read()
