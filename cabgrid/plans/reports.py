"""Plans for the 30-minute report: end-to-end jobs, individual stages and stored reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabgrid.functions.times import get_session_time
from cabgrid.jobs.exports import export_routes
from cabgrid.jobs.history import append_history
from cabgrid.jobs.report import ReportJob, ReportPaths, run_report
from cabgrid.operators.history import summarise_route_appearances, compute_run_delays
from cabgrid.operators.report import (
    DEFAULT_SPEC,
    ReportSpec,
    ReportWindow,
    filter_in_window,
    prune_to_latest_window,
    get_top_routes,
    build_wide_report,
    summarise_window,
    with_delay,
)
from cabgrid.plans.inputs import (
    load_clean_trips,
    load_lines,
    load_routed_trips,
    load_trips,
)
from cabgrid.sources.reports import (
    parse_report_lines,
    read_report,
    format_report_lines,
    write_report,
)
from cabgrid.sources.scratch import checkpoint, new_scratch_path, temporary_folder
from cabgrid.sources.tables import read_table
from cabgrid.sources.trips import unpack_lines

POINT_REPORT_SPEC = ReportSpec(route_key="point")
# As-of times for running live reports on stored data. Each falls in its table's last busy evening.
LINES_CLOCK = datetime(2023, 5, 23, 21, 20)
TRIPS_CLOCK = datetime(2023, 5, 19, 22, 0)


def _run_report_on_lines(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Unpack the raw lines into temporary CSV files and run the report job on them."""
    with temporary_folder(spark, "lines") as temp_dir:
        csv_files = unpack_lines(load_lines(spark, data_dir), f"{temp_dir}/csv")
        return run_report(
            spark,
            ReportJob(
                csv_files,
                ReportPaths.under(new_scratch_path(spark, "report")),
                **settings,
            ),
        )


def frequent_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of the ten most frequent point-to-point routes from raw CSV."""
    return _run_report_on_lines(spark, data_dir, spec=POINT_REPORT_SPEC)


def frequent_cell_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of the ten most frequent cell-to-cell routes from raw CSV."""
    return _run_report_on_lines(spark, data_dir)


def frequent_routes_live_job(
    spark: SparkSession, data_dir: str, clock: datetime | None = LINES_CLOCK
) -> DataFrame:
    """Build the point-to-point report for the 30-minute window ending at `clock`."""
    return _run_report_on_lines(
        spark, data_dir, spec=POINT_REPORT_SPEC, live=True, clock=clock
    )


def export_top_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten most frequent point-to-point routes to a single CSV file."""
    return export_routes(
        load_trips(spark, data_dir),
        new_scratch_path(spark, "routes"),
        POINT_REPORT_SPEC,
    )


def report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report for each logged run to a CSV history."""
    runs_df = read_table(spark, data_dir, "report_runs")
    return append_history(
        runs_df, load_trips(spark, data_dir), new_scratch_path(spark, "history")
    )


def report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged run's duration and the age of its latest trip."""
    return compute_run_delays(
        read_table(spark, data_dir, "report_runs"), load_routed_trips(spark, data_dir)
    )


def report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute window ending at the latest dropoff, with its trip and route counts."""
    return summarise_window(*prune_to_latest_window(load_clean_trips(spark, data_dir)))


def report_window_at(
    spark: SparkSession, data_dir: str, clock: datetime = TRIPS_CLOCK
) -> DataFrame:
    """Return the 30-minute window ending at `clock`, with its trip and route counts."""
    return summarise_window(
        load_clean_trips(spark, data_dir),
        ReportWindow.ending(clock, DEFAULT_SPEC.minutes),
    )


def trips_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in the latest report window."""
    return filter_in_window(*prune_to_latest_window(load_clean_trips(spark, data_dir)))


def top_routes_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent cell-to-cell routes in the last 30 minutes."""
    trips_df, window = prune_to_latest_window(load_clean_trips(spark, data_dir))
    return get_top_routes(trips_df, window).withColumns(window.columns())


def top_routes_coord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent point-to-point routes in the last 30 minutes."""
    trips_df, window = prune_to_latest_window(load_clean_trips(spark, data_dir))
    return get_top_routes(trips_df, window, POINT_REPORT_SPEC).withColumns(
        window.columns()
    )


def wide_report_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cell report as one wide row from typed trips, without writing files."""
    return build_wide_report(*prune_to_latest_window(load_clean_trips(spark, data_dir)))


def wide_report_coord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-to-point report as one wide row from typed trips, without writing files."""
    return build_wide_report(
        *prune_to_latest_window(load_clean_trips(spark, data_dir)), POINT_REPORT_SPEC
    )


def wide_report_padded(
    spark: SparkSession, data_dir: str, minutes: float = 2
) -> DataFrame:
    """Build the cell report for the last `minutes` minutes, padding unfilled ranks with nulls."""
    trips_df, window = prune_to_latest_window(
        load_clean_trips(spark, data_dir), minutes
    )
    return build_wide_report(trips_df, window, ReportSpec(minutes=minutes))


def report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the cell report and its delay as a pipe-delimited line of 23 fields."""
    start_time = get_session_time(spark)
    report_df = checkpoint(wide_report_cell(spark, data_dir))
    return format_report_lines(
        with_delay(report_df, start_time, get_session_time(spark))
    )


def read_old_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored report lines of any format version into typed columns."""
    return parse_report_lines(read_table(spark, data_dir, "old_report_lines"))


def report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored report lines of any version to the current CSV format and read them back."""
    path = new_scratch_path(spark, "reports")
    write_report(read_old_reports(spark, data_dir).drop("report_id"), path, "append")
    return read_report(spark, path)


def reported_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often, at what rank and when each route appears in the deduplicated report lines."""
    lines_df = read_table(spark, data_dir, "old_report_lines").select("line").distinct()
    return summarise_route_appearances(parse_report_lines(lines_df))
