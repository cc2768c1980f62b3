"""CSV exports for downstream consumers. Each function reads back and returns the data it wrote."""

from pyspark.sql import DataFrame

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.report import (
    DEFAULT_SPEC,
    ReportSpec,
    prune_to_latest_window,
    get_top_routes,
)
from cabgrid.sources.reports import read_route_list, write_route_list
from cabgrid.sources.trips import read_trip_export, write_trip_export


def export_trips(
    trips: DataFrame, path: str, grid: Grid = DEFAULT_GRID, single_file: bool = False
) -> DataFrame:
    """Overwrite `path` with the valid, on-grid trips."""
    write_trip_export(kept_trips(trips, grid), path, single_file)
    return read_trip_export(trips.sparkSession, path)


def export_routes(
    trips: DataFrame, path: str, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Overwrite `path` with the ranked routes for the window ending at the latest dropoff."""
    clean_trips, window = prune_to_latest_window(
        kept_trips(trips, spec.grid), spec.minutes
    )
    write_route_list(get_top_routes(clean_trips, window, spec), path)
    return read_route_list(trips.sparkSession, path)
