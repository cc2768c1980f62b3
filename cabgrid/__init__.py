"""Taxi route analytics on Spark: clean trips, count routes on a grid and report the top routes."""

from cabgrid.functions.cells import Grid
from cabgrid.jobs.archive import TripArchive
from cabgrid.operators.cleaning import kept_trips, valid_trips
from cabgrid.operators.report import ReportSpec, top_routes_report
from cabgrid.operators.routes import routed_trips
from cabgrid.sources.trips import read_trips

__all__ = [
    "Grid",
    "ReportSpec",
    "TripArchive",
    "kept_trips",
    "read_trips",
    "routed_trips",
    "top_routes_report",
    "valid_trips",
]
