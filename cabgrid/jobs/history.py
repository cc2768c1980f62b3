"""Maintain a CSV history with one report per logged run."""

from pyspark.sql import DataFrame

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.operators.history import build_run_reports
from cabgrid.operators.routes import routed_trips
from cabgrid.schema import report_fields
from cabgrid.sources.reports import read_report, write_report

HISTORY_FIELDS = {"run_id": "bigint", **report_fields()}


def append_history(
    runs: DataFrame, trips: DataFrame, path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Append reports for the runs missing from the history, and return the full history.

    Spark commits only complete files, so rerunning after an interruption appends just the missing reports.
    """
    spark = runs.sparkSession
    missing_runs = runs.join(
        read_report(spark, path, HISTORY_FIELDS), "run_id", "left_anti"
    )
    if not missing_runs.isEmpty():
        write_report(
            build_run_reports(missing_runs, routed_trips(trips, grid)), path, "append"
        )
    return read_report(spark, path, HISTORY_FIELDS)
