"""Standalone cleaning stage that outputs valid trips and quarantines the rest."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.operators.cleaning import (
    is_clean_trip,
    valid_trips,
    with_rejection_reasons,
)
from cabgrid.operators.recovery import is_incomplete, with_borrowed_points
from cabgrid.schema import COORDINATE_COLUMNS, TRIP_COLUMNS
from cabgrid.sources.scratch import temporary_folder
from cabgrid.sources.tables import PARQUET_READ_OPTIONS
from cabgrid.sources.trips import RAW_TRIPS_VIEW, read_trips, register_trips

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def clean_trip_files(
    spark: SparkSession, path: str, view: str = RAW_TRIPS_VIEW
) -> DataFrame:
    """Read the valid trips from CSV files, and register the raw trips as the SQL view `view`."""
    return valid_trips(register_trips(read_trips(spark, path), view))


def sort_out_trips(
    trips: DataFrame, path: str, grid: Grid = DEFAULT_GRID
) -> tuple[DataFrame, DataFrame]:
    """Overwrite `path` with a clean table and a quarantine table, and return both.

    The tables are the Parquet partitions `status=clean` and `status=quarantine`, so both are written
    in a single pass. Quarantined trips list all their rejection reasons in `reasons`.
    """
    checked = with_rejection_reasons(trips.selectExpr(*TRIP_COLUMNS), grid)
    _write_by_status(checked, path, _validation_status(), "overwrite")
    return _read_by_status(checked, path, "clean").drop("reasons"), _read_by_status(
        checked, path, "quarantine"
    )


def recover_trips(
    trips: DataFrame, path: str, grid: Grid = DEFAULT_GRID
) -> tuple[DataFrame, DataFrame]:
    """Like `sort_out_trips`, but impute missing coordinates from adjacent trips of the same crew.

    The clean table's `filled` column records which points were imputed: "none", "pickup", "dropoff" or
    "both". A trip that still fails validation is quarantined with its original values.

    The input is read once. Trips with a missing point are staged in a temporary third partition, imputed
    from the clean table, and appended to the two tables. `_SUCCESS` is written only after that.
    """
    checked = with_rejection_reasons(
        trips.selectExpr(*TRIP_COLUMNS, "'none' AS filled"), grid
    )
    read_partition = partial(_read_by_status, checked, path)
    with temporary_folder(
        trips.sparkSession, "status=incomplete", parent=path
    ) as staging_dir:
        staging_status = staging_dir.rpartition("=")[2]
        status = when(is_incomplete(), staging_status).otherwise(_validation_status())
        _write_by_status(checked, path, status, "overwrite", **_NO_SUCCESS_FILE)
        candidates = with_borrowed_points(
            read_partition(staging_status).select(*TRIP_COLUMNS),
            grid,
            lenders=read_partition("clean"),
        )
        revalidated = with_rejection_reasons(
            _impute_coordinates(candidates, grid), grid
        )
        _write_by_status(revalidated, path, _validation_status(), "append")
    return read_partition("clean").drop("reasons"), read_partition("quarantine").drop(
        "filled"
    )


def _impute_coordinates(candidates: DataFrame, grid: Grid) -> DataFrame:
    """Apply the imputed points where they make a trip pass validation, and record which in `filled`."""
    filled_expr = """CASE WHEN borrowed_pickup IS NULL THEN if(borrowed_dropoff IS NULL, 'none', 'dropoff')
                     ELSE if(borrowed_dropoff IS NULL, 'pickup', 'both') END"""
    imputed_coords = {
        name: coalesce("borrowed_" + name.replace("_", "."), name)
        for name in COORDINATE_COLUMNS
    }
    imputed = candidates.withColumns(
        {
            "recorded": struct(*COORDINATE_COLUMNS),
            "filled": expr(filled_expr),
            **imputed_coords,
        }
    )
    final_coords = {
        name: expr(f"if(is_saved, {name}, recorded.{name})")
        for name in COORDINATE_COLUMNS
    }
    return (
        imputed.withColumn("is_saved", is_clean_trip(grid))
        .withColumns(final_coords)
        .select(*TRIP_COLUMNS, "filled")
    )


def _validation_status() -> Column:
    return expr("if(reasons = '', 'clean', 'quarantine')")


def _write_by_status(
    checked: DataFrame, path: str, status: Column, mode: str, **options: str
) -> None:
    writer = checked.withColumn("status", status).write.options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, mode=mode, partitionBy="status")


def _read_by_status(checked: DataFrame, path: str, status: str) -> DataFrame:
    """Read one status partition using the schema of `checked`. The partition need not exist."""
    schema = checked.withColumn("status", lit(status)).schema
    stored = (
        checked.sparkSession.read.schema(schema)
        .options(**PARQUET_READ_OPTIONS)
        .parquet(path)
    )
    return stored.filter(col("status") == status).drop("status")
