"""Trip validation rules, filters and data quality metrics for rejected trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.schema import COORDINATE_COLUMNS, REQUIRED_COLUMNS

# Predicates a valid trip must satisfy, keyed by rejection reason. A null fails every rule that
# references it. Both coordinates must change, since a stuck GPS receiver often repeats one of them.
VALIDITY_RULES = {
    "time": "pickup_datetime != dropoff_datetime",
    "distance": "trip_distance > 0",
    "total": "total_amount > 0",
    "longitude": "pickup_longitude != dropoff_longitude",
    "latitude": "pickup_latitude != dropoff_latitude",
    "zero": " AND ".join(f"{name} != 0" for name in COORDINATE_COLUMNS),
}

_VALID_PREDICATE = " AND ".join(VALIDITY_RULES.values())


def _grid_predicate(grid: Grid) -> str:
    prefixes = ("pickup", "dropoff")
    return " AND ".join(
        grid.contains_sql(f"{prefix}_longitude", f"{prefix}_latitude")
        for prefix in prefixes
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that satisfy every validity rule."""
    return trips.filter(_VALID_PREDICATE)


def filter_in_grid(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the trips that start and end within the grid."""
    return trips.filter(_grid_predicate(grid))


def kept_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the valid, in-grid trips used in reports. Duplicates are not removed."""
    return filter_in_grid(valid_trips(trips), grid)


def is_clean_trip(grid: Grid = DEFAULT_GRID) -> Column:
    """Return a predicate that is true for rows that pass `kept_trips`, and false or null otherwise."""
    return expr(f"{_VALID_PREDICATE} AND {_grid_predicate(grid)}")


def with_rejection_reasons(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed rules that is empty for clean trips."""
    rules = {**VALIDITY_RULES, "grid": _grid_predicate(grid)}
    failures = (expr(f"if({rule}, NULL, '{name}')") for name, rule in rules.items())
    return trips.withColumn("reasons", concat_ws(",", *failures))


def compute_cleaning_funnel(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Count trips per dropoff date rejected as incomplete, invalid or off-grid, checked in that order."""
    has_nulls = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    statuses = ("missing", "invalid", "off_grid", "kept")
    classified = trips.selectExpr(
        "date(dropoff_datetime) AS dropoff_date",
        f"""CASE WHEN {has_nulls} THEN 'missing'
                 WHEN NOT ({_VALID_PREDICATE}) THEN 'invalid'
                 WHEN NOT ({_grid_predicate(grid)}) THEN 'off_grid'
                 ELSE 'kept' END AS fate""",
    )
    counts = classified.groupBy("dropoff_date").agg(
        expr("count(*) AS trips"),
        *(expr(f"count_if(fate = '{status}') AS {status}") for status in statuses),
    )
    return counts.selectExpr("*", "kept / trips AS kept_share")
