"""Assign, count and rank routes between grid cells or exact coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from cabgrid.functions.cells import DEFAULT_GRID, ID_STRIDE, Grid, cell_name
from cabgrid.functions.times import to_micros
from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.ranking import get_top_n
from cabgrid.schema import COORDINATE_COLUMNS

ROUTE_ID_COLUMNS = ("start_id", "end_id")
ROUTE_COLUMNS = ("start_cell", "end_cell")


def with_route(clean_trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add the cell ids `start_id` and `end_id`, and the microsecond timestamps `pickup_us` and `dropoff_us`."""
    return clean_trips.withColumns(
        {
            "start_id": grid.cell_id("pickup_longitude", "pickup_latitude"),
            "end_id": grid.cell_id("dropoff_longitude", "dropoff_latitude"),
            "pickup_us": to_micros("pickup_datetime"),
            "dropoff_us": to_micros("dropoff_datetime"),
        }
    )


def routed_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Clean trips and assign their routes. This is the input to most batch and streaming analyses."""
    return with_route(kept_trips(trips, grid), grid)


def name_routes(rows: DataFrame) -> DataFrame:
    """Replace the cell ids with the cell names `start_cell` and `end_cell`, preserving column order."""
    named = rows.withColumns({id_col: cell_name(id_col) for id_col in ROUTE_ID_COLUMNS})
    return named.withColumnsRenamed(dict(zip(ROUTE_ID_COLUMNS, ROUTE_COLUMNS)))


def label_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the clean trips with their original columns plus `start_cell` and `end_cell`."""
    return name_routes(routed_trips(trips, grid)).drop("pickup_us", "dropoff_us")


def route_aggregates() -> list[Column]:
    """Return the aggregate expressions used to rank routes: `trips` and `last_dropoff`."""
    return [expr("count(*) AS trips"), expr("max(dropoff_datetime) AS last_dropoff")]


def route_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial `route_aggregates` results."""
    return [expr("sum(trips) AS trips"), expr("max(last_dropoff) AS last_dropoff")]


def count_routes(routed: DataFrame, per: Sequence[Column | str] = ()) -> DataFrame:
    """Compute `trips` and `last_dropoff` for each `per` group and route, identified by cell names."""
    return name_routes(routed.groupBy(*per, *ROUTE_ID_COLUMNS).agg(*route_aggregates()))


def count_point_routes(clean_trips: DataFrame) -> DataFrame:
    """Compute `trips` and `last_dropoff` for each exact pair of pickup and dropoff points."""
    return clean_trips.groupBy(*COORDINATE_COLUMNS).agg(*route_aggregates())


def route_sort_order(
    tiebreakers: Sequence[Column | str] = ROUTE_COLUMNS,
) -> list[Column | str]:
    """Return the sort order for ranking routes: most trips, then latest dropoff, then `tiebreakers` ascending."""
    return [desc("trips"), desc("last_dropoff"), *tiebreakers]


def rank_routes(
    counts: DataFrame, limit: int = 10, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` cell routes by trip count in each `per` group, with their `route_rank`."""
    return get_top_n(counts, route_sort_order(), limit, per)


def route_usage(routed: DataFrame) -> DataFrame:
    """Compute the trip count, distinct cab count, and first and last dropoff per route.

    Spark computes the distinct count by aggregating on route and cab, which mitigates skew from hot routes.
    """
    usage = routed.groupBy(*ROUTE_ID_COLUMNS).agg(
        expr("count(*) AS trips"),
        expr("count(DISTINCT medallion) AS cabs"),
        expr("min(dropoff_datetime) AS first_dropoff"),
        expr("max(dropoff_datetime) AS last_dropoff"),
    )
    return name_routes(usage)


def grid_cells(spark: SparkSession, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Build one row per grid cell with its `cell_id`, name (`cell`) and centre coordinates."""
    cell_ids = spark.range(grid.size**2).selectExpr(
        f"int((id div {grid.size} + 1) * {ID_STRIDE} + id % {grid.size} + 1) AS cell_id"
    )
    return cell_ids.withColumns(
        {
            "cell": cell_name("cell_id"),
            "centre_longitude": grid.centre_longitude("cell_id"),
            "centre_latitude": grid.centre_latitude("cell_id"),
        }
    )
