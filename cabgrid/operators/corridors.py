"""Traffic through the grid cells on the straight line between a trip's start and end cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from cabgrid.functions.cells import ID_STRIDE, cell_name, east_index, south_index
from cabgrid.operators.joins import with_join_hint, estimate_row_bytes
from cabgrid.operators.routes import (
    ROUTE_ID_COLUMNS,
    route_sort_order,
    route_aggregates,
)
from cabgrid.sources.scratch import checkpoint


def explode_crossed_cells(routes: DataFrame) -> DataFrame:
    """Explode each route into one row per `cell_id` crossed between its start and end cell centres.

    The line is rasterised column by column with integer arithmetic, so a cell counts only if the line
    crosses its interior, never if it just touches a corner.
    """
    deltas = routes.withColumns(
        {
            "eastward": east_index("end_id") - east_index("start_id"),
            "southward": south_index("end_id") - south_index("start_id"),
        }
    )
    width, height = "abs(eastward)", "abs(southward)"
    first_row = (
        f"if(column = 0, 0, ({height} * (2 * column - 1) + {width}) div (2 * {width}))"
    )
    last_row = f"if(column = {width}, {height}, ({height} * (2 * column + 1) + {width} - 1) div (2 * {width}))"
    offset = f"if(eastward < 0, -column, column) * {ID_STRIDE} + if(southward < 0, -row, row)"
    return (
        deltas.selectExpr("*", f"explode(sequence(0, {width})) AS column")
        .selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS row")
        .selectExpr(*routes.columns, f"int(start_id + {offset}) AS cell_id")
    )


def compute_through_traffic(routed: DataFrame) -> DataFrame:
    """Compute total `trips`, `through_trips` and the busiest through route for each crossed cell.

    Through trips neither start nor end in the cell. Paths are computed once per route, not per trip.
    Routes get ids in rank order first, so a cell's busiest route is a numeric minimum, which supports
    map-side partial aggregation.
    """
    counts = routed.groupBy(*ROUTE_ID_COLUMNS).agg(*route_aggregates())
    ordered = counts.orderBy(
        route_sort_order([cell_name(cell) for cell in ROUTE_ID_COLUMNS])
    )
    ranked = checkpoint(
        ordered.select(
            *ROUTE_ID_COLUMNS, "trips", monotonically_increasing_id().alias("place")
        )
    )
    through_filter = "FILTER (WHERE cell_id NOT IN (start_id, end_id))"
    cell_stats = checkpoint(
        explode_crossed_cells(ranked)
        .groupBy("cell_id")
        .agg(
            expr("sum(trips) AS trips"),
            expr(f"coalesce(sum(trips) {through_filter}, 0) AS through_trips"),
            expr(f"min(place) {through_filter} AS place"),
        )
    )
    main_route_keys = with_join_hint(
        cell_stats.select("place"), ID_STRIDE**2 * estimate_row_bytes(1)
    )
    main_routes = ranked.drop("trips").join(main_route_keys, "place", "left_semi")
    return cell_stats.join(main_routes, "place", "left").select(
        cell_name("cell_id").alias("cell"),
        "trips",
        "through_trips",
        cell_name("start_id").alias("main_start_cell"),
        cell_name("end_id").alias("main_end_cell"),
    )
