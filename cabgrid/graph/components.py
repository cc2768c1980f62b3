"""Connected components, and the flow regions and pickup zones derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit, zeroifnull

from cabgrid.functions.cells import ID_STRIDE, cell_name
from cabgrid.operators.routes import count_routes, rank_routes
from cabgrid.sources.scratch import checkpoint

STEPS_PER_CHECKPOINT = 3


def with_component(
    nodes: DataFrame, node_col: str, edge_list: DataFrame, label_col: str
) -> DataFrame:
    """Add `label_col`, the smallest node in each node's connected component. `edge_list` has two node columns.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which halve long paths instead of traversing them hop by hop, until
    every component is a star centred on its smallest node.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            edges = _small_star(_large_star(edges))
        edges = checkpoint(edges.distinct())
        neighbour_bounds = (
            _symmetrize_edges(edges)
            .groupBy("a")
            .agg(expr("min(b) AS low"), expr("max(b) AS high"))
        )
        if neighbour_bounds.filter("low < a AND low != high").isEmpty():
            labelled = nodes.join(edges.toDF(node_col, label_col), node_col, "left")
            return labelled.withColumn(label_col, coalesce(label_col, node_col))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours. Output has a > b."""
    edges_with_min = _symmetrize_edges(edges).selectExpr(
        "*", "least(a, min(b) OVER (PARTITION BY a)) AS smallest"
    )
    return edges_with_min.filter("b > a").selectExpr("b AS a", "smallest AS b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    edges_with_min = edges.selectExpr("*", "min(b) OVER (PARTITION BY a) AS smallest")
    return edges_with_min.selectExpr("if(b = smallest, a, b) AS a", "smallest AS b")


def find_flow_regions(trips: DataFrame) -> DataFrame:
    """Group cells into regions by connecting each to its most frequent destination other than itself."""
    # Add a lowest-ranked null destination for each end cell to retain cells with no outgoing trips.
    candidates = count_routes(trips).selectExpr(
        "last_dropoff",
        "stack(2, start_cell, end_cell, trips, end_cell, NULL, 0L) AS (start_cell, end_cell, trips)",
    )
    top_routes = rank_routes(
        candidates.filter("start_cell IS DISTINCT FROM end_cell"), 1, per=["start_cell"]
    )
    cells = checkpoint(
        top_routes.selectExpr("start_cell AS cell", "end_cell AS main_destination")
    )
    regions = with_component(cells, "cell", cells, "region")
    return regions.withColumn(
        "region_cells", count("*").over(Window.partitionBy("region"))
    )


def find_pickup_zones(trips: DataFrame) -> DataFrame:
    """Group adjacent cells with at least the mean pickup count into zones, including diagonal neighbours."""
    cells = checkpoint(trips.groupBy("start_id").agg(expr("count(*) AS pickups")))
    num_cells, total_pickups = cells.agg(
        count("*"), zeroifnull(F.sum("pickups"))
    ).first()
    busy_cells = cells.filter(f"pickups * {num_cells} >= {total_pickups}").withColumn(
        "cell", cell_name("start_id")
    )

    # Two cells are adjacent if they share a corner. Each corner is keyed by the cell to its south-east.
    corners = busy_cells.withColumn(
        "step", explode(lit([0, 1, ID_STRIDE, ID_STRIDE + 1]))
    )
    edges = corners.selectExpr("cell", "min(cell) OVER (PARTITION BY start_id + step)")
    zone_window = Window.partitionBy("zone")
    return with_component(
        busy_cells.select("cell", "pickups"), "cell", edges, "zone"
    ).withColumns(
        {
            "zone_cells": count("*").over(zone_window),
            "zone_pickups": F.sum("pickups").over(zone_window),
        }
    )
