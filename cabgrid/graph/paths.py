"""Shortest paths by travel time from the busiest cell, over observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cabgrid.functions.cells import cell_name
from cabgrid.functions.times import SECOND
from cabgrid.graph.links import join_source_values, with_self_loops
from cabgrid.operators.quantiles import compute_order_statistics
from cabgrid.sources.scratch import checkpoint, temporary_table

STEPS_PER_CHECKPOINT = 4


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum `cost` from any origin `node` to each reachable node, breaking ties by fewest `legs`.

    Weights must be positive integers. Runs Bellman-Ford relaxation until convergence. Cost and
    legs are packed into one integer, cost * num_nodes + legs, so a single `min` compares both.
    """
    with temporary_table(with_self_loops(edges.filter("source != target"))) as graph:
        num_nodes = max(graph.filter("source = target").count(), 1)
        distances = origins.selectExpr("node", "0L AS length")
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                distances = _relax(graph, distances, num_nodes)
            distances = checkpoint(distances)
            if distances.filter("length IS DISTINCT FROM before").isEmpty():
                break
    cost_sql = f"length div {num_nodes} AS cost"
    legs_sql = f"int(length % {num_nodes}) AS legs"
    destinations = distances.filter("length > 0").selectExpr("node", cost_sql, legs_sql)
    return destinations.union(origins.selectExpr("node", "0L", "0"))


def _relax(edges: DataFrame, distances: DataFrame, num_nodes: int) -> DataFrame:
    """Relax all edges once, returning each node's shortest `length` and its previous value as `before`."""
    candidate_length = f"length + weight * {num_nodes} + int(source != target)"
    return (
        join_source_values(edges, distances.select("node", "length"), num_nodes)
        .groupBy(expr("target AS node"))
        .agg(
            expr(f"min({candidate_length}) AS length"),
            expr("min(length) FILTER (WHERE source = target) AS before"),
        )
    )


def paths_from_hub(trips: DataFrame) -> DataFrame:
    """Return travel `seconds` and `legs` from the cell with the most pickups to each reachable `cell`.

    Each route is weighted by its median duration in whole seconds, using the lower median for even counts.
    """
    durations = trips.selectExpr(
        "start_id AS source",
        "end_id AS target",
        f"(dropoff_us - pickup_us) div {SECOND} AS seconds",
    ).filter("seconds >= 1")
    routes = compute_order_statistics(
        durations, ["source", "target"], "seconds", {"weight": "(n - 1) div 2"}
    )
    pickups = routes.groupBy(expr("source AS node")).agg(expr("sum(n) AS pickups"))
    hub = checkpoint(pickups.orderBy(desc("pickups"), cell_name("node")).limit(1))
    paths = shortest_paths(routes, hub)
    return paths.select(
        cell_name("node").alias("cell"), expr("cost AS seconds"), "legs"
    )
