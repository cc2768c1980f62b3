"""Shared helpers for iterative graph algorithms: build edges, add self-loops and join node values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.operators.joins import with_join_hint, estimate_row_bytes


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to each node without one. Edges have `source`, `target` and `weight`.

    The self-loop propagates a node's own value, so each iteration reads the previous result only once.
    """
    edges_with_loops = edges.selectExpr(
        "stack(3, source, target, weight, source, source, 0L, target, target, 0L) AS (source, target, weight)"
    )
    return edges_with_loops.groupBy("source", "target").agg(
        expr("sum(weight) AS weight")
    )


def build_route_edges(trips: DataFrame) -> DataFrame:
    """Return one edge per route, weighted by trip count."""
    return (
        trips.groupBy("start_id", "end_id").count().toDF("source", "target", "weight")
    )


def join_source_values(
    edges: DataFrame, node_values: DataFrame, num_nodes: int
) -> DataFrame:
    """Join each edge to the numeric values of its source `node`; `num_nodes` is the row count of `node_values`."""
    estimated_bytes = num_nodes * estimate_row_bytes(len(node_values.columns))
    return edges.join(
        with_join_hint(node_values, estimated_bytes), expr("source = node")
    ).drop("node")
