"""Detect communities of cells with mostly internal trips, as a basis for service areas.

Uses the Louvain method (Blondel et al., 2008) with parallel moves: nodes join the neighbouring
community with the highest modularity gain, then communities are contracted into nodes, until convergence.
"""

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct

from cabgrid.functions.cells import cell_name
from cabgrid.functions.numbers import double_sql
from cabgrid.graph.links import join_source_values, build_route_edges, with_self_loops
from cabgrid.sources.scratch import checkpoint, temporary_table

# Convergence threshold: stop when a sweep or level improves modularity by less than this.
MIN_GAIN = 0.0001


def find_communities(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return one row per pickup or dropoff cell with its community. A lower `resolution` gives larger communities.

    `community` is the lexicographically smallest cell name in the community, `hub` its busiest cell and
    `community_cells` its size. `trip_ends` counts the cell's pickups and dropoffs, and `inside_share` is
    the fraction of the community's trip endpoints whose opposite endpoint is also in the community.
    """
    symmetrize_sql = "stack(2, source, target, target, source) AS (source, target)"
    with ExitStack() as stack:

        def build_level(edges: DataFrame) -> _LouvainLevel:
            with_degree = edges.selectExpr(
                "*", "sum(weight) OVER (PARTITION BY target) AS degree"
            )
            return _LouvainLevel(
                stack.enter_context(temporary_table(with_degree)), resolution
            )

        level = build_level(
            with_self_loops(
                build_route_edges(trips).selectExpr("weight", symmetrize_sql)
            )
        )
        # Map each cell to the node that contains it at the current level, stored in `source`.
        members = level.loops.selectExpr(
            "target AS cell_id", "degree AS trip_ends", "target AS source"
        )
        gain = MIN_GAIN
        while level.nodes > 1 and gain >= MIN_GAIN:
            labels = level.communities()
            next_level = build_level(level.contracted(labels))
            gain = next_level.modularity - level.modularity
            if gain > 0:
                relabelled = join_source_values(members, labels, level.nodes)
                members, level = (
                    relabelled.selectExpr(
                        "cell_id", "trip_ends", "community AS source"
                    ),
                    next_level,
                )
        return checkpoint(level.describe(members))


class _LouvainLevel:
    """One Louvain level: a symmetric graph with self-loops, whose edges store their target's `degree`."""

    def __init__(self, edges: DataFrame, resolution: float) -> None:
        self.links = edges
        self.loops = edges.filter("source = target")
        self.nodes, total_degree, internal_weight, degree_sq_sum = (
            self.loops.selectExpr(
                "count(*)", "sum(degree)", "sum(weight)", "sum(pow(degree, 2))"
            ).first()
        )
        self.total = total_degree
        self.penalty = resolution / total_degree if self.nodes else 0.0
        self.modularity = (
            (internal_weight - self.penalty * degree_sq_sum) / total_degree
            if self.nodes
            else 0.0
        )

    def communities(self) -> DataFrame:
        """Assign each `node` a `community`, starting from singletons and sweeping until modularity converges."""
        labels = self.loops.selectExpr(
            "target AS node", "target AS community", "degree AS volume"
        )
        prev_labels, prev_score = labels, -math.inf
        while True:
            next_labels = checkpoint(self._sweep(labels))
            score = next_labels.agg(F.sum("held")).first()[0] / self.total
            if score - prev_score < MIN_GAIN:
                return (labels if score > prev_score else prev_labels).drop("volume")
            prev_labels = labels
            prev_score = score
            labels = next_labels.drop("held")

    def _sweep(self, labels: DataFrame) -> DataFrame:
        """Reassign all nodes in parallel. To prevent swaps, a node only joins communities larger than itself.

        `held` is the node's modularity contribution before the move, up to an offset and a scale factor.
        """
        candidates = (
            join_source_values(self.links, labels, self.nodes)
            .repartition("target")
            .groupBy("target", "degree", "community", "volume")
            .agg(
                expr("sum(if(source = target, 0, weight)) AS tie"),
                expr("any(source = target) AS is_own"),
            )
            .filter(
                "is_own OR volume > degree OR (volume = degree AND community > target)"
            )
        )
        gain_sql = f"tie - {double_sql(self.penalty)} * degree * (volume - if(is_own, degree, 0))"
        assignments = candidates.groupBy("target", "degree").agg(
            expr(
                f"max_by(community, struct({gain_sql}, is_own, community)) AS community"
            ),
            expr(f"max({gain_sql}) FILTER (WHERE is_own) AS held"),
        )
        volume_sql = "sum(degree) OVER (PARTITION BY community) AS volume"
        return assignments.selectExpr("target AS node", "community", volume_sql, "held")

    def contracted(self, labels: DataFrame) -> DataFrame:
        """Aggregate edges by community. Relabelling the source and reversing, done twice, covers both endpoints."""
        edges = self.links
        for _ in range(2):
            relabelled = join_source_values(edges, labels, self.nodes)
            edges = relabelled.selectExpr(
                "target AS source", "community AS target", "weight"
            )
        return edges.groupBy("source", "target").agg(expr("sum(weight) AS weight"))

    def describe(self, members: DataFrame) -> DataFrame:
        """Return per-cell community statistics, treating each node of this level as a community."""
        shares = self.loops.selectExpr(
            "target AS node", "weight / degree AS inside_share"
        )
        community_window = Window.partitionBy("source")
        cells = join_source_values(members, shares, self.nodes).withColumn(
            "cell", cell_name("cell_id")
        )
        return cells.select(
            "cell",
            F.min("cell").over(community_window).alias("community"),
            max_by("cell", struct("trip_ends", "cell"))
            .over(community_window)
            .alias("hub"),
            count("*").over(community_window).alias("community_cells"),
            "trip_ends",
            "inside_share",
        )
