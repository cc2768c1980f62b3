"""Graph queries over grid cells."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.graph.communities import find_communities
from cabgrid.graph.components import find_flow_regions, find_pickup_zones
from cabgrid.graph.pagerank import rank_cells
from cabgrid.graph.paths import paths_from_hub
from cabgrid.plans.inputs import load_routed_trips


def cell_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each cell in the trip graph."""
    return rank_cells(load_routed_trips(spark, data_dir))


def dominant_flow_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by linking each cell to its most frequent destination."""
    return find_flow_regions(load_routed_trips(spark, data_dir))


def busy_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of cells with high pickup counts."""
    return find_pickup_zones(load_routed_trips(spark, data_dir))


def fastest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest cell to every reachable cell."""
    return paths_from_hub(load_routed_trips(spark, data_dir))


def route_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of cells whose trips mostly stay within the same community."""
    return find_communities(load_routed_trips(spark, data_dir))
