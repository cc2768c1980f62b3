"""Cluster pickup points with k-means to suggest waiting locations for cabs.

Distances are measured in grid cells. Spark ML's k-means is fitted on all distinct pickup points,
weighted by trip count. The centres are then refined until the error reduction is within tolerance.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, max_by

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.functions.numbers import double_sql, double_array_sql
from cabgrid.sources.scratch import checkpoint, temporary_table
from cabgrid.sources.tables import empty_table

CLUSTER_FIELDS = {
    "cluster_id": "int",
    "centre_longitude": "double",
    "centre_latitude": "double",
    "pickups": "bigint",
    "squared_error": "double",
}
_POINT = ("pickup_longitude", "pickup_latitude")


def cluster_pickups(
    routed_trips: DataFrame,
    num_clusters: int = 20,
    grid: Grid = DEFAULT_GRID,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return cluster centres with their `pickups` and `squared_error`, at most one per distinct point.

    Moving each centre to its cluster's mean would give a relative error reduction of at most `tolerance`.
    """
    with temporary_table(
        routed_trips.groupBy(*_POINT).agg(expr("count(*) AS weight"))
    ) as points:
        k = min(num_clusters, points.count())
        if not k:
            return empty_table(routed_trips.sparkSession, CLUSTER_FIELDS)
        return _refine_centres(
            points, _fit_centres(points, k, grid, seed), grid, tolerance
        )


def _fit_centres(points: DataFrame, k: int, grid: Grid, seed: int) -> np.ndarray:
    """Return `k` centres in degrees. If k-means finds fewer, repeatedly add the farthest point."""
    origin = np.array([grid.west, grid.south])
    cell_size = np.array([grid.cell_width, grid.cell_height])
    if k == 1:
        # Spark's k-means requires k >= 2. A single centre converges to the mean from any starting point.
        return origin[None]
    features = array_to_vector(
        array(*map(expr, _offsets_sql(*map(double_sql, origin), grid)))
    )
    kmeans = KMeans(k=k, weightCol="weight", initSteps=3, tol=0.1, seed=seed)
    centres = (
        origin
        + cell_size
        * kmeans.fit(points.withColumn("features", features)).clusterCenters()
    )
    while len(centres) < k:
        farthest_point = max_by(
            array(*_POINT), expr(f"array_min({_squared_distances_sql(centres, grid)})")
        )
        centres = np.vstack([centres, points.agg(farthest_point).first()[0]])
    return centres


def _refine_centres(
    points: DataFrame, centres: np.ndarray, grid: Grid, tolerance: float
) -> DataFrame:
    cell_size = np.array([grid.cell_width, grid.cell_height])
    while True:
        clusters = checkpoint(_assign_clusters(points, centres, grid))
        rows = sorted(clusters.collect())
        error_reduction = sum(
            row.pickups * (row.east_shift**2 + row.north_shift**2) for row in rows
        )
        new_centres = (
            centres
            + np.array([(row.east_shift, row.north_shift) for row in rows]) * cell_size
        )
        if error_reduction <= tolerance * sum(
            row.squared_error for row in rows
        ) or np.array_equal(new_centres, centres):
            return clusters.select(*CLUSTER_FIELDS)
        centres = new_centres


def _offsets_sql(longitude: str, latitude: str, grid: Grid) -> tuple[str, str]:
    """Build SQL for the pickup's east and north offsets from the given coordinates, in cells."""
    return (
        f"((pickup_longitude - {longitude}) * {double_sql(1 / grid.cell_width)})",
        f"((pickup_latitude - {latitude}) * {double_sql(1 / grid.cell_height)})",
    )


def _squared_distances_sql(centres: np.ndarray, grid: Grid) -> str:
    """Build SQL for an array of squared distances from the pickup to each centre."""
    offsets = (_offsets_sql(*map(double_sql, centre), grid) for centre in centres)
    return f"array({', '.join(f'{east} * {east} + {north} * {north}' for east, north in offsets)})"


def _assign_clusters(points: DataFrame, centres: np.ndarray, grid: Grid) -> DataFrame:
    """Group pickups by nearest centre and return their count, squared error and mean offset in cells."""
    longitude, latitude = (
        f"element_at({double_array_sql(axis)}, cluster_id)" for axis in centres.T
    )
    east, north = _offsets_sql(longitude, latitude, grid)
    assignments = (
        points.selectExpr("*", f"{_squared_distances_sql(centres, grid)} AS distances")
        .selectExpr(
            "*", "int(array_position(distances, array_min(distances))) AS cluster_id"
        )
        .selectExpr("cluster_id", "weight", f"{east} AS east", f"{north} AS north")
    )
    all_centres = points.sparkSession.range(1, len(centres) + 1, 1, 1).selectExpr(
        "int(id)", "0L", "0D", "0D"
    )
    return (
        assignments.union(all_centres)
        .groupBy("cluster_id")
        .agg(
            expr(f"{longitude} AS centre_longitude"),
            expr(f"{latitude} AS centre_latitude"),
            expr("sum(weight) AS pickups"),
            expr("sum(weight * (east * east + north * north)) AS squared_error"),
            expr("sum(weight * east) / greatest(sum(weight), 1) AS east_shift"),
            expr("sum(weight * north) / greatest(sum(weight), 1) AS north_shift"),
        )
    )
