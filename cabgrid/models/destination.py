"""Predict a trip's most likely destinations from its pickup location."""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat_ws, expr, lit, sort_array, struct

from cabgrid.functions.cells import cell_name, parent_cell
from cabgrid.operators.joins import with_join_hint, measure_bytes
from cabgrid.sources.scratch import checkpoint

# Area side length in cells at each aggregation level, from the whole grid down to a single cell.
AREA_SIZES = (1024, 8, 1)
# Prior strength: at this many trips, an area's own counts and its parent's distribution have equal weight.
PRIOR_TRIPS = 200


@dataclass(frozen=True)
class DestinationModel:
    """Top destination cells per `area_size` and `area`, stored as comma-separated `guesses`."""

    guesses: DataFrame

    @classmethod
    def fit(cls, routed_trips: DataFrame, top_k: int = 5) -> "DestinationModel":
        """Count destinations per start area, smoothing each distribution towards its parent area's."""
        route_counts = checkpoint(
            routed_trips.groupBy("start_id", "end_id").agg(expr("count(*) AS trips"))
        )
        probability = "trips / sum(trips) OVER (PARTITION BY area) AS chance"
        levels = [
            _rank_destinations(
                _count_trips_by_area(route_counts, AREA_SIZES[0]).selectExpr(
                    "area", "end_id", probability
                )
            )
        ]
        for parent_size, size in pairwise(AREA_SIZES):
            parent_area = parent_cell("area", parent_size // size)
            counts = _count_trips_by_area(route_counts, size).withColumn(
                "outer_area", parent_area
            )
            levels.append(
                _rank_destinations(_smooth_probabilities(counts, levels[-1], top_k))
            )

        levels_with_size = (
            level.withColumn("area_size", lit(size))
            for level, size in zip(levels, AREA_SIZES)
        )
        top_destinations = reduce(DataFrame.union, levels_with_size).filter(
            f"place <= {top_k}"
        )
        ranked_cells = sort_array(
            collect_list(struct("place", cell_name("end_id").alias("cell")))
        )
        predicted_cells = concat_ws(",", ranked_cells["cell"]).alias("guesses")
        return cls(
            checkpoint(
                top_destinations.groupBy("area_size", "area").agg(predicted_cells)
            )
        )

    def predict(self, routed_trips: DataFrame) -> DataFrame:
        """Add `predicted_cells`, most likely first, using the smallest pickup area seen in training."""
        predictions = routed_trips
        model_bytes = measure_bytes(self.guesses)
        for size in AREA_SIZES:
            lookup = self.guesses.filter(f"area_size = {size}").selectExpr(
                "area", f"guesses AS guesses_{size}"
            )
            with_area = predictions.withColumn("area", parent_cell("start_id", size))
            predictions = with_area.join(
                with_join_hint(lookup, model_bytes), "area", "left"
            )
        fallbacks_sql = ", ".join(
            f"split(guesses_{size}, ',')" for size in reversed(AREA_SIZES)
        )
        return predictions.selectExpr(
            *routed_trips.columns,
            f"coalesce({fallbacks_sql}, array()) AS predicted_cells",
        )


def _count_trips_by_area(route_counts: DataFrame, size: int) -> DataFrame:
    area = parent_cell("start_id", size).alias("area")
    return route_counts.groupBy(area, "end_id").agg(expr("sum(trips) AS trips"))


def _rank_destinations(probabilities: DataFrame) -> DataFrame:
    """Add `place`, the destination's rank in its area. Each partition has at most one row per grid cell."""
    rank = "row_number() OVER (PARTITION BY area ORDER BY chance DESC, end_id) AS place"
    return checkpoint(probabilities.selectExpr("*", rank))


def _smooth_probabilities(
    counts: DataFrame, parent_level: DataFrame, top_k: int
) -> DataFrame:
    """Compute the smoothed probability (`chance`) of each area's candidate destinations.

    A destination with no trips from an area can only reach its top `top_k` if it is in the parent area's
    top `top_k`, so other unobserved destinations are not added as candidates.
    """
    priors = parent_level.selectExpr(
        "area AS outer_area", "end_id", "chance AS prior", "place"
    )
    top_destinations = priors.filter(f"place <= {top_k}").selectExpr(
        "outer_area", "end_id", "0L AS trips"
    )
    parent_candidates = (
        counts.select("area", "outer_area")
        .distinct()
        .join(top_destinations, "outer_area")
    )
    probability = f"(trips + {PRIOR_TRIPS} * prior) / (sum(trips) OVER (PARTITION BY area) + {PRIOR_TRIPS})"
    return (
        counts.unionByName(parent_candidates)
        .groupBy("area", "outer_area", "end_id")
        .agg(expr("sum(trips) AS trips"))
        .join(priors, ["outer_area", "end_id"])
        .selectExpr("area", "end_id", f"{probability} AS chance")
    )
