"""Data quality checks on parsed trips for issues that cleaning misses: duplicates, fare errors, implausible trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from cabgrid.functions.numbers import HALF_CENT, all_finite, total_amount_discrepancy
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.measures import with_seconds, with_straight_miles
from cabgrid.operators.quantiles import percentile_positions, compute_order_statistics
from cabgrid.operators.routes import ROUTE_COLUMNS, ROUTE_ID_COLUMNS, name_routes
from cabgrid.schema import TRIP_COLUMNS, TRIP_BASE_COLUMNS

# SQL predicates by flag name. A trip is implausible if it ends before it starts, lasts over three hours,
# differs from its metered time by over a minute, exceeds 100 mph, or covers under half the haversine distance.
IMPLAUSIBILITY_RULES = {
    "backwards": "seconds < 0",
    "too_long": "seconds > 10800",
    "meter_time": "abs(trip_time_in_secs - seconds) > 60",
    "too_fast": "seconds > 0 AND trip_distance * 36 > seconds AND NOT isnan(trip_distance)",
    "too_short": "trip_distance < straight_miles / 2",
}


def count_copies(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and add each record's occurrence count as `copies`."""
    return trips.groupBy(*TRIP_COLUMNS).agg(expr("count(*) AS copies"))


def count_fare_errors_by_licence(trips: DataFrame) -> DataFrame:
    """Count, per licence, the trips whose amounts are incomplete or do not sum to their total."""
    licence_stats = (
        trips.withColumn("gap", total_amount_discrepancy())
        .groupBy("hack_license")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(gap IS NULL) AS incomplete"),
            expr(f"count_if(gap > {HALF_CENT}) AS mismatched"),
            expr(f"sum(if(gap > {HALF_CENT}, gap, 0)) AS mismatch_amount"),
        )
    )
    share_expr = "try_divide(mismatched, trips - incomplete) AS mismatch_share"
    return licence_stats.selectExpr(
        "hack_license",
        "trips",
        "incomplete",
        "mismatched",
        share_expr,
        "mismatch_amount",
    )


def find_fare_outliers(
    routed: DataFrame, factor: float = 4, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare is above `median * factor` or below `median / factor` for their route.

    Only routes whose minimum or maximum fare is an outlier are joined back to the trips.
    """

    def is_outlier(fare_col: str) -> str:
        return f"({fare_col} > median_fare * {factor} OR {fare_col} < median_fare / {factor})"

    trips_with_fare = routed.filter(all_finite("fare_amount"))
    positions = {
        "lowest": "0",
        **percentile_positions("median", 50),
        "highest": "n - 1",
    }
    medians = (
        compute_order_statistics(
            trips_with_fare, ROUTE_ID_COLUMNS, "fare_amount", positions
        )
        .selectExpr("*", "(median_below + median_above) / 2 AS median_fare")
        .filter(
            f"n >= {min_trips} AND ({is_outlier('lowest')} OR {is_outlier('highest')})"
        )
        .select(*ROUTE_ID_COLUMNS, "median_fare")
    )
    outliers = trips_with_fare.join(
        broadcast_if_small(medians), list(ROUTE_ID_COLUMNS)
    ).filter(is_outlier("fare_amount"))
    return name_routes(outliers).select(
        *TRIP_BASE_COLUMNS, *ROUTE_COLUMNS, "fare_amount", "median_fare"
    )


def flag_implausible(routed: DataFrame) -> DataFrame:
    """Return trips that match any of `IMPLAUSIBILITY_RULES`, with all matching rule names in `flags`."""
    trips_with_metrics = with_straight_miles(with_seconds(routed))
    flags = concat_ws(
        ",",
        *(
            expr(f"if({condition}, '{name}', NULL)")
            for name, condition in IMPLAUSIBILITY_RULES.items()
        ),
    )
    flagged = trips_with_metrics.filter(
        " OR ".join(f"({condition})" for condition in IMPLAUSIBILITY_RULES.values())
    )
    return flagged.select(
        *TRIP_BASE_COLUMNS,
        "trip_distance",
        "seconds",
        "straight_miles",
        flags.alias("flags"),
    )
