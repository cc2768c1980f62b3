"""Count trips that could have shared a cab, without materialising the trip pairs.

A route's matching pairs are all pairs within the wait time minus the same-cab pairs. Both are counted on
rows aggregated by pickup time and partitioned into time blocks, so a hot route is spread across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, when, zeroifnull

from cabgrid.functions.times import HOUR, SECOND, floor_sql, floor_to
from cabgrid.operators.routes import ROUTE_ID_COLUMNS, name_routes

BLOCK_LENGTH = 6 * HOUR


def sharing_potential(routed: DataFrame, wait_seconds: int = 300) -> DataFrame:
    """Count, per route, the trips and trip pairs picked up by different cabs within `wait_seconds` of each other."""
    wait_us = wait_seconds * SECOND
    blocks, block_window = _assign_padded_blocks(
        _aggregate_departures(routed, wait_us), [*ROUTE_ID_COLUMNS, "has_cab"], wait_us
    )

    # A trip has a match if the cab changes within its wait time, at one timestamp or between consecutive ones.
    cab = col("only_cab")
    pickup = col("pickup_us")
    cab_changed = ~cab.eqNullSafe(lag(cab).over(block_window))
    change_start = when(cab.isNull(), pickup).when(
        cab_changed, lag(pickup).over(block_window)
    )
    latest_change = F.max("changed_us").over(
        block_window.rangeBetween(Window.unboundedPreceding, wait_us)
    )
    route_counts = (
        blocks.withColumns(
            {
                "close_pairs": _count_nearby_pairs(block_window, wait_us),
                "changed_us": change_start,
            }
        )
        .withColumn("is_matched", latest_change >= pickup - wait_us)
        .filter("NOT is_padding")
        .groupBy(*ROUTE_ID_COLUMNS)
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(if(has_cab AND is_matched, trips, 0)) AS shareable"),
            expr("sum(if(has_cab, close_pairs - own_pairs, 0)) AS pairs"),
        )
    )
    return name_routes(route_counts.filter("pairs > 0"))


def _aggregate_departures(routed: DataFrame, wait_us: int) -> DataFrame:
    """Aggregate `trips`, same-cab pairs (`own_pairs`) and the cab if unique (`only_cab`) per route and pickup time."""
    route_cab_keys = [*ROUTE_ID_COLUMNS, "medallion"]
    departures = routed.groupBy(*route_cab_keys, "pickup_us").agg(
        expr("count(*) AS trips")
    )
    blocks, block_window = _assign_padded_blocks(departures, route_cab_keys, wait_us)
    return (
        blocks.withColumn("own_pairs", _count_nearby_pairs(block_window, wait_us))
        .filter("NOT is_padding")
        .groupBy(
            *ROUTE_ID_COLUMNS, "pickup_us", expr("medallion IS NOT NULL AS has_cab")
        )
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(own_pairs) AS own_pairs"),
            expr("if(count(*) = 1, max(medallion), NULL) AS only_cab"),
        )
    )


def _assign_padded_blocks(
    df: DataFrame, keys: Sequence[str], padding_us: int
) -> tuple[DataFrame, WindowSpec]:
    """Assign rows to time blocks and return them with a window spec partitioned by key and block.

    Rows within `padding_us` of a boundary are duplicated into the adjacent block and flagged `is_padding`.
    """
    block_size = max(BLOCK_LENGTH, padding_us)
    block_starts = expr(
        f"sequence({floor_sql(f'pickup_us - {padding_us}', block_size)}, pickup_us + {padding_us}, {block_size}L)"
    )
    is_padding = col("block_us") != floor_to("pickup_us", block_size)
    padded = df.withColumn("block_us", explode(block_starts)).withColumn(
        "is_padding", is_padding
    )
    return padded, Window.partitionBy(*keys, "block_us").orderBy("pickup_us")


def _count_nearby_pairs(block_window: WindowSpec, wait_us: int) -> Column:
    """Count the pairs that a row's `trips` form with each other and with trips up to `wait_us` earlier.

    Subtracting two cumulative sums costs O(1) per row, whereas a sliding frame is recomputed for every row.
    """
    trips = col("trips")
    preceding_trips, expired_trips = (
        zeroifnull(
            F.sum(trips).over(
                block_window.rangeBetween(Window.unboundedPreceding, -offset_us)
            )
        )
        for offset_us in (1, wait_us + 1)
    )
    return trips * (preceding_trips - expired_trips) + expr("trips * (trips - 1) div 2")
