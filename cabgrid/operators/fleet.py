"""Cab and driver activity: overlapping trips, empty legs and shifts.

Trips can be heavily skewed towards one medallion or licence. These operators therefore bucket trips
into time blocks, pre-aggregate each block, and count pairs without materialising them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, when

from cabgrid.functions.numbers import all_finite
from cabgrid.functions.times import DAY, HOUR, SECOND, floor_to, from_micros, to_micros
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.routes import ROUTE_ID_COLUMNS, name_routes
from cabgrid.operators.running import with_running_aggregates, with_session_start
from cabgrid.sources.scratch import checkpoint

PERIOD = 30 * DAY
# Maximum number of trips per cab and period to sort together. This is about one every four minutes
# around the clock, so only a shared medallion or heavy duplication exceeds it.
PERIOD_RIDES = 10_000

_BLOCK_KEYS = ("medallion", "block_us", "salt")
_PARTITION_BY_BLOCK = f"PARTITION BY {', '.join(_BLOCK_KEYS)}"


def _repartition_by_block(rides: DataFrame) -> DataFrame:
    """Repartition trips by cab, `block_us` and `salt`, salting only hot keys.

    By default `block_us` is `period_us` and `salt` is null. A first pass finds the hot (cab, period)
    keys. For those, `block_us` is the pickup time and `salt` is the input partition id, so even
    duplicates of a single trip are spread across tasks.
    """
    period_keys = ["medallion", "period_us"]
    skew_flags = rides.groupBy(period_keys).agg(
        expr(f"count(*) > {PERIOD_RIDES} AS is_crowded")
    )
    hot_keys = broadcast_if_small(checkpoint(skew_flags.filter("is_crowded")))
    salted = rides.join(hot_keys, period_keys, "left").selectExpr(
        "* EXCEPT (period_us, is_crowded)",
        "if(is_crowded, pickup_us, period_us) AS block_us",
        "if(is_crowded, spark_partition_id(), NULL) AS salt",
    )
    return salted.repartition(*_BLOCK_KEYS)


def _collapse_isolated_trips(rides: DataFrame) -> DataFrame:
    """Keep one isolated trip per cab and period, and count the other isolated trips in `folded`.

    A trip is isolated if it lies within one period and overlaps no trip that starts or ends in it.
    Only trips spanning the whole period can overlap it, and those overlap every isolated trip in the
    period. Non-isolated trips are kept with `folded` = 0, and appear twice if they end in a later period.
    """
    start_period = floor_to("pickup_us", PERIOD)
    end_period = floor_to("dropoff_us", PERIOD)
    periods = when(start_period == end_period, array(start_period)).otherwise(
        array(start_period, end_period)
    )
    window_spec = f"{_PARTITION_BY_BLOCK} ORDER BY pickup_us"
    windowed = _repartition_by_block(
        rides.withColumn("period_us", explode(periods))
    ).selectExpr(
        "*",
        f"max(dropoff_us) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_us",
        f"lead(pickup_us) OVER ({window_spec}) AS next_us",
    )
    no_overlap = expr(
        "coalesce(free_us <= pickup_us, true) AND coalesce(dropoff_us <= next_us, true)"
    )
    flagged = windowed.withColumn(
        "is_lone", isnull("salt") & (start_period == end_period) & no_overlap
    ).selectExpr(
        "*",
        f"count_if(is_lone) OVER ({_PARTITION_BY_BLOCK}) AS lone_rides",
        f"min(if(is_lone, pickup_us, NULL)) OVER ({_PARTITION_BY_BLOCK}) AS first_lone_us",
    )
    return flagged.filter("NOT is_lone OR pickup_us = first_lone_us").selectExpr(
        *rides.columns, "if(is_lone, lone_rides - 1, 0) AS folded"
    )


def cab_overlaps(trips: DataFrame) -> DataFrame:
    """Return the cabs that have overlapping trips, with overlap counts and peak concurrency.

    Uses a sweep line over pickup and dropoff events. A trip overlaps every trip in progress when it
    starts. It has no overlaps if it is the only active trip when it ends and its cab had no other
    events since its pickup. Most trips are isolated and enter the sweep only as a count.
    """
    intervals = (
        trips.filter("medallion IS NOT NULL AND pickup_datetime < dropoff_datetime")
        .select(
            "medallion", to_micros("pickup_datetime"), to_micros("dropoff_datetime")
        )
        .toDF("medallion", "pickup_us", "dropoff_us")
        .transform(_collapse_isolated_trips)
        .distinct()
    )
    events = (
        intervals.selectExpr(
            "medallion",
            "pickup_us",
            "folded",
            "explode(array(pickup_us, dropoff_us)) AS at_us",
        )
        .groupBy("medallion", "at_us")
        .agg(
            expr("count_if(at_us = pickup_us) AS starts"),
            expr("count_if(at_us > pickup_us) AS ends"),
            expr("min(pickup_us) AS began_us"),
            expr("sum(if(at_us = pickup_us, folded, 0)) AS folded"),
        )
    )
    running_aggs = {
        "under_way": ("sum", "starts - ends"),
        "previous_us": ("max", "at_us"),
    }
    sweep = with_running_aggregates(
        events, ["medallion"], "at_us", HOUR, running_aggs, inclusive=False
    ).selectExpr(
        "medallion",
        "starts",
        "folded",
        "coalesce(under_way, 0) - ends AS continuing",
        "under_way = 1 AND previous_us = began_us AS ends_alone",
    )
    cab_stats = sweep.groupBy("medallion").agg(
        expr("sum(starts + folded) AS trips"),
        expr(
            "sum(starts + if(continuing > 0, folded, 0)) - count_if(ends_alone) AS overlapping_trips"
        ),
        expr(
            "sum((starts + folded) * continuing + starts * (starts - 1) div 2) AS overlapping_pairs"
        ),
        expr("max(continuing + starts) AS max_at_once"),
    )
    return cab_stats.filter("overlapping_pairs > 0")


def empty_legs(routed: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Count empty legs, from a cab's dropoff to its next pickup, per pair of cells.

    Most legs fall within one time block. Only the first and last trips of each block are needed to
    find legs that cross block boundaries. Trips with the same pickup time have no legs between them,
    so it is safe for salting to split them across partitions.
    """
    trips = (
        routed.filter("medallion IS NOT NULL AND pickup_datetime < dropoff_datetime")
        .select("medallion", "pickup_us", "dropoff_us", *ROUTE_ID_COLUMNS)
        .withColumn("period_us", floor_to("pickup_us", PERIOD))
        .transform(_repartition_by_block)
        .transform(name_routes)
    )
    sort_keys = "pickup_us, dropoff_us, start_cell, end_cell"
    window_spec = f"({_PARTITION_BY_BLOCK} ORDER BY {sort_keys})"
    within_block_legs = trips.selectExpr(
        f"lag(end_cell) OVER {window_spec} AS from_cell",
        "start_cell AS to_cell",
        f"(pickup_us - lag(dropoff_us) OVER {window_spec}) / {SECOND} AS gap",
    )
    blocks = trips.groupBy("medallion", "block_us").agg(
        expr(f"min(struct({sort_keys})) AS first_ride"),
        expr(f"max(struct({sort_keys})) AS last_ride"),
    )
    running_aggs = {"previous": ("max", "last_ride")}
    with_previous = with_running_aggregates(
        blocks, ["medallion"], "block_us", HOUR, running_aggs, inclusive=False
    )
    cross_block_legs = with_previous.selectExpr(
        "previous.end_cell AS from_cell",
        "first_ride.start_cell AS to_cell",
        f"(first_ride.pickup_us - previous.dropoff_us) / {SECOND} AS gap",
    )
    legs = within_block_legs.unionByName(cross_block_legs)
    return (
        legs.filter(f"gap BETWEEN 0 AND {max_gap_seconds}")
        .groupBy("from_cell", "to_cell")
        .agg(expr("count(*) AS legs"), expr("avg(gap) AS mean_gap_seconds"))
    )


def working_shifts(
    routed: DataFrame, break_hours: int = 2, longest_trip_hours: int = 3
) -> DataFrame:
    """Sessionise each licence's trips into shifts, splitting on gaps longer than `break_hours`.

    Trips that start in the same `break_hours`-wide time bucket always belong to the same shift, so
    the buckets are sessionised first and then joined to the totals per bucket and cab.
    """
    session_gap_us = break_hours * HOUR
    trips = routed.filter(
        f"hack_license IS NOT NULL AND dropoff_us - pickup_us BETWEEN 1 AND {longest_trip_hours * HOUR}"
    ).withColumn("slot_us", floor_to("pickup_us", session_gap_us))
    bucket_keys = ["hack_license", "slot_us"]
    buckets = trips.groupBy(*bucket_keys).agg(
        expr("min(pickup_us) AS first_us"), expr("max(dropoff_us) AS last_us")
    )
    totals = trips.groupBy(*bucket_keys, "medallion").agg(
        expr("count(*) AS trips"),
        F.sum(when(all_finite("total_amount"), col("total_amount")).otherwise(0)).alias(
            "revenue"
        ),
    )
    shifts = (
        totals.join(
            with_session_start(
                buckets, ["hack_license"], "first_us", "last_us", session_gap_us
            ),
            bucket_keys,
        )
        .groupBy("hack_license", "session_start")
        .agg(
            from_micros("session_start").alias("shift_start"),
            from_micros("max(last_us)").alias("shift_end"),
            expr("sum(trips) AS trips"),
            expr("count(DISTINCT medallion) AS cabs"),
            expr("sum(revenue) AS revenue"),
        )
    )
    return shifts.drop("session_start")
