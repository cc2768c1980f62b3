"""Time-windowed route analysis: sliding windows, top-N streaks, peaks and trends."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, zeroifnull

from cabgrid.functions.times import HOUR, MINUTE, floor_sql, floor_to, from_micros
from cabgrid.operators.ranking import get_top_n
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    count_routes,
    name_routes,
    rank_routes,
)
from cabgrid.operators.running import with_session_start


@dataclass(frozen=True)
class SlidingWindows:
    """Clock-aligned, end-exclusive windows that last `minutes` and slide by `every_minutes`."""

    minutes: int = 30
    every_minutes: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.every_minutes <= self.minutes:
            raise ValueError(
                "windows must start at intervals above zero and at most their length"
            )

    @property
    def length(self) -> int:
        return self.minutes * MINUTE

    @property
    def slide(self) -> int:
        return self.every_minutes * MINUTE


DEFAULT_WINDOWS = SlidingWindows()


def assign_sliding_windows(
    routed: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Explode each trip into one row per window containing its pickup and dropoff; `window_us` is the window start."""
    first_start = floor_sql(
        f"greatest(pickup_us, dropoff_us) - {windows.length - windows.slide}",
        windows.slide,
    )
    last_start = floor_sql("least(pickup_us, dropoff_us)", windows.slide)
    window_starts = f"if({first_start} <= {last_start}, sequence({first_start}, {last_start}, {windows.slide}L), NULL)"
    return routed.selectExpr("*", f"explode({window_starts}) AS window_us")


def with_window_bounds(
    df: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Replace `window_us` with the leading timestamp columns `window_start` and `window_end`."""
    start = from_micros("window_us")
    end = from_micros(f"window_us + {windows.length}")
    return df.select(start.alias("window_start"), end.alias("window_end"), "*").drop(
        "window_us"
    )


def _count_routes_by_window_start(
    routed: DataFrame, windows: SlidingWindows
) -> DataFrame:
    return count_routes(assign_sliding_windows(routed, windows), per=["window_us"])


def _rank_window_routes(
    routed: DataFrame, windows: SlidingWindows, limit: int
) -> DataFrame:
    ranked = rank_routes(
        _count_routes_by_window_start(routed, windows), limit, per=["window_us"]
    )
    return ranked.select("window_us", "route_rank", *ROUTE_COLUMNS, "trips")


def count_window_routes(
    routed: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count trips per route and window."""
    return with_window_bounds(
        _count_routes_by_window_start(routed, windows).drop("last_dropoff"), windows
    )


def rank_window_routes(
    routed: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS, limit: int = 10
) -> DataFrame:
    """Return the most frequent routes in each window."""
    return with_window_bounds(_rank_window_routes(routed, windows, limit), windows)


def find_top_route_streaks(
    routed: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS, limit: int = 10
) -> DataFrame:
    """Find each streak of consecutive windows in which a route ranks in the top `limit`."""
    ranked = _rank_window_routes(routed, windows, limit)
    sessions = with_session_start(
        ranked, ROUTE_COLUMNS, "window_us", "window_us", gap=windows.slide
    )
    streaks = sessions.groupBy(*ROUTE_COLUMNS, "session_start").agg(
        from_micros("min(window_us)").alias("first_window_start"),
        from_micros("max(window_us)").alias("last_window_start"),
        expr("count(*) AS windows"),
        expr("min(route_rank) AS best_rank"),
    )
    return streaks.drop("session_start")


def with_active_interval(routed: DataFrame, window_length_us: int) -> DataFrame:
    """Add `since_us` and `until_us`, the earliest and latest end times of a closed window containing the trip.

    If the trip is longer than the window, `since_us` is greater than `until_us`.
    """
    return routed.selectExpr(
        "*",
        "greatest(pickup_us, dropoff_us) AS since_us",
        f"least(pickup_us, dropoff_us) + {window_length_us} AS until_us",
    )


def peak_windows(routed: DataFrame, minutes: int = 30) -> DataFrame:
    """Find each route's busiest window among those ending at one of its dropoffs. Ties go to the earliest.

    Uses a sweep line: a trip increments its route's count on entering the window and decrements it
    on leaving. Events are partitioned into time blocks, and a trip still active at a block boundary
    re-enters in the new block, so each block's running sum is computed independently.
    """
    window_length_us = minutes * MINUTE
    block_size = max(window_length_us, 6 * HOUR)
    last_block_start = floor_sql("until_us", block_size)
    # Emit four events per trip: dropoff, window entry, re-entry at a block boundary, and window exit.
    events = with_active_interval(routed, window_length_us).selectExpr(
        *ROUTE_ID_COLUMNS,
        f"""stack(4,
              dropoff_us, 0, 1,
              since_us, if(since_us <= until_us, 1, 0), 0,
              {last_block_start}, if(since_us < {last_block_start}, 1, 0), 0,
              until_us + 1, if(since_us <= until_us AND pmod(until_us + 1, {block_size}) > 0, -1, 0), 0
            ) AS (at_us, change, dropoffs)""",
    )
    deltas = (
        events.filter("change != 0 OR dropoffs > 0")
        .groupBy(*ROUTE_ID_COLUMNS, "at_us")
        .agg(expr("sum(change) AS change"), expr("sum(dropoffs) AS dropoffs"))
    )
    block_window = Window.partitionBy(
        *ROUTE_ID_COLUMNS, floor_to("at_us", block_size)
    ).orderBy("at_us")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = deltas.withColumn(
        "counted", F.sum("change").over(running_window)
    ).filter("dropoffs > 0")
    peaks = running_counts.groupBy(*ROUTE_ID_COLUMNS).agg(
        expr("max(counted) AS peak_trips"),
        from_micros("min_by(at_us, struct(-counted, at_us))").alias("peak_end"),
        expr("sum(dropoffs) AS trips"),
    )
    return name_routes(peaks)


def gaining_routes(routed: DataFrame, limit: int = 10) -> DataFrame:
    """Return, per clock-aligned half hour, the routes with the largest increase in dropoffs over the previous one."""
    period = 30 * MINUTE
    counts = routed.groupBy(
        floor_to("dropoff_us", period).alias("period_us"), *ROUTE_ID_COLUMNS
    ).agg(expr("count(*) AS trips"))
    previous_period = (
        Window.partitionBy(*ROUTE_ID_COLUMNS)
        .orderBy("period_us")
        .rangeBetween(-period, -period)
    )
    gains = (
        counts.withColumn(
            "previous_trips", zeroifnull(F.sum("trips").over(previous_period))
        )
        .selectExpr("*", "trips - previous_trips AS gain")
        .filter("gain > 0")
    )
    ranked = get_top_n(
        name_routes(gains),
        [desc("gain"), *ROUTE_COLUMNS],
        limit,
        ["period_us"],
        "gain_rank",
    )
    period_start = from_micros("period_us").alias("half_hour_start")
    return ranked.select(
        period_start, "gain_rank", *ROUTE_COLUMNS, "trips", "previous_trips", "gain"
    )
