"""Feed latency metrics and the effect of late-arriving messages on route rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from cabgrid.functions.times import HOUR, SECOND, floor_to, from_micros, to_micros
from cabgrid.operators.quantiles import compute_order_statistics
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    name_routes,
    rank_routes,
)
from cabgrid.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    assign_sliding_windows,
    with_window_bounds,
)


def is_on_time(wait_minutes: int) -> Column:
    """Return a predicate for messages received 0 to `wait_minutes` minutes after dropoff, inclusive."""
    deadline = f"dropoff_datetime + INTERVAL {wait_minutes} MINUTES"
    return expr(f"received_at BETWEEN dropoff_datetime AND {deadline}")


def compute_hourly_lateness(
    feed: DataFrame, late_after_seconds: int = 300
) -> DataFrame:
    """Compute message counts and exact percentiles of dropoff-to-arrival lag per arrival hour."""
    lags = feed.withColumn("received_us", to_micros("received_at")).select(
        floor_to("received_us", HOUR).alias("hour_us"),
        ((col("received_us") - to_micros("dropoff_datetime")) / SECOND).alias("lag"),
    )
    count_exprs = {
        "messages": "1",
        "untimed": "if(lag IS NULL, 1, 0)",
        "early": "if(lag < 0, 1, 0)",
        "late": f"if(lag > {late_after_seconds}, 1, 0)",
    }
    positions = {
        "median_lag": "(n - 1) div 2",
        "p99_lag": "(n * 99 - 1) div 100",
        "max_lag": "n - 1",
    }
    hourly_stats = compute_order_statistics(
        lags, ["hour_us"], "lag", positions, count_exprs
    )
    return hourly_stats.select(
        from_micros("hour_us").alias("hour_start"), *count_exprs, *positions
    )


def compute_ranking_errors_by_wait(
    routed: DataFrame,
    wait_minutes: Sequence[int] = (1, 5, 15, 60),
    windows: SlidingWindows = DEFAULT_WINDOWS,
    limit: int = 10,
) -> DataFrame:
    """Compare the top routes from on-time messages with those from all messages, per window and wait time.

    Of the `routes` in the full ranking, `missed_routes` are absent from the on-time ranking and
    `misplaced_routes` have a different rank. Messages are scanned and aggregated once for all wait times.
    """
    conditions = {
        "all": lit(True),
        **{str(wait): is_on_time(wait) for wait in wait_minutes},
    }

    def aggregate_for_wait(wait: str) -> Column:
        dropoff = when(conditions[wait], col("dropoff_datetime"))
        return struct(
            count(dropoff).alias("trips"), F.max(dropoff).alias("last_dropoff")
        ).alias(wait)

    windowed = assign_sliding_windows(routed, windows)
    counts = windowed.groupBy("window_us", *ROUTE_ID_COLUMNS).agg(
        *map(aggregate_for_wait, conditions)
    )
    counts_by_wait = name_routes(counts).unpivot(
        ["window_us", *ROUTE_COLUMNS], list(conditions), "wait", "totals"
    )
    ranked = rank_routes(
        counts_by_wait.select("*", "totals.*").filter("trips > 0"),
        limit,
        ["window_us", "wait"],
    )
    pivoted_ranks = (
        ranked.groupBy("window_us", *ROUTE_COLUMNS)
        .pivot("wait", list(conditions))
        .max("route_rank")
    )
    errors = (
        pivoted_ranks.withColumnRenamed("all", "full_rank")
        .filter("full_rank IS NOT NULL")
        .unpivot(
            ["window_us", "full_rank"],
            list(map(str, wait_minutes)),
            "wait",
            "punctual_rank",
        )
        .groupBy("window_us", expr("int(wait) AS wait_minutes"))
        .agg(
            expr("count(*) AS routes"),
            expr("count_if(punctual_rank IS NULL) AS missed_routes"),
            expr("count_if(punctual_rank != full_rank) AS misplaced_routes"),
        )
    )
    return with_window_bounds(errors, windows)
