"""Sliding-window aggregations: final rankings of on-time trips, and counts that accept late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.functions.times import DAY
from cabgrid.operators.lateness import is_on_time
from cabgrid.operators.routes import (
    ROUTE_ID_COLUMNS,
    count_routes,
    rank_routes,
    routed_trips,
)
from cabgrid.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    count_window_routes,
    with_window_bounds,
)
from cabgrid.sources.versioned import VersionedTable
from cabgrid.streaming.sinks import (
    TableUpdate,
    KeyedTotals,
    StreamTarget,
    merge_stream_into,
)

# Spark's watermark starts at the Unix epoch and silently drops earlier events. Shifting event times
# forward by 2,000 years keeps them all after the epoch.
_WATERMARK_HEADROOM = 730_485 * DAY

_WINDOW_FIELDS = {
    "window_date": "date",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
}
_ROUTE_COUNT_FIELDS = {"start_cell": "string", "end_cell": "string", "trips": "bigint"}


def _open_rankings_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        {**_WINDOW_FIELDS, "route_rank": "int", **_ROUTE_COUNT_FIELDS},
        "window_date",
    )


def _open_counts_table(spark: SparkSession, path: str) -> KeyedTotals:
    table = VersionedTable(
        spark, path, {**_WINDOW_FIELDS, **_ROUTE_COUNT_FIELDS}, "window_date"
    )
    return KeyedTotals(table, {"trips": "sum"})


def _with_window_date(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "date(window_start) AS window_date")


def publish_window_rankings(
    feed: DataFrame,
    target: StreamTarget,
    grid: Grid = DEFAULT_GRID,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    wait_minutes: int = 5,
    limit: int = 10,
) -> StreamingQuery:
    """Append each window's top routes once, when the watermark (latest dropoff - `wait_minutes`) reaches its end.

    Only messages received within `wait_minutes` after their dropoff are counted, which prevents clock
    skew from closing windows early. If messages arrive in `received_at` order, none falls behind
    the watermark, so the result is independent of micro-batch boundaries.
    """
    offset_us = _WATERMARK_HEADROOM // windows.slide * windows.slide
    window_col = window(
        "event_time", f"{windows.minutes} minutes", f"{windows.every_minutes} minutes"
    )
    windowed_df = (
        routed_trips(feed.filter(is_on_time(wait_minutes)), grid)
        .withColumn("event_time", expr(f"timestamp_micros(dropoff_us + {offset_us})"))
        .withWatermark("event_time", f"{wait_minutes} minutes")
        .withColumn("span", window_col)
        .filter(
            f"pickup_us + {offset_us} BETWEEN unix_micros(span.start) AND unix_micros(span.end) - 1"
        )
    )

    def rank_batch(closed_windows: DataFrame) -> DataFrame:
        counts = closed_windows.withColumn(
            "window_us", unix_micros("span.start") - offset_us
        ).drop("span")
        return _with_window_date(
            with_window_bounds(rank_routes(counts, limit, per=["window_us"]), windows)
        )

    def append(table: VersionedTable, rankings: DataFrame) -> TableUpdate:
        return TableUpdate(rankings, replaces=[])

    counts = count_routes(windowed_df, per=["span"])
    return merge_stream_into(
        counts,
        _open_rankings_table(feed.sparkSession, target.output),
        target,
        rank_batch,
        append,
    )


def read_window_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Read the rankings written by `publish_window_rankings`."""
    return _open_rankings_table(spark, path).read().drop("window_date")


def keep_window_counts(
    feed: DataFrame,
    target: StreamTarget,
    grid: Grid = DEFAULT_GRID,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Maintain trip counts per window and route, including arbitrarily late trips.

    Windows never close, so the table serves as the state and each batch's counts are added to it.
    """

    def count_trips(batch: DataFrame) -> DataFrame:
        return _with_window_date(count_window_routes(batch, windows))

    routed_df = routed_trips(feed, grid).select(
        *ROUTE_ID_COLUMNS, "pickup_us", "dropoff_us", "dropoff_datetime"
    )
    return _open_counts_table(feed.sparkSession, target.output).keep_current(
        routed_df, target, count_trips
    )


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts maintained by `keep_window_counts`."""
    return _open_counts_table(spark, path).read().drop("window_date")
