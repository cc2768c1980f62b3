"""Streaming per-route aggregates: all-time totals and bursts (gap-based sessions of dropoffs)."""

from bisect import bisect_left, bisect_right
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, pmod
from pyspark.sql.streaming import StreamingQuery

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.functions.times import HOUR, MINUTE, floor_to, to_micros
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    name_routes,
    routed_trips,
)
from cabgrid.operators.running import with_session_start
from cabgrid.sources.scratch import checkpoint
from cabgrid.sources.versioned import VersionedTable
from cabgrid.streaming.distinct import deduplicate_stream
from cabgrid.streaming.sinks import (
    TableUpdate,
    KeyedTotals,
    StreamTarget,
    merge_stream_into,
    get_last_commit_metadata,
)

ROUTE_BUCKETS = 8

_ROUTE_FIELDS = dict.fromkeys(ROUTE_COLUMNS, "string")
_DROPOFF_FIELDS = {"first_dropoff": "timestamp_ntz", "last_dropoff": "timestamp_ntz"}


def _open_totals_table(spark: SparkSession, path: str) -> KeyedTotals:
    fields = {
        **_ROUTE_FIELDS,
        "trips": "bigint",
        "cabs": "bigint",
        **_DROPOFF_FIELDS,
        "bucket": "int",
    }
    aggregations = {
        "trips": "sum",
        "cabs": "sum",
        "first_dropoff": "min",
        "last_dropoff": "max",
    }
    return KeyedTotals(VersionedTable(spark, path, fields, "bucket"), aggregations)


def _open_bursts_table(spark: SparkSession, path: str) -> VersionedTable:
    fields = {
        **_ROUTE_FIELDS,
        **_DROPOFF_FIELDS,
        "trips": "bigint",
        "end_hour_us": "bigint",
    }
    return VersionedTable(spark, path, fields, "end_hour_us")


def _dropoff_range(
    start_col: str = "dropoff_datetime", end_col: str = "dropoff_datetime"
) -> list[Column]:
    return [
        F.min(start_col).alias("first_dropoff"),
        F.max(end_col).alias("last_dropoff"),
    ]


def keep_route_totals(
    feed: DataFrame, target: StreamTarget, grid: Grid = DEFAULT_GRID
) -> StreamingQuery:
    """Maintain the trip count, distinct cab count and first and last dropoff for each route.

    The state store holds one small entry per (route, cab) pair, which is emitted on first occurrence.
    This makes the distinct count additive and avoids collecting a route's cabs into one set.
    """
    routed_df = routed_trips(feed, grid)
    trips = routed_df.selectExpr(
        *ROUTE_ID_COLUMNS, "dropoff_datetime", "false AS is_new_cab"
    )
    new_cabs = deduplicate_stream(
        routed_df.filter("medallion IS NOT NULL").select(*ROUTE_ID_COLUMNS, "medallion")
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        deltas = batch.groupBy(*ROUTE_ID_COLUMNS).agg(
            expr("count_if(NOT is_new_cab) AS trips"),
            expr("count_if(is_new_cab) AS cabs"),
            *_dropoff_range(),
        )
        return name_routes(
            deltas.withColumn("bucket", pmod(F.hash(*ROUTE_ID_COLUMNS), ROUTE_BUCKETS))
        )

    events = trips.union(new_cabs.selectExpr(*ROUTE_ID_COLUMNS, "NULL", "true"))
    return _open_totals_table(feed.sparkSession, target.output).keep_current(
        events, target, aggregate_batch
    )


def read_route_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the route totals maintained by `keep_route_totals`."""
    return _open_totals_table(spark, path).read().drop("bucket")


def keep_route_bursts(
    feed: DataFrame,
    target: StreamTarget,
    grid: Grid = DEFAULT_GRID,
    gap_minutes: int = 10,
) -> StreamingQuery:
    """Maintain each route's bursts: sessions of consecutive dropoffs at most `gap_minutes` apart.

    The table serves as the state, so it includes single-trip bursts. Each batch is pre-aggregated to one
    interval per route and `gap_minutes` time bucket, then merged with neighboring stored bursts.
    """

    def aggregate_intervals(batch: DataFrame) -> DataFrame:
        time_bucket = floor_to("dropoff_us", gap_minutes * MINUTE).alias("slot_us")
        intervals = batch.groupBy(*ROUTE_ID_COLUMNS, time_bucket).agg(
            *_dropoff_range(), expr("count(*) AS trips")
        )
        return name_routes(intervals.drop("slot_us"))

    routed_df = routed_trips(feed, grid).select(
        *ROUTE_ID_COLUMNS, "dropoff_us", "dropoff_datetime"
    )
    merge_fn = partial(_merge_bursts, gap_minutes=gap_minutes)
    return merge_stream_into(
        routed_df,
        _open_bursts_table(feed.sparkSession, target.output),
        target,
        aggregate_intervals,
        merge_fn,
    )


def _merge_bursts(
    table: VersionedTable, stretches: DataFrame, gap_minutes: int
) -> TableUpdate:
    """Merge the new intervals in `stretches` with stored bursts within the session gap.

    Bursts are partitioned by end hour. The commit metadata stores the hour range each partition covers,
    padded by the gap, so only partitions that overlap the batch are read and rewritten.
    """
    partition_ranges = get_last_commit_metadata(table)
    gap_us = gap_minutes * MINUTE
    bounds_us = {
        "first_us": to_micros("first_dropoff"),
        "last_us": to_micros("last_dropoff"),
    }
    stretches = stretches.withColumns(bounds_us)
    hours_df = stretches.select(
        explode(array(*(floor_to(bound, HOUR) for bound in bounds_us)))
    ).distinct()
    batch_hours = (
        sorted(hour for (hour,) in hours_df.collect()) if partition_ranges else []
    )
    affected_partitions = [
        partition
        for partition, (min_hour, max_hour) in partition_ranges.items()
        if bisect_left(batch_hours, min_hour) < bisect_right(batch_hours, max_hour)
    ]
    intervals = (
        table.read(affected_partitions)
        .drop("end_hour_us")
        .withColumns(bounds_us)
        .unionByName(stretches)
    )
    bursts = checkpoint(
        with_session_start(intervals, ROUTE_COLUMNS, "first_us", "last_us", gap_us)
        .groupBy(*ROUTE_COLUMNS, "session_start")
        .agg(
            *_dropoff_range("first_dropoff", "last_dropoff"),
            expr("sum(trips) AS trips"),
        )
        .withColumns(bounds_us)
        .withColumn("end_hour_us", floor_to("last_us", HOUR))
    )
    unchanged_ranges = {
        name: partition_ranges[name]
        for name in partition_ranges.keys() - affected_partitions
    }
    return TableUpdate(
        bursts,
        affected_partitions,
        unchanged_ranges | _collect_partition_ranges(bursts, gap_us),
    )


def _collect_partition_ranges(
    bursts: DataFrame, gap_us: int
) -> dict[str, tuple[int, int]]:
    ranges_df = bursts.groupBy("end_hour_us").agg(
        F.min(floor_to(f"(first_us - {gap_us})", HOUR)),
        F.max(floor_to(f"(last_us + {gap_us})", HOUR)),
    )
    return {
        str(partition): (min_hour, max_hour)
        for partition, min_hour, max_hour in ranges_df.collect()
    }


def read_route_bursts(spark: SparkSession, path: str, min_trips: int = 2) -> DataFrame:
    """Read bursts with at least `min_trips` trips from the table maintained by `keep_route_bursts`."""
    return (
        _open_bursts_table(spark, path)
        .read()
        .filter(f"trips >= {min_trips}")
        .drop("end_hour_us")
    )
