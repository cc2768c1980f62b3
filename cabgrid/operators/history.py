"""Backfill reports from a run log and summarise stored reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.functions.parsing import MILLISECONDS, parse_timestamp
from cabgrid.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    delay_seconds,
    floor_sql,
    floor_to,
    from_micros,
    to_micros,
)
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.report import pivot_ranks
from cabgrid.operators.routes import count_routes, rank_routes
from cabgrid.operators.running import with_running_aggregates
from cabgrid.operators.windows import with_active_interval
from cabgrid.schema import report_fields
from cabgrid.sources.scratch import checkpoint

LIVE_FLAG = "Y"
BUCKETS_PER_WINDOW = 6


def build_run_reports(
    runs: DataFrame, routed: DataFrame, window_minutes: int = 30, top_n: int = 10
) -> DataFrame:
    """Build the cell report for each run in a log of `run_id`, `job_start_time`, `clock_time`, `live_flag`.

    The window ends at `clock_time` for live runs, and otherwise at the latest dropoff at or before
    `clock_time`. Trips are scanned twice, regardless of the number of runs.
    """
    duration_us = window_minutes * MINUTE
    window_end = f"if(live_flag = '{LIVE_FLAG}', clock_us, newest_us) AS end_us"
    run_windows = checkpoint(
        _with_run_timing(runs, routed).selectExpr("run_id", "delay_in_sec", window_end)
    )
    counts = count_routes(
        _range_join_windows(routed, run_windows.select("end_us"), duration_us),
        per=["end_us"],
    )
    ranks = pivot_ranks(
        rank_routes(counts, top_n, per=["end_us"]), top_n, per=["end_us"]
    )
    bounds = {
        "pickup_datetime": from_micros(f"end_us - {duration_us}"),
        "dropoff_datetime": from_micros("end_us"),
    }
    reports = run_windows.join(ranks, "end_us", "left").withColumns(bounds)
    return reports.selectExpr("run_id", *report_fields(top_n))


def compute_run_delays(runs: DataFrame, routed: DataFrame) -> DataFrame:
    """Compute each run's processing delay and the age of the latest dropoff as of its clock time.

    A high `delay_in_sec` indicates a slow job; a high `data_age_seconds` indicates stale upstream data.
    """
    return _with_run_timing(runs, routed).select(
        "run_id",
        "clock_time",
        "delay_in_sec",
        from_micros("newest_us").alias("newest_dropoff"),
        expr(f"(clock_us - newest_us) / {SECOND} AS data_age_seconds"),
    )


def _with_run_timing(runs: DataFrame, routed: DataFrame) -> DataFrame:
    """Add `delay_in_sec`, `clock_us` and `newest_us` (the latest dropoff at or before `clock_us`)."""
    timed_runs = runs.withColumn(
        "started", parse_timestamp("job_start_time", MILLISECONDS)
    ).withColumns(
        {
            "delay_in_sec": delay_seconds("started", "clock_time"),
            "clock_us": to_micros("clock_time"),
        }
    )
    return timed_runs.join(
        _asof_join_latest_dropoff(timed_runs.select("clock_us"), routed), "clock_us"
    )


def _asof_join_latest_dropoff(run_times: DataFrame, routed: DataFrame) -> DataFrame:
    """As-of join run times to dropoffs, computing `newest_us` as a running maximum over their union.

    To keep the timeline small, minutes that contain no run time are reduced to their last dropoff,
    the only one that can match.
    """
    run_minutes = run_times.select(
        floor_to("clock_us", MINUTE).alias("clock_minute")
    ).distinct()
    dropoffs = (
        routed.withColumn("minute", floor_to("dropoff_us", MINUTE))
        .join(broadcast_if_small(run_minutes), expr("minute = clock_minute"), "left")
        .groupBy("minute", expr("nvl2(clock_minute, dropoff_us, NULL)"))
        .agg(expr("max(dropoff_us) AS dropoff_us"))
    )
    timeline = (
        dropoffs.selectExpr("dropoff_us AS clock_us", "dropoff_us")
        .unionByName(run_times, allowMissingColumns=True)
        .groupBy("clock_us")
        .agg(expr("max(dropoff_us) AS dropoff_us"))
    )
    latest = with_running_aggregates(
        checkpoint(timeline), [], "clock_us", DAY, {"newest_us": ("max", "dropoff_us")}
    )
    return latest.select("clock_us", "newest_us")


def _range_join_windows(
    routed: DataFrame, window_ends: DataFrame, duration_us: int
) -> DataFrame:
    """Range join each trip to every window containing it, using time buckets to limit comparisons."""
    bucket_us = duration_us // BUCKETS_PER_WINDOW
    window_buckets = window_ends.distinct().selectExpr(
        "end_us",
        f"explode(sequence({floor_sql(f'end_us - {duration_us}', bucket_us)}, end_us, {bucket_us}L)) AS slot_us",
    )
    intervals = with_active_interval(routed, duration_us).withColumn(
        "slot_us", floor_to("since_us", bucket_us)
    )
    return intervals.join(broadcast_if_small(window_buckets), "slot_us").filter(
        "end_us BETWEEN since_us AND until_us"
    )


def summarise_route_appearances(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Summarise each route's appearance count, ranks, and first and last window in wide-format reports."""
    stack_args = ", ".join(
        f"{rank}, start_cell_id_{rank}, end_cell_id_{rank}"
        for rank in range(1, top_n + 1)
    )
    unpivot_sql = f"stack({top_n}, {stack_args}) AS (route_rank, startcell, endcell)"
    return (
        reports.selectExpr("dropoff_datetime", unpivot_sql)
        .dropna(subset=["startcell", "endcell"])
        .groupBy("startcell", "endcell")
        .agg(
            expr("count(*) AS appearances"),
            expr("min(route_rank) AS best_rank"),
            expr("avg(route_rank) AS mean_rank"),
            expr("min(dropoff_datetime) AS first_window_end"),
            expr("max(dropoff_datetime) AS last_window_end"),
        )
    )
