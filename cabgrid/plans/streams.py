"""Plans that run each streaming job over a stored table until all input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabgrid.plans.inputs import load_feed
from cabgrid.schema import REQUIRED_COLUMNS
from cabgrid.sources.scratch import new_scratch_path
from cabgrid.sources.tables import stream_table
from cabgrid.streaming import positions, report, routes, trips, windows
from cabgrid.streaming.replay import replay_feed
from cabgrid.streaming.sinks import StreamTarget


def _run_to_completion(
    job: Callable[[DataFrame, StreamTarget], StreamingQuery], stream: DataFrame
) -> str:
    """Run a streaming job on all available input and return its output path."""
    target = StreamTarget.under(new_scratch_path(stream.sparkSession, "stream"))
    job(stream, target).awaitTermination()
    return target.output


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trip_feed")


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw CSV lines and label each trip with its grid cells."""
    lines_df = stream_table(spark, data_dir, "trip_lines")
    return trips.read_clean_trips(
        spark, _run_to_completion(trips.store_clean_trips, lines_df)
    )


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent trip records in the feed."""
    return trips.read_distinct_trips(
        spark,
        _run_to_completion(trips.store_distinct_trips, _stream_feed(spark, data_dir)),
    )


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and publish each sliding window's ten most frequent routes when it closes."""
    target = StreamTarget.under(new_scratch_path(spark, "stream"))
    feed_df = load_feed(spark, data_dir).select(
        "message_id", "received_at", *REQUIRED_COLUMNS
    )
    replay_feed(
        feed_df,
        lambda messages_df: windows.publish_window_rankings(messages_df, target),
    )
    return windows.read_window_rankings(spark, target.output)


def stream_window_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed trips per sliding window and route, updating the counts as late trips arrive."""
    return windows.read_window_counts(
        spark,
        _run_to_completion(windows.keep_window_counts, _stream_feed(spark, data_dir)),
    )


def stream_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report for the feed's last 30 minutes as messages arrive."""
    return report.read_latest_report(
        spark,
        _run_to_completion(report.keep_latest_report, _stream_feed(spark, data_dir)),
    )


def stream_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative trip and cab counts per route from the feed."""
    return routes.read_route_totals(
        spark,
        _run_to_completion(routes.keep_route_totals, _stream_feed(spark, data_dir)),
    )


def stream_cab_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cab's last known cell after applying the feed's late, corrected and voided trips."""
    output_path = _run_to_completion(
        positions.keep_cab_positions, _stream_feed(spark, data_dir)
    )
    return positions.read_cab_positions(spark, output_path)


def stream_route_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained activity per route in the feed."""
    return routes.read_route_bursts(
        spark,
        _run_to_completion(routes.keep_route_bursts, _stream_feed(spark, data_dir)),
    )
