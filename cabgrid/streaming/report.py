"""Maintain the single-row report from a stream of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from cabgrid.functions.times import get_session_time, timestamp_ntz_literal
from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.report import (
    DEFAULT_SPEC,
    ReportSpec,
    latest_window,
    build_wide_report,
    with_delay,
)
from cabgrid.schema import COORDINATE_COLUMNS, TIME_COLUMNS, TRIP_FIELDS, report_fields
from cabgrid.sources.reports import read_report, write_report
from cabgrid.sources.scratch import checkpoint
from cabgrid.sources.versioned import VersionedTable
from cabgrid.streaming.sinks import TableUpdate, StreamTarget, merge_batch, start

_RECENT_FIELDS = {
    **{name: TRIP_FIELDS[name] for name in (*TIME_COLUMNS, *COORDINATE_COLUMNS)},
    "dropoff_date": "date",
}


def keep_latest_report(
    feed: DataFrame, target: StreamTarget, spec: ReportSpec = DEFAULT_SPEC
) -> StreamingQuery:
    """Overwrite the report CSV after each micro-batch, recording the refresh duration as its delay.

    The window ends at the latest dropoff, so it only moves forward. Expired trips can never re-enter
    it, so only unexpired trips are persisted between batches.
    """
    spark = feed.sparkSession
    state_table = VersionedTable(
        spark, f"{target.output}/recent_trips", _RECENT_FIELDS, "dropoff_date"
    )

    def drop_expired(df: DataFrame) -> DataFrame:
        return df.filter(
            col("dropoff_datetime")
            >= timestamp_ntz_literal(latest_window(df, spec.minutes).start)
        )

    def merge_trips(table: VersionedTable, new_trips: DataFrame) -> TableUpdate:
        return TableUpdate(
            drop_expired(table.read().unionByName(new_trips)), replaces=None
        )

    def refresh_report(batch: DataFrame, batch_id: int) -> None:
        started_at = get_session_time(spark)
        merge_batch(state_table, batch_id, drop_expired(batch), merge_trips)
        trips = state_table.read()
        report = checkpoint(
            build_wide_report(trips, latest_window(trips, spec.minutes), spec)
        )
        write_report(
            with_delay(report, started_at, get_session_time(spark)),
            f"{target.output}/report",
        )

    valid_trips = kept_trips(feed, spec.grid).withColumn(
        "dropoff_date", expr("date(dropoff_datetime)")
    )
    return start(
        spark,
        valid_trips.select(*_RECENT_FIELDS).writeStream.foreachBatch(refresh_report),
        target,
    )


def read_latest_report(spark: SparkSession, path: str, routes: int = 10) -> DataFrame:
    """Read the most recent report written by `keep_latest_report`."""
    return read_report(spark, f"{path}/report", report_fields(routes))
