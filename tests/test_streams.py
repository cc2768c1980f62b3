"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import math
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabgrid.functions.times import datetime_to_micros
from cabgrid.plans import streams
from cabgrid.plans.catalog import load_sql
from cabgrid.plans.inputs import load_feed
from cabgrid.schema import FEED_SCHEMA, LINE_SCHEMA
from cabgrid.sources.files import Folder
from cabgrid.sources.tables import stream_parquet
from cabgrid.streaming import positions, report, routes, trips, windows
from cabgrid.streaming.replay import replay_feed
from cabgrid.streaming.sinks import STATE_STORE_SETTING, StreamTarget
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_arrow_table, at, make_message, make_trip

JOBS = {
    "stream_clean_trips": (trips.store_clean_trips, trips.read_clean_trips),
    "stream_distinct_trips": (trips.store_distinct_trips, trips.read_distinct_trips),
    "stream_top_routes": (
        windows.publish_window_rankings,
        windows.read_window_rankings,
    ),
    "stream_window_route_counts": (
        windows.keep_window_counts,
        windows.read_window_counts,
    ),
    "stream_route_totals": (routes.keep_route_totals, routes.read_route_totals),
    "stream_route_bursts": (routes.keep_route_bursts, routes.read_route_bursts),
    "stream_cab_positions": (
        positions.keep_cab_positions,
        positions.read_cab_positions,
    ),
    "stream_latest_report": (report.keep_latest_report, report.read_latest_report),
}
LATEST_FEED_REPORT_SQL = f"WITH trips AS (SELECT * FROM trip_feed) SELECT * FROM ({load_sql('wide_report_cell')})"


class StreamingJobHarness:
    """Run a streaming job against Parquet files written to its input directory."""

    def __init__(self, spark, base_dir: Path, name: str) -> None:
        self.spark = spark
        self.job, self.reader = JOBS[name]
        self.schema = LINE_SCHEMA if name == "stream_clean_trips" else FEED_SCHEMA
        self.target = StreamTarget.under(str(base_dir))
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        table = make_arrow_table(rows, "trip_feed") if isinstance(rows, list) else rows
        pq.write_table(table, self.inbox / ".draft")
        (self.inbox / ".draft").rename(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        )

    def start(self):
        return self.job(
            stream_parquet(self.spark, str(self.inbox), self.schema), self.target
        )

    def run(self, rows: pa.Table | list[dict] | None = None) -> None:
        if rows is not None:
            self.deliver(rows)
        self.start().awaitTermination()

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
        commits_dir = Path(self.target.checkpoint) / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def result(self):
        return self.reader(self.spark, self.target.output).drop("delay_in_sec")


def make_on_time_message(
    message_id: int, pickup: float, dropoff: float, start_cell: str = "1.1"
) -> dict:
    return make_message(
        message_id, dropoff, make_trip(start_cell, "2.2", pickup, dropoff)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_latest_report_matches_sql_except_for_delay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = streams.stream_latest_report(spark, data_dir)
    assert report_df.first().delay_in_sec >= 0
    assert_same_rows(
        report_df.drop("delay_in_sec"), run_sql(data_dir, LATEST_FEED_REPORT_SQL)
    )


def test_batch_retried_after_failed_commit_is_counted_exactly_once(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args):
        raise InterruptedError

    stream = StreamingJobHarness(spark, tmp_path, "stream_route_totals")
    stream.run([make_on_time_message(1, 0, 5)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", fail_commit)
        stream.run(
            [
                make_on_time_message(2, 0, 6),
                {**make_on_time_message(3, 0, 7), "medallion": "other"},
            ]
        )
    assert stream.result().collect() == [("1.1", "2.2", 1, 1, at(5), at(5))]
    stream.run()
    assert stream.result().collect() == [("1.1", "2.2", 3, 2, at(5), at(7))]


@pytest.mark.parametrize("name", ["stream_route_totals", "stream_window_route_counts"])
def test_totals_are_correct_before_and_after_compaction(spark, tmp_path, name):
    stream = StreamingJobHarness(spark, tmp_path, name)
    stream.target = replace(stream.target, rewrite_every=2)
    snapshots = []
    for message_id in range(3):
        stream.run([make_on_time_message(message_id, 0, 25)])
        snapshots.append(
            (
                [row.trips for row in stream.result().collect()],
                len(stream.result().inputFiles()),
            )
        )
    assert snapshots == [([1], 1), ([2], 2), ([3], 1)]


@pytest.mark.parametrize(
    "name", ["stream_route_totals", "stream_window_route_counts", "stream_route_bursts"]
)
def test_single_message_batch_avoids_full_table_scan_and_rewrite(
    spark, tmp_path, record, name
):
    stream = StreamingJobHarness(spark, tmp_path, name)
    pickups = [1440 * day for day in range(20)]
    stream.run(
        [
            make_on_time_message(0, pickup, pickup + 25, f"{east}.1")
            for pickup in pickups
            for east in range(1, 61)
        ]
    )
    with record() as metrics:
        stream.run([make_on_time_message(1, 0, 26)])
    expected_scanned = 60 if name == "stream_route_bursts" else 0
    assert (metrics.rows_scanned("/output/"), metrics.rows_written()) == (
        expected_scanned,
        expected_scanned or 1,
    )


def test_replay_delivers_all_messages_in_bounded_batches(spark, tmp_path, awkward_dir):
    target = StreamTarget.under(str(tmp_path))
    feed_df = load_feed(spark, awkward_dir)
    queries = []

    def start_query(messages_df):
        queries.append(windows.publish_window_rankings(messages_df, target))
        return queries[-1]

    replay_feed(feed_df, start_query, messages=feed_df.count() // 3)
    batch_sizes = [
        progress.numInputRows for query in queries for progress in query.recentProgress
    ]
    assert (
        sum(batch_sizes) <= feed_df.count() and max(batch_sizes) <= feed_df.count() // 3
    )
    expected = run_sql(awkward_dir, load_sql("stream_top_routes"))
    assert_same_rows(windows.read_window_rankings(spark, target.output), expected)


def test_batch_is_deduplicated_before_stateful_operator(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "stream_distinct_trips")
    tips = (0.0, -0.0, math.nan, -math.nan, None)
    stream.deliver(
        [
            make_message(i, 11, make_trip(tip_amount=tip))
            for i, tip in enumerate(tips * 1000)
        ]
    )
    query = stream.start()
    query.awaitTermination()
    assert stream.result().count() == 3
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "stream_window_route_counts")
    stream.run([make_on_time_message(1, 0, 5)])
    stream.target = replace(stream.target, checkpoint=str(tmp_path / "other"))
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        stream.run([make_on_time_message(2, 0, 5)])


def test_window_is_published_when_five_minute_watermark_reaches_its_end(
    spark, tmp_path
):
    stream = StreamingJobHarness(spark, tmp_path, "stream_top_routes")
    stream.run(
        [
            make_on_time_message(1, 0, 25),
            make_on_time_message(2, 30, 34.99),
            make_message(3, 34.99, make_trip(dropoff=500)),
        ]
    )
    assert stream.result().isEmpty()
    stream.run(
        [
            make_message(4, 34.99, make_trip("3.3", "2.2", 1, 29.99)),
            make_on_time_message(5, -90, 35),
        ]
    )
    assert stream.result().orderBy("route_rank").collect() == [
        (at(0), at(30), 1, "3.3", "2.2", 1),
        (at(0), at(30), 2, "1.1", "2.2", 1),
    ]


def test_late_trip_merges_two_bursts_across_midnight(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "stream_route_bursts")
    dropoffs = (700, 705, 725, 730, 9000, 9001)
    stream.run(
        [make_on_time_message(i, 0, dropoff) for i, dropoff in enumerate(dropoffs)]
    )
    assert stream.result().count() == 3
    unaffected_files = [
        file
        for file in stream.result().inputFiles()
        if f"={datetime_to_micros(at(9000))}/" in file
    ]

    stream.run([make_on_time_message(9, 0, 715)])
    assert stream.result().orderBy("first_dropoff").drop(
        "start_cell", "end_cell"
    ).collect() == [
        (at(700), at(730), 5),
        (at(9000), at(9001), 2),
    ]
    assert unaffected_files and set(unaffected_files) < set(
        stream.result().inputFiles()
    )


def test_burst_update_rewrites_only_affected_hourly_partitions(spark, tmp_path, record):
    stream = StreamingJobHarness(spark, tmp_path, "stream_route_bursts")
    hourly_messages = [
        make_on_time_message(hour, 0, 60 * hour + 30, "3.3") for hour in range(10)
    ]
    burst_messages = [
        make_on_time_message(100 + minute, 0, minute) for minute in range(20, 290, 10)
    ]
    stream.run(hourly_messages + burst_messages)
    with record() as metrics:
        stream.run([make_on_time_message(99, 0, 95)])
    assert metrics.rows_written() == 3
    assert stream.result().collect() == [
        ("1.1", "2.2", at(20), at(280), len(burst_messages) + 1)
    ]


def test_voiding_trip_reverts_cab_to_position_from_days_earlier(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "stream_cab_positions")
    snapshots = []
    earlier_trip = make_trip(end="3.3", pickup=-3000, dropoff=-2990)
    later_trip = make_trip(end="4.4")
    for batch in (
        [make_message(1, 20, earlier_trip), make_message(2, 20, later_trip)],
        [make_message(3, 40, {**later_trip, "total_amount": 0.0})],
        [make_message(4, 30, {**later_trip, "tip_amount": 1.0})],
        [make_message(5, 50, {**earlier_trip, "total_amount": 0.0})],
    ):
        stream.run(batch)
        snapshots.append([row.cell for row in stream.result().collect()])
    assert snapshots == [["4.4"], ["3.3"], ["3.3"], []]


def test_running_stream_updates_report_after_each_batch(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "stream_latest_report")
    stream.target = replace(stream.target, interval="100 milliseconds")
    query = stream.start()
    try:
        snapshots = []
        for message in (
            make_on_time_message(1, 0, 10, "1.1"),
            make_on_time_message(2, 50, 60, "5.5"),
            make_on_time_message(3, 30, 31, "3.3"),
        ):
            stream.deliver([message])
            query.processAllAvailable()
            snapshots += (
                stream.result()
                .select("dropoff_datetime", "start_cell_id_1", "start_cell_id_2")
                .collect()
            )
    finally:
        query.stop()
    assert snapshots == [
        (at(10), "1.1", None),
        (at(60), "5.5", None),
        (at(60), "5.5", "3.3"),
    ]
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_source_table_can_be_directory_of_part_files(spark, tmp_path, awkward_dir):
    (tmp_path / "trip_feed.parquet").mkdir()
    for part in ("part-0", "part-1"):
        shutil.copy(
            f"{awkward_dir}/trip_feed.parquet",
            tmp_path / "trip_feed.parquet" / f"{part}.parquet",
        )
    expected = run_sql(awkward_dir, load_sql("stream_distinct_trips"))
    assert_same_rows(streams.stream_distinct_trips(spark, str(tmp_path)), expected)
