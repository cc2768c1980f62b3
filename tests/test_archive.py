"""Tests for archive loads, feed merges and daily counts, including idempotency and failure recovery."""

from contextlib import contextmanager
from datetime import date
from itertools import count as counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from cabgrid import TripArchive
from cabgrid.jobs.daily_counts import DailyRouteCounts
from cabgrid.operators.report import ReportWindow
from cabgrid.sources.files import Folder
from tests.made_up import at, csv_line, make_df, make_message, make_trip

DAY = 24 * 60
STORED_TRIPS = [
    make_trip(medallion="twice"),
    make_trip(medallion="twice"),
    make_trip(medallion="voided", start="7.7"),
    make_trip(medallion=None),
    make_trip(medallion="quiet", pickup=5 * DAY, dropoff=5 * DAY + 10),
]
FEED = [
    make_message(9, 20, make_trip(medallion="twice", tip_amount=1.0)),
    make_message(3, 30, make_trip(medallion="twice", dropoff=DAY)),
    make_message(4, 30, make_trip(medallion="voided", start="7.7", total_amount=0.0)),
    make_message(5, 30, make_trip(medallion="new")),
    make_message(6, 30, make_trip(medallion="new", tip_amount=2.0)),
    make_message(7, 30, make_trip(medallion=None, tip_amount=3.0)),
]
EXPECTED_MERGED = [
    (None, None),
    ("new", 6),
    ("quiet", None),
    ("twice", 3),
    ("voided", 4),
]
AFFECTED_DATES = [date(2023, 5, 10), date(2023, 5, 11)]


@pytest.fixture
def archive(spark, tmp_path) -> TripArchive:
    trip_archive = TripArchive(spark, str(tmp_path / "archive"))
    trip_archive.store(make_df(spark, STORED_TRIPS))
    return trip_archive


def collect_archive_rows(archive: TripArchive) -> list[tuple]:
    return (
        archive.read().select("medallion", "message_id").orderBy("medallion").collect()
    )


@contextmanager
def stopping_at_commit(monkeypatch, number: int):
    """Inject and expect a failure just before the block's nth commit (`number` is 1-based)."""
    original_publish = Folder.publish_text
    commit_counter = counter(1)

    def publish_or_fail(*args):
        if next(commit_counter) == number:
            raise InterruptedError
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def test_files_load_once_and_append_to_existing_partitions(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for name in ("first", "second [100%]"):
        (input_dir / f"{name}.csv").write_text(csv_line(make_trip(medallion=name)))
        loads = [
            TripArchive(spark, str(tmp_path / "archive")).load_files(str(input_dir))
            for _ in range(2)
        ]
        assert [len(files) for files in loads] == [1, 0]
    assert collect_archive_rows(TripArchive(spark, str(tmp_path / "archive"))) == [
        ("first", None),
        ("second [100%]", None),
    ]


def test_file_modified_after_load_is_rejected(spark, tmp_path):
    csv_path = tmp_path / "depot.csv"
    archive = TripArchive(spark, str(tmp_path / "archive"))
    csv_path.write_text(csv_line(make_trip()))
    archive.load_files(str(csv_path))
    csv_path.write_text("\n".join([csv_line(make_trip())] * 3))
    with pytest.raises(ValueError, match="depot.csv"):
        archive.load_files(str(csv_path))
    assert archive.read().count() == 1


def test_load_recovers_from_interruption_and_does_not_read_old_commits(
    spark, tmp_path, monkeypatch
):
    def write_and_load(name: str) -> list[str]:
        (tmp_path / f"{name}.csv").write_text(csv_line(make_trip(medallion=name)))
        return TripArchive(spark, str(tmp_path / "archive")).load_files(
            f"{tmp_path}/*.csv"
        )

    write_and_load("a")
    with stopping_at_commit(monkeypatch, 2):
        write_and_load("b")
    assert len(write_and_load("c")) == 2
    files_read = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name)
        or original_read_text(folder, name),
    )
    assert len(write_and_load("d")) == 1 and len(files_read) == 2
    assert [
        row.medallion
        for row in collect_archive_rows(TripArchive(spark, str(tmp_path / "archive")))
    ] == list("abcd")


def test_report_skips_row_groups_outside_window(spark, tmp_path, configure, record):
    configure("parquet.block.size", "20000")
    archive = TripArchive(spark, str(tmp_path))
    num_rows = 40_000
    trips_df = make_df(spark, [make_trip(pickup=-1)]).selectExpr(
        "*", f"explode(shuffle(sequence(1, {num_rows}))) AS second"
    )
    archive.store(
        trips_df.withColumn(
            "dropoff_datetime", expr("pickup_datetime + INTERVAL 1 SECOND * second")
        )
    )
    with record() as lookup_events:
        window = archive.latest_window()
    with record() as read_events:
        assert archive.read_window(window).count() == 1801
    assert 1801 <= read_events.rows_scanned(tmp_path.name) < 0.1 * num_rows
    assert lookup_events.rows_scanned(tmp_path.name) < 1.1 * num_rows


def test_report_prunes_date_partitions_outside_window(spark, tmp_path):
    archive = TripArchive(spark, str(tmp_path))
    invalid_trips = [
        make_trip(dropoff=day * DAY, total_amount=0.0) for day in (30, 31, 32, 33)
    ]
    near_midnight = [
        make_trip(pickup=700, dropoff=710),
        make_trip(pickup=715, dropoff=725),
    ]
    outside_window = [
        make_trip(pickup=-DAY, dropoff=10 - DAY),
        make_trip(dropoff_datetime=None),
    ]
    archive.store(make_df(spark, near_midnight + invalid_trips + outside_window))

    window = archive.latest_window()
    assert window == ReportWindow(at(695), at(725))
    partitions = {
        file.split("/")[-2] for file in archive.read_window(window).inputFiles()
    }
    assert partitions == {"dropoff_date=2023-05-10", "dropoff_date=2023-05-11"}


def test_missing_archive_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TripArchive.existing(spark, str(tmp_path))


def test_merge_writes_only_new_messages_and_is_idempotent(spark, archive, record):
    for expected_count in (3, 0):
        with record() as merge_events:
            assert (
                archive.merge_feed(make_df(spark, FEED, "trip_feed")) == expected_count
            )
        assert (
            merge_events.rows_written() == expected_count
            and collect_archive_rows(archive) == EXPECTED_MERGED
        )


def test_compaction_rewrites_only_corrected_partitions_and_preserves_rows(
    spark, archive
):
    unaffected_files = archive.table.read(["2023-05-15"]).inputFiles()
    for batch in (FEED[:1], FEED[1:]):
        archive.merge_feed(make_df(spark, batch, "trip_feed"))
    assert [archive.fold_corrections() for _ in range(2)] == [AFFECTED_DATES[:1], []]
    assert collect_archive_rows(
        archive
    ) == EXPECTED_MERGED and archive.table.read().count() == len(EXPECTED_MERGED)
    assert archive.table.read(["2023-05-15"]).inputFiles() == unaffected_files
    assert archive.merge_feed(make_df(spark, FEED, "trip_feed")) == 0


def test_merge_handles_key_hash_collisions(spark, archive, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: length("hack_license"))
    assert archive.merge_feed(make_df(spark, FEED, "trip_feed")) == 3
    assert collect_archive_rows(archive) == EXPECTED_MERGED


def test_older_message_does_not_overwrite_newer_message(spark, archive):
    for batch in (FEED[1:], FEED[:1]):
        archive.merge_feed(make_df(spark, batch, "trip_feed"))
    assert collect_archive_rows(archive) == EXPECTED_MERGED


def test_interrupted_merge_is_atomic_and_succeeds_on_retry(
    spark, archive, tmp_path, monkeypatch
):
    rows_before = collect_archive_rows(archive)
    feed_df = make_df(spark, FEED, "trip_feed")
    with stopping_at_commit(monkeypatch, 1):
        archive.merge_feed(feed_df)

    reopened = TripArchive(spark, str(tmp_path / "archive"))
    assert collect_archive_rows(reopened) == rows_before
    reopened.merge_feed(feed_df)
    assert collect_archive_rows(reopened) == EXPECTED_MERGED


def test_daily_counts_accumulate_unmerged_feeds_with_one_scan_per_feed(
    spark, archive, tmp_path, record, monkeypatch
):
    def refresh(message_id: int, medallion: str) -> None:
        feed_df = make_df(
            spark,
            [make_message(message_id, 30, make_trip(medallion=medallion))],
            "trip_feed",
        )
        DailyRouteCounts(spark, str(tmp_path / "counts")).refresh(
            archive.read(), feed_df
        )

    DailyRouteCounts(spark, str(tmp_path / "counts")).store(archive.read())
    with record() as refresh_events:
        refresh(1, "first")
    assert 0 < refresh_events.rows_scanned("/archive/") <= len(STORED_TRIPS)
    with stopping_at_commit(monkeypatch, 2):
        refresh(2, "second")
    for message_id, medallion in ((2, "second"), (3, "first")):
        refresh(message_id, medallion)
    counts_df = DailyRouteCounts(spark, str(tmp_path / "counts")).read()
    assert counts_df.filter("change != 0").collect() == [
        (date(2023, 5, 10), "10.10", "20.20", 5, 2)
    ]


def test_refresh_rejects_feed_merged_before_being_counted(spark, archive, tmp_path):
    counts = DailyRouteCounts(spark, str(tmp_path / "counts"))
    feed_df = make_df(spark, FEED, "trip_feed")
    counts.store(archive.read())
    archive.merge_feed(feed_df)
    with pytest.raises(ValueError, match="never counted"):
        counts.refresh(archive.read(), feed_df)
    counts.store(archive.read())
    assert counts.refresh(archive.read(), feed_df) == []


def test_daily_counts_update_incrementally_across_feeds(spark, archive, tmp_path):
    counts = DailyRouteCounts(spark, str(tmp_path / "counts"))
    counts.store(archive.read())
    unaffected_files = counts.table.read(["2023-05-15"]).inputFiles()

    def collect_counts():
        counts_df = counts.read().selectExpr(
            "day(dropoff_date)", "start_cell", "trips", "change"
        )
        return sorted(counts_df.collect())

    feed_df = make_df(spark, FEED, "trip_feed")
    expected_counts = [
        (10, "10.10", 2, -1),
        (10, "7.7", 0, -1),
        (11, "10.10", 1, 1),
        (15, "10.10", 1, 0),
    ]
    for expected_dates in (AFFECTED_DATES, []):
        assert counts.refresh(archive.read(), feed_df) == expected_dates
        assert collect_counts() == expected_counts
    archive.merge_feed(feed_df)
    counts.refresh(archive.read(), feed_df)
    assert collect_counts() == expected_counts

    counts.refresh(
        archive.read(),
        make_df(
            spark, [make_message(20, 99, make_trip(medallion="twice"))], "trip_feed"
        ),
    )
    assert collect_counts() == [
        (10, "10.10", 3, 0),
        (10, "7.7", 0, -1),
        (15, "10.10", 1, 0),
    ]
    assert counts.table.read(["2023-05-15"]).inputFiles() == unaffected_files
