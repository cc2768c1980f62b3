"""Tests for the report's time window, ranking and schema."""

import pytest
from pyspark.sql.functions import col

from cabgrid import ReportSpec, kept_trips, read_trips, top_routes_report
from cabgrid.operators.report import ReportWindow, prune_to_latest_window, with_delay
from cabgrid.plans.catalog import load_sql
from cabgrid.plans.reports import report_line
from cabgrid.schema import TIME_COLUMNS, report_fields
from cabgrid.sources.reports import parse_report_lines
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import at, csv_line, make_df, make_trip


def extract_routes(report) -> list[tuple[str, str]]:
    (row,) = report.collect()
    return [route for route in zip(row[2::2], row[3::2]) if route != (None, None)]


@pytest.mark.parametrize("routes", [0, 1, 9, 10, 11])
def test_report_is_single_row_with_fixed_schema(spark, routes):
    trips = [
        make_trip(f"{x}.1", "50.50") for x in range(1, routes + 1) for _ in range(x)
    ]
    report = top_routes_report(make_df(spark, trips))
    assert with_delay(report, at(0), at(1)).dtypes == list(report_fields().items())
    assert (
        extract_routes(report)
        == [(f"{x}.1", "50.50") for x in range(routes, 0, -1)][:10]
    )
    assert report.first()[:2] == ((at(-20), at(10)) if routes else (None, None))


def test_pickup_and_dropoff_must_be_within_inclusive_window_bounds(spark):
    trips = [
        make_trip("1.1", "9.9", pickup=0, dropoff=30),
        make_trip("2.2", "9.9", pickup=-1 / 60, dropoff=20),
        make_trip("3.3", "9.9", pickup=25, dropoff=5),
        make_trip("4.4", "9.9", pickup=31, dropoff=29),
        make_trip("5.5", "9.9", pickup=90, dropoff=99, total_amount=0.0),
    ]
    assert extract_routes(top_routes_report(make_df(spark, trips))) == [
        ("1.1", "9.9"),
        ("3.3", "9.9"),
    ]


def test_empty_window_still_reports_its_bounds(spark):
    report = top_routes_report(make_df(spark, [make_trip(pickup=0, dropoff=45)]))
    assert report.collect() == [(at(15), at(45), *[None] * 20)]


def test_ties_break_by_latest_dropoff_then_lexicographic_cell_name(spark):
    trips = [
        make_trip("9.1", "5.5"),
        make_trip("10.1", "5.5"),
        make_trip("10.1", "40.5"),
        make_trip("99.9", "5.5", dropoff=11),
    ]
    expected = [("99.9", "5.5"), ("10.1", "40.5"), ("10.1", "5.5"), ("9.1", "5.5")]
    assert extract_routes(top_routes_report(make_df(spark, trips))) == expected


def test_point_route_key_distinguishes_routes_within_a_cell(spark):
    def make_trip_from(longitude):
        return make_trip(
            pickup_longitude=longitude,
            pickup_latitude=40.7,
            dropoff_longitude=-73.96,
            dropoff_latitude=40.76,
        )

    trips = make_df(spark, [make_trip_from(-74.0), make_trip_from(-74.00001)])
    assert len(extract_routes(top_routes_report(trips))) == 1
    assert extract_routes(top_routes_report(trips, ReportSpec(route_key="point"))) == [
        ("40.7 -74.00001", "40.76 -73.96"),
        ("40.7 -74.0", "40.76 -73.96"),
    ]


def test_clock_window_length_and_route_count_are_configurable(spark):
    trips = make_df(
        spark,
        [
            make_trip(f"{minute}.1", "50.50", minute, minute + 1)
            for minute in range(1, 20)
        ],
    )
    report = top_routes_report(trips, ReportSpec(minutes=5, routes=2), clock=at(10))
    assert report.collect() == [(at(5), at(10), "9.1", "50.50", "8.1", "50.50")]


def test_timezone_aware_timestamps_use_session_timezone(spark):
    trips = make_df(
        spark, [make_trip("1.1", "2.2"), make_trip("3.3", "4.4", pickup=-60)]
    )
    tz_aware_df = trips.withColumns(
        {name: col(name).cast("timestamp") for name in TIME_COLUMNS}
    )
    assert (
        top_routes_report(tz_aware_df).collect() == top_routes_report(trips).collect()
    )


@pytest.mark.parametrize(
    ("started", "finished", "delay"),
    [(0.9, 1.1, 1), (0.1, 0.9, 0), (0, 75, 75), (60, 0, 0)],
)
def test_delay_is_non_negative_whole_seconds(spark, started, finished, delay):
    assert (
        with_delay(spark.range(1), at(started / 60), at(finished / 60))
        .first()
        .delay_in_sec
        == delay
    )


@pytest.mark.parametrize("recent_files", [1, 2100])
def test_only_files_overlapping_the_window_are_rescanned(
    spark, tmp_path, record, configure, recent_files
):
    configure("spark.sql.files.openCostInBytes", "1000")
    for i, dropoff in enumerate([*[69] * 50, 70, *[100] * recent_files]):
        (tmp_path / f"depot {i}.csv").write_text(csv_line(make_trip(dropoff=dropoff)))
    pruned_df, window = prune_to_latest_window(
        kept_trips(read_trips(spark, str(tmp_path)))
    )
    assert window == ReportWindow(at(70), at(100))
    with record() as metrics:
        assert pruned_df.count() == 1 + recent_files
    assert metrics.rows_scanned(tmp_path.name) == 1 + recent_files


def test_report_line_round_trips(spark, sample_dir):
    report = parse_report_lines(report_line(spark, sample_dir))
    assert report.first().delay_in_sec >= 0
    assert_same_rows(
        report.drop("delay_in_sec"), run_sql(sample_dir, load_sql("wide_report_cell"))
    )


@pytest.mark.parametrize(
    "settings", [{"route_key": "street"}, {"minutes": 0}, {"routes": 0}]
)
def test_rejects_invalid_report_settings(settings):
    with pytest.raises(ValueError):
        ReportSpec(**settings)
