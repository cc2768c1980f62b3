"""Tests for reading and writing trip CSV files. The malformed lines are synthetic test data."""

import math
from datetime import timedelta

import pytest

from cabgrid.jobs.cleaning import clean_trip_files
from cabgrid.jobs.exports import export_routes, export_trips
from cabgrid.operators.line_checks import find_malformed_lines
from cabgrid.schema import TRIP_COLUMNS
from cabgrid.sources.trips import (
    parse_lines,
    read_box_map,
    read_trips,
    read_trips_inferred,
    stream_trips,
    unpack_lines,
    write_trip_export,
)
from cabgrid.streaming.sinks import StreamTarget, append_rows
from tests.comparing import assert_same_rows
from tests.made_up import NOON, make_arrow_table, csv_line, make_df, make_trip

LINES = [
    ",".join(TRIP_COLUMNS),
    csv_line(make_trip(medallion="plain")),
    "",
    "   ",
    csv_line(
        make_trip(
            medallion="junk",
            pickup_datetime="bad",
            trip_time_in_secs="1.5",
            fare_amount="$7",
        )
    ),
    csv_line(make_trip(medallion="short")).rsplit(",", 3)[0],
    csv_line(make_trip(medallion="long", payment_type="CRD,CSH")) + ",extra",
    csv_line(make_trip(medallion="endless")) + "," * 30_000,
]


@pytest.fixture
def depot_file(tmp_path) -> str:
    path = tmp_path / "depot.csv"
    path.write_text("\n".join(LINES), encoding="utf-8")
    return str(path)


def make_trip_lines_df(spark, lines=LINES):
    rows = [
        {"line_id": line_id, "source_file": "depot.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]
    return make_df(spark, rows, "trip_lines")


def test_unparseable_field_becomes_null_without_affecting_other_fields(
    spark, depot_file
):
    expected = [
        {name: name for name in ("medallion", "hack_license", "payment_type")},
        make_trip(medallion="plain"),
        make_trip(
            medallion="junk",
            pickup_datetime=None,
            trip_time_in_secs=None,
            fare_amount=None,
        ),
        make_trip(
            medallion="short", tip_amount=None, tolls_amount=None, total_amount=None
        ),
        make_trip(medallion="long", payment_type="CRD,CSH"),
        make_trip(medallion="endless"),
    ]
    assert_same_rows(read_trips(spark, depot_file), make_arrow_table(expected))


def test_parse_lines_matches_read_trips(spark, depot_file):
    parsed_df = parse_lines(make_trip_lines_df(spark).filter("trim(line) != ''"))
    assert_same_rows(parsed_df.select(*TRIP_COLUMNS), read_trips(spark, depot_file))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_strict_parsing_is_consistent_across_files_streams_and_line_tables(
    spark, tmp_path, line_end
):
    invalid_fields = [
        ("total_amount", text)
        for text in ("7d", "7f", " 7", "7 ", "0x1p3", "Inf", "Infinity", "nan")
    ]
    invalid_fields += [
        ("tip_amount", "1d"),
        ("trip_time_in_secs", "٧"),
        ("pickup_datetime", "2023-5-10 12:00:00"),
    ]
    parseable_trips = [
        make_trip(medallion="inner\rreturn", trip_distance=1e-7),
        make_trip(medallion="#1", tip_amount=math.nan),
    ]
    lines = [csv_line(make_trip(**{name: text})) for name, text in invalid_fields]
    lines += [
        *(csv_line(trip).replace('"', "") for trip in parseable_trips),
        "\t",
        "  ",
        "",
    ]
    expected = make_arrow_table(
        [
            *(make_trip(**{name: None}) for name, _ in invalid_fields),
            *parseable_trips,
            {"medallion": "\t"},
        ]
    )

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "depot.csv").write_bytes(line_end.join(lines).encode())
    assert_same_rows(read_trips(spark, str(tmp_path / "in")), expected)
    target = StreamTarget.under(str(tmp_path))
    append_rows(stream_trips(spark, str(tmp_path / "in")), target).awaitTermination()
    assert_same_rows(spark.read.parquet(target.output), expected)
    lines_df = make_trip_lines_df(spark, lines)
    assert_same_rows(
        read_trips(spark, unpack_lines(lines_df, str(tmp_path / "unpacked"))), expected
    )
    bad_value_rows = (
        find_malformed_lines(lines_df)
        .filter("fault = 'bad_value'")
        .orderBy("line_id")
        .collect()
    )
    assert [row.bad_columns for row in bad_value_rows] == [
        name for name, _ in invalid_fields
    ]


def test_multiline_export_round_trips_with_inferred_schema(spark, tmp_path):
    rows = [
        make_trip(medallion="two\nlines"),
        make_trip(payment_type="cr\r\nlf", total_amount=math.inf),
    ]
    write_trip_export(make_df(spark, rows), str(tmp_path))
    assert_same_rows(read_trips_inferred(spark, str(tmp_path)), make_arrow_table(rows))


def test_reports_malformed_lines_tolerated_by_permissive_read(spark):
    assert find_malformed_lines(make_trip_lines_df(spark)).drop("source_file").orderBy(
        "line_id"
    ).collect() == [
        (0, "header", 17, ",".join(TRIP_COLUMNS[2:10] + TRIP_COLUMNS[11:])),
        (2, "blank", 0, ""),
        (3, "blank", 0, ""),
        (4, "bad_value", 17, "pickup_datetime,trip_time_in_secs,fare_amount"),
        (5, "too_few_fields", 14, ""),
        (6, "too_many_fields", 18, ""),
        (7, "too_many_fields", 30_017, ""),
    ]


def test_cleaning_registers_raw_trips_as_sql_view(spark, depot_file):
    valid_df = clean_trip_files(spark, depot_file, view="depot")
    assert sorted(row.medallion for row in valid_df.collect()) == [
        "endless",
        "long",
        "plain",
    ]
    assert spark.sql("SELECT count(medallion) FROM depot").first()[0] == 6


def test_infers_column_types_from_csv(spark, tmp_path):
    (tmp_path / "depot.csv").write_text(csv_line(make_trip(fare_amount="free")))
    dtypes = dict(read_trips_inferred(spark, str(tmp_path)).dtypes)
    assert tuple(dtypes) == TRIP_COLUMNS
    columns = ("pickup_datetime", "trip_time_in_secs", "trip_distance", "fare_amount")
    assert [dtypes[name] for name in columns] == [
        "timestamp_ntz",
        "int",
        "double",
        "string",
    ]


def test_reads_box_map_from_csv(spark, tmp_path):
    (tmp_path / "map.csv").write_text('7,"Quay, North",-74.1,-74.0,40.6,')
    assert read_box_map(spark, str(tmp_path)).collect() == [
        (7, "Quay, North", -74.1, -74.0, 40.6, None)
    ]


@pytest.mark.parametrize(("single_file", "files"), [(False, 3), (True, 1)])
def test_export_round_trips_edge_case_values(spark, tmp_path, single_file, files):
    strings_to_quote = ("a,b", '"', 'say "hi"', "two\nlines", "cr\r\nlf\r")
    strings = (
        *strings_to_quote,
        " padded ",
        "back\\slash\\",
        "#1",
        "NULL",
        "现金",
        None,
    )
    numbers = (math.nan, math.inf, -math.inf, -0.0, 1e-300, 0.1 + 0.2, None)
    rows = [
        *(make_trip(medallion=text, payment_type=text) for text in strings),
        *(make_trip(fare_amount=number) for number in numbers),
        *(
            make_trip(pickup_datetime=NOON + timedelta(microseconds=micros))
            for micros in (1, 500_000)
        ),
    ]
    trips_df = make_df(
        spark, [*rows, make_trip(medallion=""), make_trip(total_amount=0.0)]
    ).repartition(3)
    exported_df = export_trips(trips_df, str(tmp_path), single_file=single_file)
    assert_same_rows(exported_df, make_arrow_table([*rows, make_trip(medallion=None)]))
    assert len(list(tmp_path.glob("*.csv"))) == files


def test_route_export_writes_single_file_sorted_by_rank(spark, tmp_path):
    trips_df = make_df(
        spark,
        [make_trip(f"{east}.1", "9.9") for east in (1, 2, 3) for _ in range(east)],
    )
    export_routes(trips_df, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines() == [
        "1,3.1,9.9,3",
        "2,2.1,9.9,2",
        "3,1.1,9.9,1",
    ]
