"""Synthetic trips, feed messages and CSV lines for tests, including corrupt records."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabgrid.functions.cells import DEFAULT_GRID as GRID
from cabgrid.schema import (
    COORDINATE_COLUMNS,
    TABLE_FIELDS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    to_ddl,
)

NOON = datetime(2023, 5, 10, 12)
# New York's clocks jumped from 02:00 to 03:00 on this day.
DST_START_DAY = datetime(2023, 3, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after `NOON`."""
    return NOON + timedelta(minutes=minutes)


def cell_centre(cell_id: str) -> tuple[float, float]:
    """Return the longitude and latitude of a grid cell's centre."""
    east_index, south_index = map(int, cell_id.split("."))
    return (
        GRID.west + (east_index - 0.5) * GRID.cell_width,
        GRID.north - (south_index - 0.5) * GRID.cell_height,
    )


def make_trip(
    start: str = "10.10",
    end: str = "20.20",
    pickup: float = 0,
    dropoff: float = 10,
    **overrides,
) -> dict:
    """Build a valid trip between two cells, then apply field overrides. Times are in minutes after `NOON`."""
    coordinates = (*cell_centre(start), *(value + 0.0001 for value in cell_centre(end)))
    record = {
        "medallion": "cab",
        "hack_license": "licence",
        "pickup_datetime": at(pickup),
        "dropoff_datetime": at(dropoff),
        "trip_time_in_secs": int((dropoff - pickup) * 60),
        "trip_distance": 5.0,
        **dict(zip(COORDINATE_COLUMNS, coordinates)),
        "payment_type": "CRD",
        "fare_amount": 10.0,
        "surcharge": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "total_amount": 11.0,
    }
    return {**record, **overrides}


def make_message(message_id: int, received_minutes: float, record: dict) -> dict:
    """Build a feed message for a trip, received the given number of minutes after `NOON`."""
    return {"message_id": message_id, "received_at": at(received_minutes), **record}


def csv_line(record: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a trip as a line in the depot CSV format."""
    buffer = io.StringIO()
    values = (
        "NaN" if record[column] != record[column] else record[column]
        for column in TRIP_COLUMNS
    )
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_arrow_table(rows: list[dict], table_name: str = "trips") -> pa.Table:
    """Build an Arrow table with the schema of the named table."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in TABLE_FIELDS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "trips"
) -> DataFrame:
    """Build a DataFrame with the schema of the named table."""
    return spark.createDataFrame(
        make_arrow_table(rows, table_name), to_ddl(TABLE_FIELDS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_FIELDS:
        pq.write_table(
            make_arrow_table(tables.get(table_name, []), table_name),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int, size: int = 1500) -> str:
    """Write a dataset that covers the boundary conditions of every query."""
    rng = random.Random(seed)
    trips = [_make_edge_case_trip(rng) for _ in range(size)]
    trips += rng.choices(trips, k=size // 10)
    return write_tables(
        data_dir,
        trips=trips,
        trip_feed=[
            _make_edge_case_message(rng, message_id, trips)
            for message_id in range(size)
        ],
        trip_lines=[
            _make_edge_case_line(rng, i * 997 - 50_000) for i in range(size // 3)
        ],
        report_runs=[_make_edge_case_run(rng, run_id) for run_id in range(60)],
        grid_map=[
            _make_edge_case_box(rng, box_id) for box_id in rng.sample(range(1000), 60)
        ],
        old_report_lines=[
            {"report_id": report_id, "line": _make_edge_case_report(rng)}
            for report_id in range(150)
        ],
    )


# These IDs sort differently as strings than as numbers, and some of the cells are adjacent.
_CELLS = (
    "1.1",
    "3.1",
    "3.10",
    "3.2",
    "4.3",
    "30.1",
    "10.10",
    "9.9",
    "100.99",
    "99.100",
    "300.300",
)
_EDGE_CASE_NUMBERS = (None, 0.0, -0.0, -3.0, math.nan, math.inf, 1e7, 1.005, 400.0)
_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NULL",
    " crd ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "现金",
)


def _make_edge_case_time(rng: random.Random) -> datetime:
    offset_hours = rng.choice((0, 0, 0, 2, 2, 3, 6, 9, 24, -60 * 365 * 24))
    jitter_us = rng.choice(
        (0,) * 8 + (1, -1, 1_000_000, -1_000_000, rng.randrange(60_000_000))
    )
    return DST_START_DAY + timedelta(
        hours=offset_hours, minutes=5 * rng.randint(-8, 8), microseconds=jitter_us
    )


def _make_edge_case_trip(rng: random.Random) -> dict:
    start, end = ("3.10", "3.1") if rng.random() < 1 / 3 else rng.choices(_CELLS, k=2)
    if rng.random() < 0.1:
        start = f"{rng.randint(1, 12)}.{rng.randint(1, 12)}"
    dropoff = _make_edge_case_time(rng)
    duration_secs = rng.choice(
        (300, 300, 600, 900, 1799, 1800, 1801, 0.5, 0, -300, -1800, 10800, 90000)
    )
    duration_secs = rng.choice((duration_secs, rng.randint(1, 2000)))
    fare = rng.choice((2.5, 10.0, 10.0, 10.0, 10.5, 40.0, 41.0))
    record = make_trip(
        start,
        end,
        medallion="hot" if rng.random() < 1 / 3 else f"cab{rng.randrange(60)}",
        hack_license="hot" if rng.random() < 1 / 3 else f"licence{rng.randrange(150)}",
        pickup_datetime=dropoff - timedelta(seconds=duration_secs),
        dropoff_datetime=dropoff,
        trip_time_in_secs=rng.choice(
            [int(duration_secs)] * 5
            + [int(duration_secs) + 60, int(duration_secs) - 61, 2**31 - 1]
        ),
        payment_type=rng.choice(("CRD", "CSH")),
        fare_amount=fare,
        total_amount=fare + 1,
    )
    for column, dtype in TRIP_FIELDS.items():
        if rng.random() < 0.025:
            record[column] = rng.choice(
                {"double": _EDGE_CASE_NUMBERS, "string": _EDGE_CASE_TEXTS}.get(
                    dtype, (None,)
                )
            )
    if rng.random() < 0.1:
        column = rng.choice(COORDINATE_COLUMNS)
        longitudes = (
            GRID.west,
            GRID.east,
            GRID.west + 3 * GRID.cell_width,
            record["pickup_longitude"] or 0,
        )
        latitudes = (
            GRID.north,
            GRID.south,
            GRID.north - 9 * GRID.cell_height,
            record["pickup_latitude"] or 0,
        )
        boundary = rng.choice(longitudes if "longitude" in column else latitudes)
        record[column] = math.nextafter(
            boundary, rng.choice((boundary, -math.inf, math.inf))
        )
    return record


def _make_edge_case_message(
    rng: random.Random, message_id: int, trips: list[dict]
) -> dict:
    record = _make_edge_case_trip(rng)
    if rng.random() < 0.3:
        updated_column = rng.choice(
            ("total_amount", "dropoff_datetime", "dropoff_longitude", "mta_tax")
        )
        record = {**rng.choice(trips[:200]), updated_column: record[updated_column]}
    lag = timedelta(
        seconds=rng.choice((0, 1, 30, 300, 300.001, -0.001, 7200, rng.uniform(0, 200)))
    )
    return {
        "message_id": message_id,
        "received_at": (record["dropoff_datetime"] or DST_START_DAY) + lag,
        **record,
    }


def _to_depot_csv_value(value):
    """Drop fractional seconds and replace positive infinity with None; depot files contain neither."""
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    return None if value == math.inf else value


def _make_edge_case_line(rng: random.Random, line_id: int) -> dict:
    record = {
        column: _to_depot_csv_value(value)
        for column, value in _make_edge_case_trip(rng).items()
    }
    source_file = rng.choice(
        ("big.csv", "big.csv", "small.csv", "tidy.csv", f"single{line_id}.csv")
    )
    if source_file != "tidy.csv" and rng.random() < 0.2:
        invalid_timestamps = (
            "2023-02-30 10:00:00",
            "2023-03-12",
            "2023-03-12 24:00:00",
        )
        invalid_values = ("x", "12..5", "$7", *invalid_timestamps, "2147483648", "1.5")
        record[rng.choice(TRIP_COLUMNS)] = rng.choice(
            invalid_values + ("+7", "1e3", "9" * 20)
        )
    line = csv_line(
        record, rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    )
    if source_file != "tidy.csv" and rng.random() < 0.2:
        unquoted = line.replace('"', "")
        malformed_lines = (
            line + ",extra",
            line + ",",
            unquoted[:60],
            unquoted.replace(",", ";"),
        )
        line = rng.choice(
            ("", "  ", ",".join(TRIP_COLUMNS), "# note", *malformed_lines)
        )
    return {"line_id": line_id, "source_file": source_file, "line": line}


def _make_edge_case_run(rng: random.Random, run_id: int) -> dict:
    clock_time = rng.choice((_make_edge_case_time(rng),) * 9 + (datetime(1950, 1, 1),))
    start_time = (clock_time - timedelta(seconds=rng.uniform(-5, 90))).isoformat(
        " ", "milliseconds"
    )
    return {
        "run_id": run_id,
        "job_start_time": rng.choice(
            (start_time,) * 4 + (None, "", start_time[:19], "2023-02-30 10:00:00.000")
        ),
        "clock_time": clock_time,
        "live_flag": rng.choice(("Y", "Y", "N", "N", "y", "Y ", None)),
    }


def _make_edge_case_box(rng: random.Random, box_id: int) -> dict:
    longitude, latitude = cell_centre(rng.choice(_CELLS))
    west, east, south, north = rng.choices((0, 0.0001, 0.00005, 0.01, 0.05, -0.01), k=4)
    bounds = {
        "west": longitude - west,
        "east": longitude + east,
        "south": latitude - south,
        "north": latitude + north,
    }
    if rng.random() < 0.25:
        bounds[rng.choice(list(bounds))] = rng.choice(
            (None, math.nan, math.inf, -math.inf)
        )
    return {
        "box_id": box_id,
        "district": rng.choice(("Östen", "ÖSTEN ", "Quay", " quay", "", None)),
        **bounds,
    }


def _make_edge_case_report(rng: random.Random) -> str:
    timestamps = (
        "2023-03-12 02:30:00",
        "2023-03-12 02:30:00.0",
        "2023-03-12 02:31:00.125",
    ) * 3
    start, end = rng.choices(
        timestamps + ("2023-02-30 02:30:00.0", " 2023-03-12 02:30:00"), k=2
    )
    point_values = ("40.7 -74.0", "40.8 -73.9", "40.8 -73.9 ", "", "null")
    points = rng.choices(point_values, k=rng.choice((0, 2, 2, 7, 20)))
    padding = [",".join(["NULL"] * (20 - len(points)))] if len(points) < 20 else []
    delay = rng.choice(("7",) * 8 + ("-1", "", "1.5", "9" * 20, "7|7"))
    return rng.choice("|,").join([start, end, *points, *padding, delay])
