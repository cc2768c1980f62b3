"""Schemas for the records that the library reads and writes."""

from collections.abc import Mapping

# Trip record fields, in file order. Timestamps are wall-clock times without a time zone.
TRIP_FIELDS = {
    "medallion": "string",
    "hack_license": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "trip_time_in_secs": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}
FEED_FIELDS = {"message_id": "bigint", "received_at": "timestamp_ntz", **TRIP_FIELDS}
LINE_FIELDS = {"line_id": "bigint", "source_file": "string", "line": "string"}
REPORT_LINE_FIELDS = {"report_id": "bigint", "line": "string"}
RUN_FIELDS = {
    "run_id": "bigint",
    "job_start_time": "string",
    "clock_time": "timestamp_ntz",
    "live_flag": "string",
}
BOX_FIELDS = {
    "box_id": "bigint",
    "district": "string",
    "west": "double",
    "east": "double",
    "south": "double",
    "north": "double",
}
# Schemas of the tables in a data directory, keyed by table name.
TABLE_FIELDS = {
    "trips": TRIP_FIELDS,
    "trip_lines": LINE_FIELDS,
    "trip_feed": FEED_FIELDS,
    "old_report_lines": REPORT_LINE_FIELDS,
    "report_runs": RUN_FIELDS,
    "grid_map": BOX_FIELDS,
}

TRIP_COLUMNS = tuple(TRIP_FIELDS)
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
CHARGE_COLUMNS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")

# Columns validated during cleaning; a trip missing any of these values is invalid.
REQUIRED_COLUMNS = (*TIME_COLUMNS, *COORDINATE_COLUMNS, "trip_distance", "total_amount")
# Merge key that matches a correction to the trip it replaces.
TRIP_KEY_COLUMNS = ("medallion", "hack_license", "pickup_datetime")
# Identifying columns that let users trace an output row back to its trip.
TRIP_BASE_COLUMNS = ("medallion", "hack_license", *TIME_COLUMNS)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a field mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def report_fields(num_routes: int = 10) -> dict[str, str]:
    """Return the wide report's fields: window bounds, start and end cell per ranked route, and delay."""
    ranks = range(1, num_routes + 1)
    return {
        **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
        **{
            f"{endpoint}_cell_id_{rank}": "string"
            for rank in ranks
            for endpoint in ("start", "end")
        },
        "delay_in_sec": "bigint",
    }


TRIP_SCHEMA = to_ddl(TRIP_FIELDS)
FEED_SCHEMA = to_ddl(FEED_FIELDS)
LINE_SCHEMA = to_ddl(LINE_FIELDS)
BOX_SCHEMA = to_ddl(BOX_FIELDS)
