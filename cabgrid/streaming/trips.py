"""Streaming jobs that write cleaned and labelled trips, or deduplicated trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.operators.routes import ROUTE_COLUMNS, label_trips
from cabgrid.schema import TRIP_COLUMNS, TRIP_FIELDS, TRIP_SCHEMA, to_ddl
from cabgrid.sources.trips import parse_lines
from cabgrid.streaming.distinct import deduplicate_stream
from cabgrid.streaming.sinks import StreamTarget, append_rows

_CLEAN_FIELDS = {
    "line_id": "bigint",
    **TRIP_FIELDS,
    **dict.fromkeys(ROUTE_COLUMNS, "string"),
}


def store_clean_trips(
    lines: DataFrame, target: StreamTarget, grid: Grid = DEFAULT_GRID
) -> StreamingQuery:
    """Parse raw CSV lines and append the valid trips with their `line_id` and cells. The query is stateless."""
    return append_rows(
        label_trips(parse_lines(lines), grid).selectExpr(*_CLEAN_FIELDS), target
    )


def read_clean_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the trips written by `store_clean_trips`."""
    return spark.read.schema(to_ddl(_CLEAN_FIELDS)).parquet(path)


def store_distinct_trips(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append trips deduplicated on the trip columns, ignoring message IDs and arrival times."""
    return append_rows(deduplicate_stream(feed.selectExpr(*TRIP_COLUMNS)), target)


def read_distinct_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the trips written by `store_distinct_trips`."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)
