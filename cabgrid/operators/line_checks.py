"""Checks on raw CSV lines for field count, type and ordering errors that permissive parsing hides.

`lines` has the columns `line_id`, `source_file` and `line`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from cabgrid.functions.parsing import csv_field_count, parse_timestamp, is_parsable_as
from cabgrid.functions.times import SECOND, to_micros
from cabgrid.operators.running import with_running_aggregates
from cabgrid.schema import TRIP_COLUMNS, TRIP_FIELDS
from cabgrid.sources.scratch import checkpoint, temporary_table
from cabgrid.sources.trips import split_lines

LINES_PER_BLOCK = 32_768
# The types that can be inferred, narrowest first. Each numeric type widens the ones before it.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(INFERRED_TYPES))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that violate the trip schema, with their first `fault` and all `bad_columns`."""
    unparsable_columns = (
        when(isnotnull(name) & ~is_parsable_as(name, dtype), name)
        for name, dtype in TRIP_FIELDS.items()
        if dtype != "string"
    )
    check_results = struct(
        csv_field_count("line").alias("field_count"),
        concat_ws(",", *unparsable_columns).alias("bad_columns"),
    )
    error_sql = f"""CASE WHEN field_count = 0 THEN 'blank'
                     WHEN medallion = 'medallion' THEN 'header'
                     WHEN field_count < {len(TRIP_FIELDS)} THEN 'too_few_fields'
                     WHEN field_count > {len(TRIP_FIELDS)} THEN 'too_many_fields'
                     WHEN bad_columns != '' THEN 'bad_value' END"""
    return (
        split_lines(lines)
        .select("*", inline(array(check_results)))
        .selectExpr(
            "line_id",
            "source_file",
            f"{error_sql} AS fault",
            "field_count",
            "bad_columns",
        )
        .filter("fault IS NOT NULL")
    )


def _infer_narrowest_type(column: str) -> Column:
    return (
        when(isnull(column), None)
        .when(
            is_parsable_as(column, "double"),
            when(~is_parsable_as(column, "bigint"), _DOUBLE)
            .when(is_parsable_as(column, "int"), _INT)
            .otherwise(_BIGINT),
        )
        .when(is_parsable_as(column, "timestamp_ntz"), _TIMESTAMP)
        .otherwise(_STRING)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest common type and count non-null values (`filled`) per file and trip column."""
    values = split_lines(lines).selectExpr(
        "source_file",
        f"posexplode(array({', '.join(TRIP_COLUMNS)})) AS (position, value)",
    )
    column_stats = (
        values.groupBy(
            "source_file", "position", _infer_narrowest_type("value").alias("type")
        )
        .agg(expr("count(value) AS filled"))
        .groupBy("source_file", "position")
        .agg(
            expr("sum(filled) AS filled"),
            expr("min(type) AS narrowest"),
            expr("max(type) AS widest"),
        )
    )
    common_type = expr(
        f"if(widest <= {_DOUBLE} OR narrowest = widest, widest, {_STRING})"
    )
    return column_stats.select(
        "source_file",
        get(lit(list(TRIP_COLUMNS)), "position").alias("column_name"),
        "filled",
        get(lit(list(INFERRED_TYPES)), common_type).alias("inferred_type"),
    )


def measure_out_of_order_dropoffs(
    lines: DataFrame, block_lines: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count the lines per file whose dropoff precedes that of an earlier line, and report the maximum lag.

    Line ids may have arbitrary gaps, so lines are range-partitioned by id and numbered within each
    partition. These positions define the blocks that distribute a large file across tasks.
    """
    dropoffs = (
        split_lines(lines)
        .withColumn("dropoff", parse_timestamp("dropoff_datetime"))
        .select("source_file", "line_id", to_micros("dropoff").alias("dropoff_us"))
    )
    with temporary_table(dropoffs) as table:
        partitioned = table.repartitionByRange(
            "source_file", "line_id"
        ).sortWithinPartitions("source_file", "line_id")
        numbered = checkpoint(
            partitioned.withColumn("position", monotonically_increasing_id())
        )
    with_running_max = with_running_aggregates(
        numbered,
        ["source_file"],
        "position",
        block_lines,
        {"newest_us": ("max", "dropoff_us")},
    )
    return with_running_max.groupBy("source_file").agg(
        expr("count(dropoff_us) AS timed_lines"),
        expr("count_if(dropoff_us < newest_us) AS late_lines"),
        expr(
            f"coalesce(max(newest_us - dropoff_us) div {SECOND}, 0) AS max_lag_seconds"
        ),
        expr(
            "min(line_id) FILTER (WHERE dropoff_us < newest_us) AS first_late_line_id"
        ),
    )
