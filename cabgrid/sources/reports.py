"""Readers and writers for report outputs: the audit record, CSV and text reports, and the route list."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit

from cabgrid.functions.parsing import (
    ANY_FRACTION,
    MILLISECONDS,
    parse_timestamp,
    parse_integer,
)
from cabgrid.schema import TIME_COLUMNS, to_ddl, report_fields
from cabgrid.sources.files import Folder
from cabgrid.sources.scratch import temporary_folder
from cabgrid.sources.tables import empty_table

NULL_VALUE = "NULL"
REPORT_CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_VALUE,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ROUTE_LIST_SCHEMA = "route_rank int, startcell string, endcell string, trips bigint"


def write_job_start(spark: SparkSession, path: str, start_time: datetime) -> None:
    """Overwrite the audit CSV with one row: the start time as yyyy-MM-dd HH:mm:ss.SSS."""
    start_time_col = lit(start_time.isoformat(" ", "milliseconds"))
    spark.range(0, 1, 1, 1).select(start_time_col).write.csv(path, mode="overwrite")


def read_job_start(spark: SparkSession, path: str) -> datetime | None:
    """Return the start time from the audit CSV, or None if the value is missing or malformed."""
    audit_df = spark.read.csv(path, schema="job_start_time string")
    row = audit_df.select(parse_timestamp("job_start_time", MILLISECONDS)).first()
    return row[0] if row else None


def _format_fields(report_df: DataFrame) -> list[Column]:
    """Format columns as strings, with NULL for nulls and at least one fractional digit in timestamps."""

    def to_string_expr(name: str) -> str:
        if name in TIME_COLUMNS:
            return f"concat({name}, if(contains(string({name}), '.'), '', '.0'))"
        return f"string({name})"

    return [
        expr(f"coalesce({to_string_expr(name)}, '{NULL_VALUE}') AS {name}")
        for name in report_df.columns
    ]


def format_report_lines(report_df: DataFrame) -> DataFrame:
    """Format each report as a single pipe-delimited `line` column."""
    return report_df.select(concat_ws("|", *_format_fields(report_df)).alias("line"))


def parse_report_lines(lines_df: DataFrame, num_routes: int = 10) -> DataFrame:
    """Replace the `line` column with typed report columns, dropping malformed lines.

    Legacy files use "," as the delimiter instead of "|", and some mix both within a line.
    """
    start_column, end_column, *cell_columns, delay_column = report_fields(num_routes)
    # Wrap the split in a generator (explode) so it runs once instead of in each downstream predicate.
    split_df = lines_df.selectExpr(
        "*", "explode(array(split(replace(line, '|', ','), ','))) AS fields"
    )
    parsed_df = split_df.filter(f"size(fields) = {len(cell_columns) + 3}").select(
        *(name for name in lines_df.columns if name != "line"),
        parse_timestamp("get(fields, 0)", ANY_FRACTION).alias(start_column),
        parse_timestamp("get(fields, 1)", ANY_FRACTION).alias(end_column),
        *(
            expr(
                f"if(fields[{index}] IN ('', '{NULL_VALUE}'), NULL, fields[{index}]) AS {name}"
            )
            for index, name in enumerate(cell_columns, start=2)
        ),
        parse_integer(f"get(fields, {len(cell_columns) + 2})").alias(delay_column),
    )
    return parsed_df.dropna(subset=[start_column, end_column, delay_column])


def write_report_text(report_df: DataFrame, path: str) -> None:
    """Write one text line per report, overwriting the output directory."""
    format_report_lines(report_df).write.mode("overwrite").text(path)


def read_report_text(spark: SparkSession, path: str, num_routes: int = 10) -> DataFrame:
    """Read reports of any format version from a directory of text files."""
    return parse_report_lines(spark.read.text(path).toDF("line"), num_routes)


def write_report(report_df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write reports as CSV with a header; `mode="append"` keeps existing reports.

    Spark's built-in append would also commit files left uncommitted by a killed job, duplicating
    their rows on a rerun. New files are therefore staged in a hidden subdirectory and moved into place.
    """
    spark = report_df.sparkSession
    writer = report_df.select(*_format_fields(report_df)).write.options(
        **REPORT_CSV_OPTIONS
    )
    if mode != "append":
        writer.csv(path, mode=mode)
        return
    with temporary_folder(spark, "_draft", parent=path) as staging_path:
        writer.csv(staging_path, mode="append")
        staging_dir = Folder(spark, staging_path)
        for name in staging_dir.names():
            staging_dir.move(name, into=path)


def read_report(
    spark: SparkSession, path: str, fields: dict[str, str] | None = None
) -> DataFrame:
    """Read reports from a CSV directory, or return an empty DataFrame if none have been written."""
    fields = fields or report_fields()
    if not Folder(spark, path).names():
        return empty_table(spark, fields)
    return spark.read.options(**REPORT_CSV_OPTIONS).csv(path, schema=to_ddl(fields))


def write_route_list(ranked_df: DataFrame, path: str) -> None:
    """Overwrite a directory with a single headerless CSV file of routes sorted by rank."""
    ranked_df.coalesce(1).sortWithinPartitions("route_rank").write.csv(
        path, mode="overwrite"
    )


def read_route_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the ranked routes written by `write_route_list`."""
    return spark.read.csv(path, schema=ROUTE_LIST_SCHEMA)
