"""Read and write trip records as CSV files, tables of raw CSV lines and Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_csv,
    inline,
    lit,
    struct,
)

from cabgrid.functions.parsing import parse_as
from cabgrid.functions.times import from_micros
from cabgrid.schema import (
    BOX_SCHEMA,
    REQUIRED_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_SCHEMA,
    to_ddl,
)
from cabgrid.sources.tables import BATCH_BYTES, PARQUET_READ_OPTIONS

RAW_TRIPS_VIEW = "raw_trips"
TRIP_TEXT_SCHEMA = to_ddl(dict.fromkeys(TRIP_COLUMNS, "string"))

# Parser options for depot CSV lines. Missing fields become null and extra ones are ignored.
DEPOT_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "maxColumns": "1000000"}
# Unlike depot files, exports support fractional seconds and line breaks inside string fields.
EXPORT_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
}
# Multiline CSV is not splittable, so export files are capped at about 100 MB.
EXPORT_FILE_ROWS = 500_000


def read_trips(
    spark: SparkSession, path: str | list[str], file_format: str = "csv"
) -> DataFrame:
    """Read raw trips from headerless CSV, or from a typed format such as Parquet or ORC."""
    if file_format == "csv":
        return _parse_trips(_extract_lines(spark.read.text(path, lineSep="\n")))
    trips = spark.read.load(path, format=file_format, **PARQUET_READ_OPTIONS)
    return trips.withColumns(
        {name: expr(f"cast({name} AS timestamp_ntz)") for name in TIME_COLUMNS}
    )


def read_trips_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read exported trips with schema inference, assigning column names by position.

    Inference requires a second pass. Timestamps are parsed in UTC to avoid daylight saving gaps.
    Missing columns are filled with nulls of the type declared in the trip schema.
    """
    inferred_df = spark.read.options(**EXPORT_CSV_OPTIONS, timeZone="UTC").csv(
        path, inferSchema=True
    )
    columns = {name: lit(None).cast(dtype) for name, dtype in TRIP_FIELDS.items()}
    for name, (source_name, dtype) in zip(TRIP_COLUMNS, inferred_df.dtypes):
        columns[name] = (
            from_micros(f"unix_micros({source_name})")
            if dtype == "timestamp"
            else col(source_name)
        )
    return inferred_df.select(*(column.alias(name) for name, column in columns.items()))


def stream_trips(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw trips from a directory of headerless CSV files."""
    return _parse_trips(stream_lines(spark, path))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from a directory of text files, with a null `line_id`."""
    return _extract_lines(
        spark.readStream.options(maxBytesPerTrigger=BATCH_BYTES).text(
            path, lineSep="\n"
        )
    )


def _extract_lines(text_df: DataFrame) -> DataFrame:
    """Convert LF-delimited text to `line_id` and `line` columns, stripping one trailing CR to handle CRLF."""
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return text_df.selectExpr("bigint(NULL) AS line_id", line_expr)


def _parse_trips(lines: DataFrame) -> DataFrame:
    """Parse each line into a trip, skipping lines that are empty or contain only spaces."""
    return parse_lines(lines.filter("trim(line) != ''")).selectExpr(*TRIP_COLUMNS)


def register_trips(trips: DataFrame, view: str = RAW_TRIPS_VIEW) -> DataFrame:
    """Register trips as a temporary view and return the view as a DataFrame."""
    trips.createOrReplaceTempView(view)
    return trips.sparkSession.table(view)


def write_trip_export(trips: DataFrame, path: str, single_file: bool = False) -> None:
    """Write trips as headerless CSV, overwriting `path`. With `single_file`, the write runs in one task."""
    export_df = trips.select(*TRIP_COLUMNS).withColumns(
        {name: expr(f"string({name})") for name in TIME_COLUMNS}
    )
    if single_file:
        writer = export_df.repartition(1).write.option("maxRecordsPerFile", 0)
    else:
        writer = export_df.write.option("maxRecordsPerFile", EXPORT_FILE_ROWS)
    writer.options(**EXPORT_CSV_OPTIONS).csv(path, mode="overwrite")


def read_trip_export(spark: SparkSession, path: str) -> DataFrame:
    """Read trips written by `write_trip_export`. Values round-trip, except that empty strings become null."""
    return spark.read.options(**EXPORT_CSV_OPTIONS).csv(path, schema=TRIP_SCHEMA)


def split_lines(lines: DataFrame) -> DataFrame:
    """Split the CSV in the `line` column and add its fields as string columns.

    The generator prevents the optimizer from duplicating `from_csv` in every downstream filter predicate.
    """
    return lines.select(
        "*", inline(array(from_csv("line", TRIP_TEXT_SCHEMA, DEPOT_CSV_OPTIONS)))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed columns parsed from `line`. Shared by the file, stream and raw-line table sources.

    A field is null unless it strictly matches its type's format. Cleaning checks the required fields
    repeatedly, so they are parsed once behind a generator; other fields are parsed only if used.
    """
    typed_columns = {name: parse_as(name, dtype) for name, dtype in TRIP_FIELDS.items()}
    required_struct = explode(
        array(struct(*(typed_columns[name].alias(name) for name in REQUIRED_COLUMNS)))
    )
    output_columns = typed_columns | {
        name: col(f"tested.{name}") for name in REQUIRED_COLUMNS
    }
    return (
        split_lines(lines)
        .withColumn("tested", required_struct)
        .withColumns(output_columns)
        .drop("tested")
    )


def unpack_lines(lines: DataFrame, path: str) -> str:
    """Write a table of raw lines to a new directory as text files and return its path.

    Using CRLF as the separator lets lines that end in a carriage return round-trip unchanged.
    """
    lines.select("line").write.text(path, lineSep="\r\n")
    return path


def read_box_map(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read bounding boxes from CSV with columns box_id, district, west, east, south, north."""
    return spark.read.csv(path, schema=BOX_SCHEMA, header=header, escape='"')
