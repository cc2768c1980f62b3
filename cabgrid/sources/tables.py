"""Parquet tables stored at `<data_dir>/<table_name>.parquet`, as a single file or a directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabgrid.schema import TABLE_FIELDS, to_ddl

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 64 * 2**30
# Predicate pushdown skips row groups using min/max statistics. Dictionary filtering never prunes any
# additional trip row groups, and it doubles scan time because the coordinates have high cardinality.
PARQUET_READ_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table using its schema from `TABLE_FIELDS`."""
    reader = spark.read.schema(to_ddl(TABLE_FIELDS[table_name])).options(
        **PARQUET_READ_OPTIONS
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options, **PARQUET_READ_OPTIONS)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. The path is a glob pattern so that it can also match a single file."""
    return stream_parquet(
        spark, f"{data_dir}/{{{table_name}.parquet}}", to_ddl(TABLE_FIELDS[table_name])
    )


def conform_to_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select exactly the given fields and cast them to their types, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in fields.items()
        )
    )


def empty_table(spark: SparkSession, fields: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    select_list = ", ".join(
        f"cast(NULL AS {data_type}) AS {name}" for name, data_type in fields.items()
    )
    return spark.sql(f"SELECT {select_list} WHERE false")
