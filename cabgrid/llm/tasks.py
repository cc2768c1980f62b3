"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabgrid.llm.texts import prefix_sums
from cabgrid.sources.files import Folder
from cabgrid.sources.scratch import new_scratch_path

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Sized so that the arrays derived from one slice of text fit in a CPU core's cache.
SLICE_BYTES = 2**19

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was already imported from an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = new_scratch_path(spark, "code")
    archive_name = f"{package_dir.name}-workers.zip"
    Folder(spark, folder).publish(archive_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder}/{archive_name}")
    _applications_with_library.add(sc.applicationId)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole texts that start within `slice_bytes` of each other."""
    offsets = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // slice_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def as_columns(names: Sequence[str], rows: Sequence[tuple]) -> Columns:
    """Transpose row tuples into a mapping of column name to values."""
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def _prepare_arrow_schema(schema_ddl: str) -> pa.Schema:
    ship_library(SparkSession.active())
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def map_texts(
    func: Callable[..., Columns], schema_ddl: str, text_col: Column, *other_cols: Column
) -> Column:
    """Apply `func` to slices of `text_col` (as binary) and `other_cols`, returning a `schema_ddl` struct."""
    schema = _prepare_arrow_schema(schema_ddl)

    def map_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in slice_by_bytes(arrays[0])
        )
        structs = [
            _to_record_batch(columns, schema).to_struct_array() for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(map_batch, StructType.fromDDL(schema_ddl)).asNondeterministic()(
        text_col.cast("binary"), *other_cols
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's batches through a function that yields columns."""
    schema = _prepare_arrow_schema(schema_ddl)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[..., Columns],
    schema_ddl: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to each group's Arrow table, cogrouped with `beside` if given. Group size must be bounded."""
    schema = _prepare_arrow_schema(schema_ddl)

    def map_group(*tables: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(*tables), schema))

    if beside is None:
        return df.groupBy(key).applyInArrow(lambda table: map_group(table), schema_ddl)
    return (
        df.groupBy(key)
        .cogroup(beside.groupBy(key))
        .applyInArrow(lambda left, right: map_group(left, right), schema_ddl)
    )
