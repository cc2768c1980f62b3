"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabgrid.schema import TABLE_FIELDS


def connect(
    data_dir: str, tables: Iterable[str] = TABLE_FIELDS
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the named Parquet tables found in `data_dir`."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLE_FIELDS) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with connect(data_dir, tables) as connection:
        return pa.table(connection.sql(sql))


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors do not affect the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-10,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            mismatch_index = int(matches.argmin())
            raise AssertionError(
                f"{field.name} differs: {actual.take([mismatch_index]).to_pylist()} "
                f"instead of {expected.take([mismatch_index]).to_pylist()}"
            )
