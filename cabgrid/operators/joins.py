"""Choose between broadcast and sort-merge joins based on measured data size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BROADCAST_LIMIT_SETTING = "spark.cabgrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if `size_bytes` is within the threshold, otherwise a sort-merge join.

    `size_bytes` is an upper bound on the size of `df`. In the sort-merge join, adaptive query
    execution splits skewed partitions.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return df.hint("broadcast" if size_bytes <= threshold else "merge")


def estimate_row_bytes(num_columns: int) -> int:
    """Estimate the in-memory size of a row with `num_columns` numeric or timestamp columns."""
    return 8 * (num_columns + 1)


def measure_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of numeric, timestamp and string data. Triggers a full scan of `df`."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size_sql = " + ".join([str(estimate_row_bytes(len(df.columns))), *string_sizes])
    return df.agg(expr(f"sum({row_size_sql})")).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure `df` and apply `with_join_hint`. Checkpoint `df` first if it is expensive to compute."""
    return with_join_hint(df, measure_bytes(df))
