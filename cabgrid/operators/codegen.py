"""Helpers that keep whole-stage codegen methods small enough for JIT compilation."""

from pyspark.sql import DataFrame


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without merging any partitions.

    Spark fuses all operators between two shuffles into one method. The JIT compiler optimises large
    methods late and poorly, and skips those over 8 KB, which then run about ten times slower.
    """
    return df.coalesce(2**31 - 1)
