"""Pre-aggregate trips into training data for multiple models in a single scan."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr, inline, lit, struct, when

from cabgrid.operators.codegen import break_codegen_stage
from cabgrid.sources.scratch import checkpoint


@dataclass(frozen=True)
class Summary:
    """Aggregation spec with SQL expressions for the integer grouping keys and the values to average.

    `prepare` adds the columns these expressions need and a `takes_part` flag marking the trips to include.
    """

    prepare: Callable[[DataFrame], DataFrame]
    keys: Mapping[str, str]
    means: Mapping[str, str] = field(default_factory=dict)


def summarise(trips: DataFrame, *summaries: Summary) -> list[DataFrame]:
    """Return one DataFrame per summary with its grouping keys, means and `trips` count."""
    key_count = max(len(summary.keys) for summary in summaries)
    mean_count = max(len(summary.means) for summary in summaries)
    key_columns = [f"key_{i}" for i in range(key_count)]
    mean_columns = [f"mean_{i}" for i in range(mean_count)]
    df = break_codegen_stage(trips)
    entry_columns = [f"entry_{i}" for i in range(len(summaries))]
    for index, summary in enumerate(summaries):
        struct_fields = (
            *_pad_columns(summary.keys, key_columns, "long"),
            *_pad_columns(summary.means, mean_columns, "double"),
        )
        entry = when(
            col("takes_part"), struct(lit(index).alias("summary"), *struct_fields)
        )
        df = summary.prepare(df).withColumn(entry_columns[index], entry)
    aggregates = checkpoint(
        df.select(inline(array(*entry_columns)))
        .groupBy("summary", *key_columns)
        .agg(
            expr("count(*) AS trips"),
            *(avg(column).alias(column) for column in mean_columns),
        )
    )
    return [
        aggregates.filter(col("summary") == index)
        .select(
            *key_columns[: len(summary.keys)],
            *mean_columns[: len(summary.means)],
            "trips",
        )
        .toDF(*summary.keys, *summary.means, "trips")
        for index, summary in enumerate(summaries)
    ]


def _pad_columns(
    expressions: Mapping[str, str], names: list[str], data_type: str
) -> list[Column]:
    """Cast and alias expressions to the schema shared by all summaries, padding unused columns with nulls."""
    values = iter(expressions.values())
    return [expr(next(values, "NULL")).cast(data_type).alias(name) for name in names]
