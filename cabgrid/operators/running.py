"""Running aggregates and sessionisation for skewed keys that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabgrid.functions.times import floor_to


def _running_window_sql(keys: Sequence[str], order: str, inclusive: bool) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
    return f"({partition_clause} ORDER BY {order} NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block_size: int,
    aggregates: Mapping[str, tuple[str, str]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates, given as `{new_column: ("sum" | "max" | "min", column)}`.

    `order` must be a non-null integer column that is unique within each key. With `inclusive=False`
    the window frame excludes the current row, so the first row of each key gets null.

    A plain window would sort all rows of a key in one task. Instead, rows are partitioned into blocks
    spanning `block_size` units of `order`. Only the block totals are accumulated per key; each block
    is then seeded with one extra row holding the aggregate of all preceding blocks.
    """
    blocks = df.withColumn("_block", floor_to(order, block_size))
    # Reference the same columns in both union branches so that Spark reuses the shuffle exchange.
    passthrough_cols = (
        expr(f"first({name}) AS {name}")
        for name in df.columns
        if name not in (*keys, order)
    )
    block_totals = blocks.groupBy(*keys, "_block").agg(
        *(
            expr(f"{agg_func}({column}) AS {name}")
            for name, (agg_func, column) in aggregates.items()
        ),
        *passthrough_cols,
    )

    def accumulate(input_df: DataFrame, window_sql: str) -> DataFrame:
        return input_df.withColumns(
            {
                name: expr(f"{agg_func}({name}) OVER {window_sql}")
                for name, (agg_func, _) in aggregates.items()
            }
        )

    seed_rows = accumulate(
        block_totals, _running_window_sql(keys, "_block", inclusive=False)
    )
    data_rows = blocks.withColumns(
        {name: expr(column) for name, (_, column) in aggregates.items()}
    )
    seeded = data_rows.unionByName(seed_rows, allowMissingColumns=True)
    result = accumulate(
        seeded, _running_window_sql([*keys, "_block"], order, inclusive)
    )
    return result.filter(f"{order} IS NOT NULL").drop("_block")


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: int
) -> DataFrame:
    """Add `session_start`. An interval starts a new session if all earlier ones ended more than `gap` before it.

    All intervals of a key are processed in one task, so callers should first merge them per fixed time
    bucket. The row count then depends on the time range covered rather than on trip volume.
    """
    max_previous_end = (
        f"max({end_col}) OVER {_running_window_sql(keys, start_col, inclusive=False)}"
    )
    marked = intervals.withColumn(
        "_opens",
        expr(f"if({start_col} <= {max_previous_end} + {gap}, NULL, {start_col})"),
    )
    session_start = F.max("_opens").over(Window.partitionBy(*keys).orderBy(start_col))
    return marked.withColumn("session_start", session_start).drop("_opens")
