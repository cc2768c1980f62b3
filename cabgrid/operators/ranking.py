"""Top-N ranking that avoids sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    partition_by: Sequence[str] = (),
    rank_col: str = "route_rank",
) -> DataFrame:
    """Return the top `limit` rows per `partition_by` group, or overall, with a 1-based rank in `rank_col`.

    Spark plans the rank filter as a partial limit before the shuffle, so each task emits at most
    `limit` rows per group. `order_by` must break all ties.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")
