"""Exact order statistics per group, without collecting or sorting any group's rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabgrid.operators.joins import broadcast_if_small
from cabgrid.sources.scratch import checkpoint

# Histogram buckets per unit of log(1 + value). Whole seconds up to four hours and whole cents up to
# 160 dollars each get their own bucket, so such data needs no second pass.
NUM_BUCKETS = 16_384


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute the non-null count `n`, the values at the given positions, and optional sums per key.

    `positions` maps output columns to zero-based positions in ascending order, written as SQL
    expressions over `n`: `{"median": "(n - 1) div 2"}`. `sums` maps output columns to SQL expressions
    summed over all rows. Keys must be non-null. Values must be finite or null; nulls are ignored.

    The first pass builds a log-scale histogram and finds the bucket containing each position. A
    position is resolved if its bucket has one distinct value or it is first or last in the bucket.
    A second pass searches only the unresolved buckets.
    """
    sums = sums or {}
    bucketed = df.withColumn(
        "band",
        F.expr(f"floor(signum({value_col}) * log1p(abs({value_col})) * {num_buckets})"),
    )
    position_buckets = checkpoint(
        _locate_position_buckets(bucketed, keys, value_col, positions, sums)
    )
    result = position_buckets.selectExpr(
        *keys, "n", *sums, *(f"{name}.known AS {name}" for name in positions)
    )

    unresolved_buckets = (
        position_buckets.unpivot(list(keys), list(positions), "statistic", "place")
        .filter("place IS NOT NULL AND place.known IS NULL")
        .select(*keys, "statistic", "place.band", "place.offset")
    )
    if unresolved_buckets.isEmpty():
        return result
    resolved = _search_buckets(
        bucketed, unresolved_buckets, keys, value_col, list(positions)
    )
    return result.join(resolved, list(keys), "left").selectExpr(
        *keys,
        "n",
        *sums,
        *(f"coalesce({name}, found_{name}) AS {name}" for name in positions),
    )


def _locate_position_buckets(
    bucketed: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Find each position's bucket (`band`), `offset` within it, and value if resolved (`known`), per key."""
    histogram = bucketed.groupBy(*keys, "band").agg(
        F.expr(f"count({value_col}) AS size"),
        F.expr(f"min({value_col}) AS low"),
        F.expr(f"max({value_col}) AS high"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
    )
    window_spec = Window.partitionBy(*keys).orderBy("band")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "through": F.sum("size").over(running_frame),
            "n": F.sum("size").over(full_frame),
        }
    )

    def build_lookup_sql(position: str) -> str:
        offset = f"(({position}) - (through - size))"
        known_value = f"CASE WHEN {offset} = 0 OR low = high THEN low WHEN {offset} = size - 1 THEN high END"
        bucket_struct = f"struct(band, {offset} AS offset, {known_value} AS known)"
        return (
            f"first({bucket_struct}) FILTER (WHERE {offset} >= 0 AND {offset} < size)"
        )

    return cumulative.groupBy(*keys).agg(
        F.expr("sum(size) AS n"),
        *(F.expr(f"sum({name}) AS {name}") for name in sums),
        *(
            F.expr(f"{build_lookup_sql(position)} AS {name}")
            for name, position in positions.items()
        ),
    )


def _search_buckets(
    bucketed: DataFrame,
    unresolved_buckets: DataFrame,
    keys: Sequence[str],
    value_col: str,
    stat_names: Sequence[str],
) -> DataFrame:
    """Search the unresolved buckets and return each position's value as `found_<name>`, per key."""
    counts = (
        bucketed.join(broadcast_if_small(unresolved_buckets), [*keys, "band"])
        .groupBy(*keys, "statistic", "offset", value_col)
        .agg(F.expr("count(*) AS size"))
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "statistic").orderBy(value_col)
    )
    candidates = counts.withColumn("through", cumulative_count).filter(
        "through > offset"
    )
    return candidates.groupBy(*keys).agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE statistic = '{name}') AS found_{name}"
            )
            for name in stat_names
        )
    )


def percentile_positions(name: str, percent: int) -> dict[str, str]:
    """Return SQL for the positions `<name>_below` and `<name>_above` that bound a continuous percentile."""
    return {
        f"{name}_below": f"(n - 1) * {percent} div 100",
        f"{name}_above": f"((n - 1) * {percent} + 99) div 100",
    }


def interpolated_percentile_sql(name: str, percent: int) -> str:
    """Return SQL that linearly interpolates a percentile between the values at `percentile_positions`."""
    return f"{name}_below + ({name}_above - {name}_below) * ((n - 1) * {percent} % 100) / 100"
