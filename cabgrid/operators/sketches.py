"""Approximate aggregations with bounded error, which shuffle mergeable sketches instead of trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from cabgrid.functions.cells import cell_name
from cabgrid.functions.numbers import all_finite
from cabgrid.schema import COORDINATE_COLUMNS

# Number of intermediate tasks that merge per-partition sketches before the final single-task merge.
NUM_MERGE_TASKS = 512
# 2 ** 15 HyperLogLog registers give a standard error of 0.6 percent in 32 KB.
DISTINCT_PRECISION = 15


def find_frequent_point_routes(
    clean_trips: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the point-to-point routes that account for at least `min_share` of trips, with their counts.

    Nearly every such route is unique, so a plain count would shuffle the whole table. Instead, a
    frequent-items sketch selects candidates. Its error stays below a fifth of `min_share`, so there
    are no false negatives. A second pass computes exact counts for the candidates only.
    """
    max_items_tracked = int(16 / min_share)
    num_candidates = int(2 / min_share)
    hashed = clean_trips.withColumn("route_hash", xxhash64(*COORDINATE_COLUMNS))
    merged_sketch = (
        hashed.withColumn("task", spark_partition_id() % NUM_MERGE_TASKS)
        .groupBy("task")
        .agg(
            expr(f"approx_top_k_accumulate(route_hash, {max_items_tracked}) AS sketch"),
            expr("count(*) AS trips"),
        )
        # Group by a constant instead of aggregating globally: Spark cannot combine an empty set of these sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(trips) AS trips"),
        )
    )
    summary = merged_sketch.selectExpr(
        "trips", f"approx_top_k_estimate(sketch, {num_candidates}).item"
    ).first()
    total_trips, candidate_hashes = summary or (0, [])
    return (
        hashed.filter(
            f"route_hash IN ({', '.join(map(str, candidate_hashes)) or 'NULL'})"
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(expr("count(*) AS estimated_trips"))
        .filter(f"estimated_trips >= {min_share} * {total_trips}")
    )


def estimate_daily_distinct_counts(
    clean_trips: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct point-to-point routes and cabs per dropoff date and over its trailing window.

    One HyperLogLog sketch is built per date and metric; trailing counts come from unions of those sketches.
    """
    hashes = {
        "routes": xxhash64(*COORDINATE_COLUMNS),
        "cabs": when(isnotnull("medallion"), xxhash64("medallion")),
    }
    daily_sketches = clean_trips.groupBy(
        expr("date(dropoff_datetime) AS sketch_date")
    ).agg(
        *(
            hll_sketch_agg(value, DISTINCT_PRECISION).alias(name)
            for name, value in hashes.items()
        )
    )

    def build_estimate_sql(sketch_col: str, condition: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg({sketch_col}) FILTER (WHERE {condition}))"

    estimates = (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        )
        .groupBy(expr("date_add(sketch_date, age) AS dropoff_date"))
        .agg(
            *(
                expr(f"{build_estimate_sql(name, 'age = 0')} AS {name}")
                for name in hashes
            ),
            *(
                expr(
                    f"{build_estimate_sql(name, 'true')} AS {name}_{trailing_days}_days"
                )
                for name in hashes
            ),
            expr("min(age) = 0 AS has_trips"),
        )
    )
    return estimates.filter("has_trips").drop("has_trips")


def estimate_cell_fare_quantiles(
    routed: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th fare percentiles per start cell, within a relative `rank_error`."""
    percentiles = (5, 50, 95)
    fare_quantiles = percentile_approx(
        "fare_amount",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    trips_with_fare = routed.filter(all_finite("fare_amount"))
    cell_stats = trips_with_fare.groupBy("start_id").agg(
        expr("count(*) AS trips"), fare_quantiles.alias("fares")
    )
    return cell_stats.withColumn("start_cell", cell_name("start_id")).selectExpr(
        "start_cell",
        "trips",
        *(
            f"fares[{index}] AS fare_p{percentile:02d}"
            for index, percentile in enumerate(percentiles)
        ),
    )
