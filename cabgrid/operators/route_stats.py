"""Route statistics over the full history: by origin, hour of week, revenue, direction, scale and travel time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, hour, lit, row_number, weekday

from cabgrid.functions.cells import parent_cell
from cabgrid.functions.numbers import to_cents
from cabgrid.operators.measures import with_seconds
from cabgrid.operators.quantiles import (
    interpolated_percentile_sql,
    percentile_positions,
    compute_order_statistics,
)
from cabgrid.operators.ranking import get_top_n
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    route_sort_order,
    count_routes,
    route_merge_aggregates,
    name_routes,
    rank_routes,
    route_aggregates,
)

CARD_PAYMENT = "CRD"
# Totals at or above this dollar amount are meter errors and would dominate any sum.
TOTAL_AMOUNT_LIMIT = 1_000_000


def _rank_with_total(
    counts: DataFrame, partition_cols: Sequence[str], value_expr: str, limit: int
) -> DataFrame:
    """Return the top routes per group, with `group_trips` as the sum of `value_expr` over the whole group."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(*route_sort_order())
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "route_rank": row_number().over(rank_window),
        "group_trips": F.sum(expr(value_expr)).over(total_window),
    }
    return counts.withColumns(columns).filter(f"route_rank <= {limit}")


def top_destinations(routed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent destinations per start cell, with their share of that cell's trips.

    Routes are aggregated first, so each window partition has at most one row per grid cell.
    """
    ranked = _rank_with_total(count_routes(routed), ["start_cell"], "trips", limit)
    return ranked.selectExpr(
        "start_cell", "route_rank", "end_cell", "trips", "trips / group_trips AS share"
    )


def get_weekly_top_routes(routed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent routes per weekday (1 is Monday) and pickup hour, with their share of trips.

    Each hour's routes are first ranked and summed per start cell. The final window partition then has
    at most `limit` rows per grid cell, and the totals do not require a second scan of the trips.
    """
    hour_keys = ["weekday", "hour_of_day"]
    trips_with_hour = routed.withColumns(
        {
            "weekday": weekday("pickup_datetime") + 1,
            "hour_of_day": hour("pickup_datetime"),
        }
    )
    top_per_cell = _rank_with_total(
        count_routes(trips_with_hour, hour_keys),
        [*hour_keys, "start_cell"],
        "trips",
        limit,
    )
    ranked = _rank_with_total(
        top_per_cell, hour_keys, "if(route_rank = 1, group_trips, 0)", limit
    )
    return ranked.selectExpr(
        *hour_keys,
        "route_rank",
        *ROUTE_COLUMNS,
        "trips",
        "trips / group_trips AS share",
    )


def get_top_earning_routes(routed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-revenue routes per dropoff date, using integer cents so that sums are exact."""
    daily_revenue = (
        routed.filter(f"total_amount < {TOTAL_AMOUNT_LIMIT}")
        .withColumn("cents", to_cents("total_amount"))
        .groupBy(expr("date(dropoff_datetime) AS dropoff_date"), *ROUTE_ID_COLUMNS)
        .agg(
            expr("count(*) AS trips"),
            expr("sum(cents) AS revenue_cents"),
            expr(
                f"sum(if(upper(trim(payment_type)) = '{CARD_PAYMENT}', cents, 0)) AS card_cents"
            ),
        )
    )
    sort_order = [desc("revenue_cents"), *ROUTE_COLUMNS]
    ranked = get_top_n(
        name_routes(daily_revenue), sort_order, limit, ["dropoff_date"], "revenue_rank"
    )
    return ranked.select(
        "dropoff_date",
        "revenue_rank",
        *ROUTE_COLUMNS,
        "trips",
        "revenue_cents",
        "card_cents",
    )


def compute_direction_balance(routed: DataFrame) -> DataFrame:
    """Count trips in each direction per cell pair and compute their imbalance, from -1 to 1."""
    pair_counts = (
        routed.filter("start_id != end_id")
        .selectExpr(
            "least(start_id, end_id) AS low",
            "greatest(start_id, end_id) AS high",
            "start_id",
        )
        .groupBy("low", "high")
        .agg(
            expr("count_if(start_id = low) AS outward"),
            expr("count_if(start_id = high) AS back"),
        )
        .toDF(*ROUTE_ID_COLUMNS, "outward", "back")
    )
    canonical_pairs = name_routes(pair_counts).selectExpr(
        "least(start_cell, end_cell) AS cell_a",
        "greatest(start_cell, end_cell) AS cell_b",
        "if(start_cell < end_cell, outward, back) AS a_to_b",
        "if(start_cell < end_cell, back, outward) AS b_to_a",
    )
    return canonical_pairs.selectExpr(
        "*", "(a_to_b - b_to_a) / (a_to_b + b_to_a) AS imbalance"
    )


def get_top_routes_at_scales(
    routed: DataFrame, scale_factors: Sequence[int] = (1, 2, 4, 10), limit: int = 10
) -> DataFrame:
    """Return the most frequent routes with the cell width multiplied by each of `scale_factors`.

    Coarser cells are rolled up from the route counts, so the trips are scanned and counted only once.
    """
    counts = routed.groupBy(*ROUTE_ID_COLUMNS).agg(*route_aggregates())
    rolled_up = (
        counts.withColumn("factor", explode(lit(list(scale_factors))))
        .groupBy(
            "factor",
            *(
                parent_cell(id_col, "factor").alias(id_col)
                for id_col in ROUTE_ID_COLUMNS
            ),
        )
        .agg(*route_merge_aggregates())
    )
    ranked = rank_routes(name_routes(rolled_up), limit, ["factor"])
    return ranked.select("factor", "route_rank", *ROUTE_COLUMNS, "trips")


def compute_travel_times(routed: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of positive trip durations per route."""
    durations = with_seconds(routed).filter("seconds > 0")
    positions = {
        **percentile_positions("median", 50),
        **percentile_positions("p90", 90),
    }
    statistics = compute_order_statistics(
        durations, ROUTE_ID_COLUMNS, "seconds", positions, {"total": "seconds"}
    )
    return name_routes(statistics).selectExpr(
        *ROUTE_COLUMNS,
        "n AS trips",
        "total / n AS mean_seconds",
        f"{interpolated_percentile_sql('median', 50)} AS median_seconds",
        f"{interpolated_percentile_sql('p90', 90)} AS p90_seconds",
    )
