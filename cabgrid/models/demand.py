"""Forecast one day's hourly trip counts on the most frequent routes from historical data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.functions.cells import cell_name
from cabgrid.functions.numbers import double_sql
from cabgrid.operators.joins import with_join_hint, estimate_row_bytes
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    route_sort_order,
    name_routes,
    route_aggregates,
)
from cabgrid.sources.scratch import checkpoint

HALF_LIFE_DAYS = 14
# Weight of weekend data when forecasting a weekday, and vice versa.
OTHER_DAY_TYPE_WEIGHT = 0.05
# Prior strength: at this many trips, a route-hour's history and the fleet's hourly profile have equal weight.
PRIOR_TRIPS = 100


def forecast_route_demand(
    routed_trips: DataFrame, day: date, num_routes: int = 100
) -> DataFrame:
    """Return hourly `forecast_trips` and `actual_trips` for `day` on the historically busiest routes.

    The forecast is a weighted mean of all earlier days, favouring recent days of the same type (weekday
    or weekend). Hourly route counts are noisy, so they are shrunk towards the route's daily volume times
    the combined hourly profile of the selected routes. Trips on or after `day` do not affect the forecast.
    """
    trips_with_age = routed_trips.selectExpr(
        "*", f"datediff(DATE '{day}', date(dropoff_datetime)) AS age"
    )
    top_routes = checkpoint(
        _get_top_routes(trips_with_age.filter("age > 0"), num_routes)
    )
    counts = checkpoint(
        trips_with_age.filter("age >= 0")
        .join(
            with_join_hint(
                top_routes, num_routes * estimate_row_bytes(len(ROUTE_ID_COLUMNS))
            ),
            list(ROUTE_ID_COLUMNS),
        )
        .groupBy(*ROUTE_ID_COLUMNS, expr("hour(dropoff_datetime) AS hour"), "age")
        .agg(expr("count(*) AS trips"))
    )
    weight = _day_weight_sql(day)
    total_weight = (
        counts.select("age").distinct().agg(expr(f"sum({weight})")).first()[0] or 1.0
    )

    hour_spine = top_routes.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour", "0 AS age", "0L AS trips"
    )
    hourly_counts = (
        counts.union(hour_spine)
        .groupBy(*ROUTE_ID_COLUMNS, "hour")
        .agg(
            expr("sum(if(age = 0, trips, 0)) AS actual_trips"),
            expr(f"sum(trips * {weight}) AS seen"),
        )
    )
    smoothed_count = f"expected * (seen + {PRIOR_TRIPS}) / (expected + {PRIOR_TRIPS})"
    return name_routes(_with_expected(hourly_counts)).selectExpr(
        *ROUTE_COLUMNS,
        f"TIMESTAMP_NTZ '{day}' + INTERVAL 1 HOUR * hour AS hour_start",
        "actual_trips",
        f"{smoothed_count} / {double_sql(total_weight)} AS forecast_trips",
    )


def _get_top_routes(routed_trips: DataFrame, num_routes: int) -> DataFrame:
    counts = routed_trips.groupBy(*ROUTE_ID_COLUMNS).agg(*route_aggregates())
    sort_order = route_sort_order([cell_name(cell) for cell in ROUTE_ID_COLUMNS])
    return counts.orderBy(sort_order).limit(num_routes).select(*ROUTE_ID_COLUMNS)


def _day_weight_sql(day: date) -> str:
    """Build SQL that weights the date `age` days before `day` by exponential decay and day type."""
    is_same_day_type = f"(pmod({day.weekday()} - age, 7) >= 5) = {day.weekday() >= 5}"
    return f"if(age = 0, 0, pow(0.5, age / {HALF_LIFE_DAYS}) * if({is_same_day_type}, 1, {OTHER_DAY_TYPE_WEIGHT}))"


def _with_expected(hourly_counts: DataFrame) -> DataFrame:
    """Add `expected`: each route's total `seen`, distributed by the combined hourly profile of all routes."""
    route_window = f"OVER (PARTITION BY {', '.join(ROUTE_ID_COLUMNS)})"
    with_fleet_totals = hourly_counts.selectExpr(
        "*", "sum(seen) OVER (PARTITION BY hour) AS fleet"
    )
    expected = (
        f"sum(seen) {route_window} * try_divide(fleet, sum(fleet) {route_window})"
    )
    return with_fleet_totals.selectExpr("*", f"coalesce({expected}, 0) AS expected")
