"""Expressions on doubles that may be null, NaN or infinite."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from cabgrid.schema import CHARGE_COLUMNS

HALF_CENT = 0.005
EARTH_RADIUS_MILES = 3958.8


def double_sql(value: float) -> str:
    """SQL text for exactly this double; a plain decimal literal would be read as DECIMAL."""
    return f"({float(value)!r}D)"


def double_array_sql(values: Iterable[float]) -> str:
    """SQL text for an array of exactly these doubles."""
    return f"array({', '.join(map(double_sql, values))})"


def all_finite(*columns: str) -> Column:
    """True where none of the columns is null, NaN or infinite; never null."""
    tests = " AND ".join(f"abs({name}) < double('inf')" for name in columns)
    return expr(f"coalesce({tests}, false)")


def to_cents(dollars: str) -> Column:
    """Dollars as whole cents, halves up.

    The nudge keeps amounts such as 1.005, whose double lies just below the half, rounding up.
    """
    return expr(f"floor({dollars} * 100 + 0.5000001D)")


def total_amount_discrepancy() -> Column:
    """How far `total_amount` is from the sum of the charges; null unless all six are finite."""
    gap = expr(f"abs(total_amount - ({' + '.join(CHARGE_COLUMNS)}))")
    return when(all_finite(*CHARGE_COLUMNS, "total_amount"), gap)


def haversine_miles() -> Column:
    """Great-circle distance between a trip's two points, by the haversine formula."""
    haversine = """
        pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
          * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)"""
    return expr(f"2 * {double_sql(EARTH_RADIUS_MILES)} * asin(sqrt({haversine}))")
