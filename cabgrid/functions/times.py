"""Wall-clock time arithmetic that does not depend on the session time zone.

Operators bucket and compare timestamps as integer microseconds since 1970-01-01 00:00 wall-clock time;
such columns end in `_us`. Spark's `date_trunc` and `timestampdiff` convert through the session time zone,
and would shift timestamps that fall into a daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Given a timestamp and any format, `to_timestamp_ltz` and `to_timestamp_ntz` change its type and
# preserve the underlying microseconds. That adds no overhead, whereas subtracting or adding the epoch
# uses calendar arithmetic and takes about as long as reading and cleaning the trip.
_ANY_FORMAT = "'yyyy'"


def to_micros(timestamp: str) -> Column:
    """Convert a timestamp expression, with or without a time zone, to wall-clock microseconds."""
    return F.expr(
        f"unix_micros(to_timestamp_ltz(cast({timestamp} AS timestamp_ntz), {_ANY_FORMAT}))"
    )


def from_micros(micros: str) -> Column:
    """Convert an expression in wall-clock microseconds to `timestamp_ntz`."""
    return F.expr(f"to_timestamp_ntz(timestamp_micros({micros}), {_ANY_FORMAT})")


def datetime_to_micros(dt: datetime) -> int:
    """Convert a naive datetime to wall-clock microseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def floor_sql(expr: str, step: int) -> str:
    """Return SQL that rounds an integer expression down to a multiple of `step`."""
    return f"(({expr}) - pmod({expr}, {step}L))"


def floor_to(expr: str, step: int) -> Column:
    """Round an integer expression down to a multiple of `step`."""
    return F.expr(floor_sql(expr, step))


def timestamp_ntz_literal(dt: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal; `F.lit` alone would apply the system time zone."""
    return lit(dt and dt.isoformat(" ")).cast("timestamp_ntz")


def delay_seconds(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns, truncating each to the second first."""
    return floor(to_micros(end_col) / SECOND) - floor(to_micros(start_col) / SECOND)


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current wall-clock time in the session time zone."""
    return spark.sql("VALUES (localtimestamp())").first()[0]
