"""Strict parsers for string fields. Malformed input returns null or false instead of raising an error.

Spark's casts trim whitespace and accept many formats, so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INTEGER_PATTERN = "[+-]?[0-9]++"
_DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?|NaN"
_QUOTED_FIELD_PATTERN = '(?<![^,])"[^"]*+(?:""[^"]*+)*+"'

# Patterns for the fractional seconds of a timestamp.
NO_FRACTION = ""
MILLISECONDS = "[.][0-9]{3}"
ANY_FRACTION = "(?:[.][0-9]++)?"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def parse_timestamp(expr: str, fraction_pattern: str = NO_FRACTION) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp followed by `fraction_pattern`; null if invalid."""
    matches_format = _full_match_sql(expr, _TIMESTAMP_PATTERN + fraction_pattern)
    return F.expr(f"if({matches_format}, try_cast({expr} AS timestamp_ntz), NULL)")


def parse_integer(expr: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; null if it is malformed or overflows `data_type`."""
    return F.expr(
        f"if({_full_match_sql(expr, _INTEGER_PATTERN)}, try_cast({expr} AS {data_type}), NULL)"
    )


def parse_as(expr: str, data_type: str) -> Column:
    """Parse a string as `data_type`; null exactly when the input is null or fails `is_parsable_as`."""
    if data_type == "string":
        return F.expr(expr)
    if data_type == "double":
        return F.expr(
            f"if({_full_match_sql(expr, _DECIMAL_PATTERN)}, try_cast({expr} AS double), NULL)"
        )
    if data_type == "timestamp_ntz":
        return parse_timestamp(expr)
    return parse_integer(expr, data_type)


def is_parsable_as(expr: str, data_type: str) -> Column:
    """Check whether a non-null string can be parsed as the SQL type `data_type`."""
    if data_type == "string":
        return lit(True)
    if data_type == "double":
        return F.expr(_full_match_sql(expr, _DECIMAL_PATTERN))
    return isnotnull(parse_as(expr, data_type))


def csv_field_count(line: str) -> Column:
    """Count the fields in a CSV line, ignoring quoted commas; 0 if the line is blank."""
    unquoted = f"""if(contains({line}, '"'), regexp_replace({line}, r'{_QUOTED_FIELD_PATTERN}', ''), {line})"""
    return F.expr(f"if(trim({line}) = '', 0, size(split({unquoted}, ',')))")
