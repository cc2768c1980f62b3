"""Registry of the predefined queries, with reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cabgrid.plans import (
    network,
    predictions,
    quality,
    reports,
    routes,
    streams,
    timelines,
    trips,
)

QUERY_MODULES = (
    reports,
    trips,
    quality,
    routes,
    timelines,
    streams,
    network,
    predictions,
)

_SQL_DIR = files(__package__) / "sql"


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, models and measured delays have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a query's DuckDB SQL, expanding each `$other` placeholder into a subquery from `other.sql`.

    The SQL expects views named after the tables.
    """
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", template)
