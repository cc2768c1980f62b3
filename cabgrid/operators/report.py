"""Report the most frequent routes in a closed time window, in long or wide format."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from cabgrid.functions.cells import DEFAULT_GRID, Grid, format_point
from cabgrid.functions.times import delay_seconds, timestamp_ntz_literal
from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.ranking import get_top_n
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    route_sort_order,
    count_point_routes,
    count_routes,
    rank_routes,
    with_route,
)
from cabgrid.schema import COORDINATE_COLUMNS, TIME_COLUMNS

ROUTE_KEYS = ("cell", "point")

_LATEST_DROPOFF_SQL = "max(cast(dropoff_datetime AS timestamp_ntz)) AS newest"


@dataclass(frozen=True)
class ReportSpec:
    """Report configuration. Routes are keyed by either grid cells or exact coordinates."""

    route_key: str = "cell"
    minutes: float = 30
    routes: int = 10
    grid: Grid = DEFAULT_GRID

    def __post_init__(self) -> None:
        if self.route_key not in ROUTE_KEYS:
            raise ValueError(
                f"route_key is one of {ROUTE_KEYS}, not {self.route_key!r}"
            )
        if self.minutes <= 0 or self.routes < 1:
            raise ValueError(
                "a report needs a window longer than zero and at least one route"
            )


DEFAULT_SPEC = ReportSpec()


@dataclass(frozen=True)
class ReportWindow:
    """A wall-clock time interval with inclusive bounds. The window is empty if its bounds are unset."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def ending(cls, end: datetime | None, minutes: float) -> "ReportWindow":
        """Create a window of `minutes` ending at `end`, or an empty window if `end` is None."""
        return cls(end - timedelta(minutes=minutes), end) if end else cls()

    def columns(
        self, start_col: str = "window_start", end_col: str = "window_end"
    ) -> dict[str, Column]:
        """Return the window bounds as literal columns, keyed by the given names."""
        return {
            start_col: timestamp_ntz_literal(self.start),
            end_col: timestamp_ntz_literal(self.end),
        }


def latest_window(clean_trips: DataFrame, minutes: float = 30) -> ReportWindow:
    """Return the window that ends at the latest dropoff.

    The timestamp is collected to the driver rather than joined, so it can be pushed down as a literal.
    The next scan can then prune partitions and skip parsing the remaining fields of filtered CSV rows.
    """
    return ReportWindow.ending(
        clean_trips.selectExpr(_LATEST_DROPOFF_SQL).first().newest, minutes
    )


def prune_to_latest_window(
    clean_trips: DataFrame, minutes: float = 30
) -> tuple[DataFrame, ReportWindow]:
    """Return the trips from files that overlap the `latest_window`, along with that window.

    Trip files are written in roughly chronological order, so the second pass reads only a few of them.
    One timestamp per file is collected, which is smaller than Spark's own file listing. Input that is
    not read directly from files is not pruned.
    """
    try:
        file_path = clean_trips.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return clean_trips, latest_window(clean_trips, minutes)
    file_stats = (
        clean_trips.groupBy(file_path.alias("file"))
        .agg(expr(_LATEST_DROPOFF_SQL))
        .collect()
    )
    window = ReportWindow.ending(
        max((row.newest for row in file_stats), default=None), minutes
    )
    recent_files = [row.file for row in file_stats if row.newest >= window.start]
    if len(recent_files) == len(file_stats) or None in recent_files:
        return clean_trips, window
    return clean_trips.filter(file_path.isin(recent_files)), window


def resolve_report_scope(
    clean_trips: DataFrame, minutes: float, clock: datetime | None
) -> tuple[DataFrame, ReportWindow]:
    """Return the trips to scan and the window ending at `clock`, which defaults to the latest dropoff."""
    return (
        (clean_trips, ReportWindow.ending(clock, minutes))
        if clock
        else prune_to_latest_window(clean_trips, minutes)
    )


def filter_in_window(clean_trips: DataFrame, window: ReportWindow) -> DataFrame:
    """Filter to trips whose pickup and dropoff both fall within the window."""
    start, end = window.columns().values()
    pickup_in_window, dropoff_in_window = (
        col(name).between(start, end) for name in TIME_COLUMNS
    )
    return clean_trips.filter(pickup_in_window).filter(dropoff_in_window)


def get_top_routes(
    clean_trips: DataFrame, window: ReportWindow, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the window's most frequent routes as `route_rank`, `start_cell`, `end_cell` and `trips`."""
    window_trips = filter_in_window(clean_trips, window)
    if spec.route_key == "cell":
        ranked = rank_routes(
            count_routes(with_route(window_trips, spec.grid)), spec.routes
        )
    else:
        point_routes = get_top_n(
            count_point_routes(window_trips),
            route_sort_order(COORDINATE_COLUMNS),
            spec.routes,
        )
        ranked = point_routes.withColumns(
            {"start_cell": format_point("pickup"), "end_cell": format_point("dropoff")}
        )
    return ranked.select("route_rank", *ROUTE_COLUMNS, "trips")


def pivot_ranks(
    ranked: DataFrame, num_routes: int = 10, per: Sequence[str] = ()
) -> DataFrame:
    """Pivot ranked routes to one row per `per` group, with two columns per rank and nulls for missing ranks.

    Without grouping columns the result has exactly one row, even if the input is empty.
    """
    rank_columns = (
        expr(
            f"max({endpoint}_cell) FILTER (WHERE route_rank = {rank}) AS {endpoint}_cell_id_{rank}"
        )
        for rank in range(1, num_routes + 1)
        for endpoint in ("start", "end")
    )
    return ranked.groupBy(*per).agg(*rank_columns)


def build_wide_report(
    clean_trips: DataFrame, window: ReportWindow, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the single-row report without the delay column. The two time columns hold the window bounds."""
    pivoted = pivot_ranks(get_top_routes(clean_trips, window, spec), spec.routes)
    return pivoted.withColumns(window.columns(*TIME_COLUMNS)).selectExpr(
        *TIME_COLUMNS, *pivoted.columns
    )


def top_routes_report(
    trips: DataFrame, spec: ReportSpec = DEFAULT_SPEC, clock: datetime | None = None
) -> DataFrame:
    """Clean raw trips and build the report ending at `clock`, which defaults to the latest dropoff."""
    clean_trips, window = resolve_report_scope(
        kept_trips(trips, spec.grid), spec.minutes, clock
    )
    return build_wide_report(clean_trips, window, spec)


def with_delay(
    report: DataFrame, started_at: datetime, finished_at: datetime
) -> DataFrame:
    """Add `delay_in_sec`, the report's processing time, clamped to 0 in case the clock moved backwards."""
    timestamped = report.withColumns(
        {
            "started": timestamp_ntz_literal(started_at),
            "finished": timestamp_ntz_literal(finished_at),
        }
    )
    delay = greatest(delay_seconds("started", "finished"), lit(0))
    return timestamped.withColumn("delay_in_sec", delay).drop("started", "finished")


def summarise_window(
    clean_trips: DataFrame, window: ReportWindow, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return one row with the window bounds and its counts of `trips` and distinct cell `routes`."""
    counts = count_routes(with_route(filter_in_window(clean_trips, window), grid))
    totals = counts.selectExpr("coalesce(sum(trips), 0) AS trips", "count(*) AS routes")
    return totals.withColumns(window.columns()).select(
        "window_start", "window_end", "trips", "routes"
    )
