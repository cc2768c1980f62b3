"""Materialized trip counts per dropoff date and route, updated incrementally from the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.operators.feed import Corrections
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    name_routes,
    routed_trips,
)
from cabgrid.schema import FEED_FIELDS, REQUIRED_COLUMNS, TRIP_KEY_COLUMNS
from cabgrid.sources.scratch import checkpoint
from cabgrid.sources.tables import conform_to_schema
from cabgrid.sources.versioned import VersionedTable

# `change` is the net delta that the feed has applied to `trips` since the last full rebuild.
COUNT_FIELDS = {
    "dropoff_date": "date",
    "start_cell": "string",
    "end_cell": "string",
    "trips": "bigint",
    "change": "bigint",
}
_KEY = ("dropoff_date", *ROUTE_COLUMNS)
_MESSAGE_FIELDS = {
    name: FEED_FIELDS[name]
    for name in ("message_id", "received_at", *TRIP_KEY_COLUMNS, *REQUIRED_COLUMNS)
}


class DailyRouteCounts:
    """Builds and incrementally refreshes the counts table. Every write is atomic.

    A second table logs the messages that have been counted. The commit note of the counts table lists
    the log commits that took effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        self.grid = grid
        self.table = VersionedTable(spark, path, COUNT_FIELDS, "dropoff_date")
        self._counted = VersionedTable(
            spark, f"{path}/counted", {**_MESSAGE_FIELDS, "arrival": "date"}, "arrival"
        )

    def read(self) -> DataFrame:
        """Read the stored counts. A route whose daily count has dropped to 0 keeps its row."""
        return self.table.read()

    def store(self, trips: DataFrame) -> None:
        """Rebuild the counts for all dates."""
        log_commits = []
        if "message_id" in trips.columns:
            log_commits.append(self._remember(trips.filter("message_id IS NOT NULL")))
        counts = self._count(trips.selectExpr("*", "1L AS copies")).selectExpr(
            "*", "0L AS change"
        )
        self.table.replace(counts, note={"counted": log_commits})

    def refresh(self, trips: DataFrame, feed: DataFrame) -> list[date]:
        """Add the feed's trips, retract the rows they supersede, and return the dates that changed.

        `trips` is scanned once to find the superseded rows. It may or may not include previously counted
        feeds, and replaying a feed is a no-op. Raises ValueError if a feed was merged into `trips` before
        it was counted, since the rows to retract are no longer available.
        """
        log_commits = self.table.head.note.get("counted", [])
        existing = conform_to_schema(trips, _MESSAGE_FIELDS).selectExpr(
            "*", "message_id IS NULL AS is_counted"
        )
        existing = existing.union(
            self._counted.read(commits=log_commits).selectExpr(*_MESSAGE_FIELDS, "true")
        )
        corrections = Corrections(
            conform_to_schema(feed, _MESSAGE_FIELDS),
            existing,
            [*REQUIRED_COLUMNS, "is_counted"],
        )
        versions = corrections.matched.groupBy(*TRIP_KEY_COLUMNS, "message_id").agg(
            expr("any(is_counted) AS is_counted")
        )
        if not versions.filter("NOT is_counted").isEmpty():
            raise ValueError(
                "the trips hold messages that were never counted; store the counts afresh"
            )
        upserts = checkpoint(corrections.news())
        if upserts.isEmpty():
            return []

        retractions = (
            corrections.replaced()
            .filter("is_counted")
            .selectExpr(*REQUIRED_COLUMNS, "-copies AS copies")
        )
        changelog = retractions.union(upserts.selectExpr(*REQUIRED_COLUMNS, "1L"))
        deltas = checkpoint(self._count(changelog).filter("trips != 0"))
        dates = sorted(
            row.dropoff_date
            for row in deltas.select("dropoff_date").distinct().collect()
        )
        counts = (
            self.table.read(dates)
            .union(deltas.selectExpr(*_KEY, "trips", "trips"))
            .groupBy(*_KEY)
            .agg(expr("sum(trips) AS trips"), expr("sum(change) AS change"))
            .filter("trips != 0 OR change != 0")
        )
        self.table.replace(
            counts, dates, {"counted": [*log_commits, self._remember(upserts)]}
        )
        return dates

    def _remember(self, messages: DataFrame) -> int:
        self._counted.append(messages.selectExpr("*", "date(received_at) AS arrival"))
        return self._counted.head.number

    def _count(self, trips: DataFrame) -> DataFrame:
        grouped = routed_trips(trips, self.grid).groupBy(
            expr("date(dropoff_datetime) AS dropoff_date"), *ROUTE_ID_COLUMNS
        )
        return name_routes(grouped.agg(expr("sum(copies) AS trips")))
