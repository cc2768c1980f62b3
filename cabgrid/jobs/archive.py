"""Archive of typed, uncleaned trips, partitioned by dropoff date."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, expr

from cabgrid.functions.times import MINUTE, datetime_to_micros, to_micros
from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.feed import Corrections, find_superseded, drop_superseded
from cabgrid.operators.report import (
    DEFAULT_SPEC,
    ReportSpec,
    ReportWindow,
    latest_window,
)
from cabgrid.schema import FEED_FIELDS
from cabgrid.sources.files import literal_path
from cabgrid.sources.scratch import checkpoint
from cabgrid.sources.tables import conform_to_schema
from cabgrid.sources.trips import read_trips
from cabgrid.sources.versioned import Partition, VersionedTable

# `message_id` and `received_at` are populated for rows from the feed, and `supersedes` is true for those
# that correct a stored trip. Parquet can skip row groups by `dropoff_us`, but not by a timestamp column.
ARCHIVE_FIELDS = {
    **FEED_FIELDS,
    "supersedes": "boolean",
    "dropoff_us": "bigint",
    "dropoff_date": "date",
}
_LOADED_FILE_FIELDS = {
    "file": "string",
    "bytes": "bigint",
    "modified_ms": "bigint",
    "load_date": "date",
}


def _to_archive_schema(trips: DataFrame) -> DataFrame:
    derived_columns = {
        "dropoff_us": to_micros("dropoff_datetime"),
        "dropoff_date": expr("date(dropoff_datetime)"),
    }
    return conform_to_schema(trips, ARCHIVE_FIELDS).withColumns(derived_columns)


class TripArchive:
    """Loads, corrects and reads a trip archive. Every write is atomic.

    Trip files are roughly ordered by dropoff, so each spans few dates and is written without a shuffle.
    Feed corrections are merge-on-read: they are appended, and reads filter out the superseded rows until
    `fold_corrections` compacts them away. In the commit note, `unfolded` lists the merge commits awaiting
    compaction, and `loads` lists the commits of the loaded-files table whose loads completed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = VersionedTable(
            spark,
            path,
            ARCHIVE_FIELDS,
            "dropoff_date",
            rebalance=False,
            sort_by=["dropoff_us"],
        )
        self._loaded = VersionedTable(
            spark, f"{path}/loaded", _LOADED_FILE_FIELDS, "load_date"
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "TripArchive":
        """Open an existing archive. Raises if it is missing, so a mistyped path is not read as empty."""
        archive = cls(spark, path)
        if not archive.table.exists():
            raise FileNotFoundError(f"there is no trip archive at {path}")
        return archive

    def read(self, dates: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given dropoff dates, or all by default. Filters on `dropoff_date` prune files."""
        trips = self.table.read(dates).drop("supersedes")
        pending_commits = self._noted("unfolded")
        return drop_superseded(trips, self._corrections()) if pending_commits else trips

    def store(self, trips: DataFrame) -> None:
        """Overwrite the archive with `trips`."""
        self.table.replace(_to_archive_schema(trips), note=self._note(unfolded=[]))

    def load_files(self, path: str) -> list[str]:
        """Append the CSV files under `path` that have not been loaded yet, and return their names.

        If a loaded file's size or modification time has changed, nothing is loaded and a ValueError
        names the file: skipping it would lose its new rows, and reloading it would duplicate the old ones.
        """
        listing = self.spark.read.format("binaryFile").load(path).filter("length > 0")
        source_files = listing.selectExpr(
            "_metadata.file_path AS file",
            "length AS bytes",
            "unix_millis(modificationTime) AS modified_ms",
        )
        file_state = "struct(bytes, modified_ms)"
        loaded_files = self._loaded.read(commits=self._noted("loads")).selectExpr(
            "file", f"{file_state} AS loaded"
        )
        pending = checkpoint(
            source_files.join(loaded_files, "file", "left").filter(
                f"loaded IS DISTINCT FROM {file_state}"
            )
        )
        files = sorted(pending.select("file", "loaded").collect())
        if changed := [row.file for row in files if row.loaded]:
            raise ValueError(
                f"{len(changed)} files have changed since they were loaded, such as {changed[0]}"
            )
        if files:
            self._loaded.append(pending.withColumn("load_date", current_date()))
            trips = read_trips(self.spark, [literal_path(row.file) for row in files])
            self.table.append(
                _to_archive_schema(trips),
                self._note(loads=[*self._noted("loads"), self._loaded.head.number]),
            )
        return [row.file for row in files]

    def merge_feed(self, feed: DataFrame) -> int:
        """Upsert the feed's new and corrected trips and return their count. No other rows are written."""
        upserts = checkpoint(Corrections(feed, self.table.read()).news())
        num_upserts, num_corrections = upserts.selectExpr(
            "count(*)", "count_if(supersedes)"
        ).first()
        if num_upserts:
            pending_commits = self._noted("unfolded") + (
                [self.table.head.number + 1] if num_corrections else []
            )
            self.table.append(
                _to_archive_schema(upserts).repartitionByRange("dropoff_us"),
                self._note(unfolded=pending_commits),
            )
        return num_upserts

    def fold_corrections(self) -> list[date | None]:
        """Compact the partitions that contain superseded rows, and return their dates.

        Reads return the same rows afterwards, but no longer need a join.
        """
        if not self._noted("unfolded"):
            return []
        superseded = find_superseded(self.table.read(), self._corrections())
        dates = [
            row.dropoff_date
            for row in superseded.select("dropoff_date").distinct().collect()
        ]
        compacted = _to_archive_schema(self.read(dates)).repartitionByRange(
            "dropoff_us", "medallion"
        )
        self.table.replace(compacted, dates, self._note(unfolded=[]))
        return dates

    def read_window(self, window: ReportWindow) -> DataFrame:
        """Read the trips dropped off within `window`, pruning other partitions and row groups."""
        if not window.end:
            return self.read([])
        day_offsets = range((window.end.date() - window.start.date()).days + 1)
        trips = self.read(
            window.start.date() + timedelta(days=offset) for offset in day_offsets
        )
        return trips.filter(
            col("dropoff_us").between(
                datetime_to_micros(window.start), datetime_to_micros(window.end)
            )
        )

    def latest_window(self, spec: ReportSpec = DEFAULT_SPEC) -> ReportWindow:
        """Return the window ending at the latest dropoff of a valid, on-grid trip.

        Partitions are searched newest first in batches that double in size, since the latest may contain
        only invalid rows. Each batch is first checked for trips within `spec.minutes` of its last dropoff.
        """
        dates, batch_size = self.table.partitions(), 1
        while dates:
            max_dropoff_us = (
                self.table.read(dates[-1:]).agg(F.max("dropoff_us")).first()[0]
            )
            clean = kept_trips(self.read(dates[-batch_size:]), spec.grid)
            for candidates in (
                clean.filter(
                    col("dropoff_us") >= max_dropoff_us - int(spec.minutes * MINUTE)
                ),
                clean,
            ):
                if (window := latest_window(candidates, spec.minutes)).end:
                    return window
            dates = dates[:-batch_size]
            batch_size = batch_size * 2
        return ReportWindow()

    def _corrections(self) -> DataFrame:
        return self.table.read(commits=self._noted("unfolded")).filter("supersedes")

    def _noted(self, key: str) -> list[int]:
        return self.table.head.note.get(key, [])

    def _note(self, **updates: list[int]) -> dict:
        return {**self.table.head.note, **updates}
