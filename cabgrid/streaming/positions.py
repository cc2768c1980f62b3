"""Track each cab's last known cell from a feed in which trips may be corrected or voided.

Voiding a trip reverts its cab to an earlier trip, so the message history is also stored, partitioned
by pickup date. Positions are stored in the same table's null partition, so both update in one commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from cabgrid.functions.cells import DEFAULT_GRID, Grid, cell_name
from cabgrid.functions.times import from_micros, to_micros
from cabgrid.operators.cleaning import is_clean_trip
from cabgrid.operators.feed import latest_messages, find_superseded, drop_superseded
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.ranking import get_top_n
from cabgrid.schema import FEED_FIELDS, TRIP_KEY_COLUMNS
from cabgrid.sources.scratch import checkpoint
from cabgrid.sources.versioned import VersionedTable
from cabgrid.streaming.sinks import (
    TableUpdate,
    StreamTarget,
    merge_stream_into,
    get_last_commit_metadata,
)

_MESSAGE_COLUMNS = ("message_id", "received_at", *TRIP_KEY_COLUMNS)
# The dropoff time and cell are null for messages that fail cleaning.
_FIELDS = {
    **{name: FEED_FIELDS[name] for name in _MESSAGE_COLUMNS},
    "dropoff_us": "bigint",
    "cell_id": "int",
    "pickup_date": "date",
}
_POSITION_PARTITIONS = [None]


def keep_cab_positions(
    feed: DataFrame, target: StreamTarget, grid: Grid = DEFAULT_GRID
) -> StreamingQuery:
    """Maintain each medallion's latest valid trip by dropoff time, using only the latest message per trip."""
    messages = feed.select(
        *_MESSAGE_COLUMNS,
        when(is_clean_trip(grid), to_micros("dropoff_datetime")).alias("dropoff_us"),
        when(
            is_clean_trip(grid), grid.cell_id("dropoff_longitude", "dropoff_latitude")
        ).alias("cell_id"),
        expr("date(pickup_datetime) AS pickup_date"),
    )
    return merge_stream_into(
        messages,
        _open_table(feed.sparkSession, target.output),
        target,
        latest_messages,
        _merge_cab_positions,
    )


def read_cab_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the cab positions maintained by `keep_cab_positions`."""
    positions = _open_table(spark, path).read(_POSITION_PARTITIONS)
    dropoff_columns = from_micros("dropoff_us").alias("last_dropoff"), cell_name(
        "cell_id"
    ).alias("cell")
    return positions.select("medallion", "hack_license", "message_id", *dropoff_columns)


def _open_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _FIELDS, "pickup_date")


def _get_latest_per_cab(trips: DataFrame) -> DataFrame:
    latest_first = [desc("dropoff_us"), desc("message_id")]
    return get_top_n(
        trips.filter("dropoff_us IS NOT NULL"), latest_first, 1, ["medallion"], "age"
    ).drop("age")


def _merge_cab_positions(table: VersionedTable, batch: DataFrame) -> TableUpdate:
    """Merge a batch into the positions, reading dates outside the batch only if a cab reverts that far.

    The commit metadata stores the latest dropoff per pickup date, which is used for partition pruning.
    """

    def read_history(cabs: DataFrame, dates: list[str]) -> DataFrame:
        return table.read(dates).join(
            broadcast_if_small(cabs.select("medallion")), "medallion", "left_semi"
        )

    max_by_date, previous_positions = get_last_commit_metadata(table), table.read(
        _POSITION_PARTITIONS
    )
    batch_max_by_date = {
        str(day): ts
        for day, ts in batch.groupBy("pickup_date").max("dropoff_us").collect()
    }
    current_messages = latest_messages(
        batch.unionByName(read_history(batch, list(batch_max_by_date)))
    )
    positions = checkpoint(
        _get_latest_per_cab(
            drop_superseded(previous_positions, batch).unionByName(current_messages)
        )
    )

    superseded = find_superseded(previous_positions, batch).selectExpr(
        "medallion", "struct(dropoff_us, message_id) AS was"
    )
    reverted_cabs = checkpoint(
        superseded.join(positions, "medallion", "left").filter(
            "struct(dropoff_us, message_id) < was"
        )
    )
    min_dropoff_us = reverted_cabs.agg(
        F.min(coalesce("dropoff_us", lit(-(2**63))))
    ).first()[0]
    if min_dropoff_us is not None:
        dates = [
            day
            for day, ts in max_by_date.items()
            if day not in batch_max_by_date and ts >= min_dropoff_us
        ]
        positions = _get_latest_per_cab(
            positions.unionByName(latest_messages(read_history(reverted_cabs, dates)))
        )

    max_by_date |= {
        day: max(ts, max_by_date.get(day, ts))
        for day, ts in batch_max_by_date.items()
        if ts is not None
    }
    return TableUpdate(
        batch.unionByName(positions.drop("pickup_date"), allowMissingColumns=True),
        _POSITION_PARTITIONS,
        max_by_date,
    )
