"""Deduplicate feed corrections and identify the stored trips they supersede."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnotnull, xxhash64

from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.ranking import get_top_n
from cabgrid.schema import TRIP_COLUMNS, TRIP_BASE_COLUMNS, TRIP_KEY_COLUMNS
from cabgrid.sources.scratch import checkpoint

_KEY_COLUMNS = list(TRIP_KEY_COLUMNS)
# Sort key for trip versions. Rows that did not come from the feed have nulls here, which sort first.
_VERSION = "struct(received_at, message_id)"


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each trip, dropping messages with a null in any key column."""
    keyed_messages = feed.dropna(subset=TRIP_KEY_COLUMNS)
    newest_first = [desc("received_at"), desc("message_id")]
    return get_top_n(keyed_messages, newest_first, 1, TRIP_KEY_COLUMNS, "age").drop(
        "age"
    )


class Corrections:
    """The latest feed message for each trip, matched once against the stored `trips`.

    A feed is small relative to the stored trips, and few of its messages match one. Trips are
    therefore prefiltered on a 64-bit hash of the trip key, which can be broadcast for much larger
    feeds than the full key. Only the remaining candidates are shuffled and joined on the exact key.

    Stored rows that came from the feed have `message_id` and `received_at`, and are superseded only
    by newer messages. Applying feeds is therefore idempotent and order-independent.
    """

    def __init__(
        self, feed: DataFrame, trips: DataFrame, extra_columns: Sequence[str] = ()
    ) -> None:
        """Build `matched` with the key, version, `extra_columns` and count (`copies`) of matching rows."""
        self.messages = checkpoint(latest_messages(feed))
        if "message_id" not in trips.columns:
            trips = trips.selectExpr(
                "*",
                "bigint(NULL) AS message_id",
                "cast(NULL AS timestamp_ntz) AS received_at",
            )
        key_hash = xxhash64(*TRIP_KEY_COLUMNS).alias("identity_hash")
        message_hashes = broadcast_if_small(self.messages.select(key_hash))
        self.matched = checkpoint(
            trips.select("*", key_hash)
            .join(message_hashes, "identity_hash", "left_semi")
            .groupBy(
                *dict.fromkeys(
                    [*TRIP_KEY_COLUMNS, "received_at", "message_id", *extra_columns]
                )
            )
            .agg(expr("count(*) AS copies"))
            .join(self.messages, _KEY_COLUMNS, "left_semi")
        )

    def news(self) -> DataFrame:
        """Return the messages to upsert: those newer than every stored version of their trip.

        `supersedes` is true if the trip already has a stored row.
        """
        joined = self.messages.join(self._stored_versions(), _KEY_COLUMNS, "left")
        upserts = joined.filter(f"stored IS NULL OR stored < {_VERSION}")
        return upserts.withColumn("supersedes", isnotnull("stored")).drop("stored")

    def replaced(self) -> DataFrame:
        """Return the current versions in `matched` that are superseded by a message from `news`."""
        current_rows = self.matched.join(self._stored_versions(), _KEY_COLUMNS).filter(
            f"stored = {_VERSION}"
        )
        return current_rows.drop("stored").join(self.news(), _KEY_COLUMNS, "left_semi")

    def _stored_versions(self) -> DataFrame:
        return self.matched.groupBy(_KEY_COLUMNS).agg(
            expr(f"max({_VERSION}) AS stored")
        )

    def changes_to(self, trips: DataFrame) -> DataFrame:
        """Return the stored rows that differ from their message, with comma-separated `changed_columns`."""
        matched_messages = checkpoint(
            self.messages.join(self.matched, _KEY_COLUMNS, "left_semi")
        )
        messages = broadcast_if_small(matched_messages).alias("message")
        diff_exprs = (
            f"if(stored.{name} <=> message.{name}, NULL, '{name}')"
            for name in TRIP_COLUMNS
        )
        changes_sql = f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_columns"
        return (
            trips.alias("stored")
            .join(messages, _KEY_COLUMNS)
            .selectExpr(
                *(f"stored.{name}" for name in TRIP_BASE_COLUMNS),
                "message.message_id",
                changes_sql,
            )
            .filter("changed_columns != ''")
        )


def find_superseded(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the stored rows that have a newer message in `corrections`."""
    return _join_corrections(trips, corrections, "left_semi")


def drop_superseded(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Drop superseded rows. `trips` is not shuffled if `corrections` is small enough to broadcast."""
    return _join_corrections(trips, corrections, "left_anti")


def _join_corrections(trips: DataFrame, corrections: DataFrame, how: str) -> DataFrame:
    aliased_columns = (
        f"{name} AS new_{name}"
        for name in (*TRIP_KEY_COLUMNS, "received_at", "message_id")
    )
    keys_match = " AND ".join(f"{name} = new_{name}" for name in TRIP_KEY_COLUMNS)
    is_older = f"{_VERSION} < struct(new_received_at AS received_at, new_message_id AS message_id)"
    new_versions = broadcast_if_small(corrections.selectExpr(*aliased_columns))
    return trips.join(new_versions, expr(f"{keys_match} AND {is_older}"), how)
