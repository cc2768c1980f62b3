"""Exactly-once streaming sinks that append to Parquet files or merge into a versioned table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabgrid.sources.scratch import checkpoint, is_local_mode
from cabgrid.sources.versioned import Partition, VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Use RocksDB because state may exceed memory. Each batch uploads only its changelog, and row counting is disabled.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
COMPACTION_INTERVAL = 100


class TableUpdate(NamedTuple):
    """Rows to write, partitions to overwrite (None for all), and commit metadata (`memo`) for the next batch."""

    rows: DataFrame
    replaces: Sequence[Partition] | None
    memo: Mapping | None = None


def get_last_commit_metadata(table: VersionedTable) -> dict:
    """Return the metadata (`memo`) committed atomically with the table's latest update."""
    return dict(table.head.note.get("memo") or {})


# Takes the target table and an aggregated batch and returns the update to apply.
MergeFunction = Callable[[VersionedTable, DataFrame], TableUpdate]


@dataclass(frozen=True)
class StreamTarget:
    """The output and checkpoint locations of a streaming query, which must be used as a pair.

    With a trigger `interval` such as "30 seconds", the query runs until stopped. Without one, it
    processes all available data and terminates.

    Aggregate tables append each batch as deltas and merge them on read. A partition is compacted when
    its delta rows outnumber its base rows, or after at most `rewrite_every` delta writes.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    rewrite_every: int = COMPACTION_INTERVAL

    @classmethod
    def under(
        cls,
        base_path: str,
        interval: str | None = None,
        rewrite_every: int = COMPACTION_INTERVAL,
    ) -> "StreamTarget":
        """Create a target with `output` and `checkpoint` directories under `base_path`."""
        return cls(
            f"{base_path}/output", f"{base_path}/checkpoint", interval, rewrite_every
        )


def start(
    spark: SparkSession, writer: DataStreamWriter, target: StreamTarget
) -> StreamingQuery:
    """Start a streaming query, applying state store defaults for any configs the session has not set."""
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", target.checkpoint).trigger(**trigger)
    defaults = dict(ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store, and Spark's default of 200 would overload a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so the defaults can be unset right afterwards.
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_rows(stream: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append a stream to a Parquet directory. The sink's metadata log hides files from uncommitted batches."""
    writer = stream.writeStream.format("parquet").option("path", target.output)
    return start(stream.sparkSession, writer, target)


def merge_batch(
    table: VersionedTable, batch_id: int, changes: DataFrame, merge_fn: MergeFunction
) -> None:
    """Idempotently merge a micro-batch into a table, skipping batches that are already committed.

    The query ID and batch ID are committed atomically with the rows. The changes are materialized
    even for a skipped batch, because evaluating them is what advances the query's state.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if table.head.note.get("stream", query_id) != query_id:
        raise RuntimeError("the table was written by a stream with another checkpoint")
    changes = checkpoint(changes)
    if batch_id > table.head.note.get("batch", -1) and not changes.isEmpty():
        merged_df, partitions, metadata = merge_fn(table, changes)
        table.replace(
            merged_df,
            partitions,
            {"stream": query_id, "batch": batch_id, "memo": metadata},
        )


def merge_stream_into(
    stream: DataFrame,
    table: VersionedTable,
    target: StreamTarget,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: MergeFunction,
) -> StreamingQuery:
    """Aggregate each micro-batch with `aggregate_fn` and merge the result into the table with `merge_fn`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch_id, aggregate_fn(batch), merge_fn)

    return start(
        stream.sparkSession, stream.writeStream.foreachBatch(process_batch), target
    )


@dataclass(frozen=True)
class KeyedTotals:
    """An aggregate table. `combine` maps columns to "sum", "min" or "max"; the other columns form the key."""

    table: VersionedTable
    combine: Mapping[str, str]

    def keep_current(
        self,
        stream: DataFrame,
        target: StreamTarget,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Upsert each micro-batch's aggregates, one row per key, into the affected partitions.

        The commit metadata tracks each partition's row count at its last compaction and the delta rows
        added since, so choosing partitions to compact requires no table scan.
        """

        def upsert(table: VersionedTable, changes: DataFrame) -> TableUpdate:
            row_counts = get_last_commit_metadata(table)
            to_compact = []
            for partition, count in self._sizes(changes).items():
                base_rows, delta_rows = row_counts.get(partition, (count, -count))
                row_counts[partition] = base_rows, delta_rows + count
                if (
                    delta_rows + count > base_rows
                    or table.pieces(partition) >= target.rewrite_every
                ):
                    to_compact.append(partition)
            if to_compact:
                changes = checkpoint(
                    self._combined(table.read(to_compact).unionByName(changes))
                )
                row_counts |= {
                    name: (count, 0)
                    for name, count in self._sizes(changes).items()
                    if name in to_compact
                }
            return TableUpdate(changes, to_compact, row_counts)

        return merge_stream_into(stream, self.table, target, aggregate_fn, upsert)

    def read(self) -> DataFrame:
        """Return one row per key, merging any uncompacted deltas."""
        df = self.table.read()
        is_compacted = all(
            len(versions) == 1 for versions in self.table.head.versions.values()
        )
        return df if is_compacted else self._combined(df)

    def _sizes(self, df: DataFrame) -> dict[str, int]:
        return {
            str(name): count
            for name, count in df.groupBy(self.table.partition_by).count().collect()
        }

    def _combined(self, df: DataFrame) -> DataFrame:
        key_columns = [name for name in self.table.fields if name not in self.combine]
        agg_exprs = [
            expr(f"{function}({name}) AS {name}")
            for name, function in self.combine.items()
        ]
        return df.groupBy(key_columns).agg(*agg_exprs).select(*self.table.fields)
