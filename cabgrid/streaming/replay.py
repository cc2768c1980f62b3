"""Replay stored messages as a stream in their original arrival order, e.g. for a backfill."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cabgrid.sources.files import Folder
from cabgrid.sources.scratch import temporary_folder
from cabgrid.sources.tables import stream_parquet

MAX_MESSAGES_PER_BATCH = 50_000_000
_MAX_MESSAGES_PER_FILE = 1_000_000


def replay_feed(
    feed: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    messages: int = MAX_MESSAGES_PER_BATCH,
) -> None:
    """Replay a stored feed through a streaming query in batches of at most `messages` rows.

    The feed is sorted first because table files are unordered, and a watermark would drop late rows.
    `start_query` is called once per batch; its query must process all available data and then terminate.
    """
    spark = feed.sparkSession
    schema = feed.schema.toDDL()
    with temporary_folder(spark, "replay") as folder:
        # The hash spreads messages with the same timestamp across tasks.
        sorted_df = feed.orderBy("received_at", xxhash64(*feed.columns))
        sorted_df.write.option(
            "maxRecordsPerFile", min(messages, _MAX_MESSAGES_PER_FILE)
        ).parquet(f"{folder}/waiting")
        staging_dir = Folder(spark, f"{folder}/waiting")
        for batch_files in _iter_file_batches(
            spark.read.schema(schema).parquet(f"{folder}/waiting"), messages
        ):
            for file_name in batch_files:
                staging_dir.move(file_name, into=f"{folder}/inbox")
            start_query(
                stream_parquet(spark, f"{folder}/inbox", schema, batch_bytes=None)
            ).awaitTermination()


def _iter_file_batches(sorted_df: DataFrame, messages: int) -> Iterator[list[str]]:
    """Yield a sorted table's file names in order, in batches of at most `messages` rows."""
    file_stats = sorted_df.groupBy("_metadata.file_name").agg(
        F.min("received_at"), F.max("received_at"), count("*")
    )
    batch_files, batch_rows = [], 0
    for file_name, _, _, row_count in sorted(
        file_stats.collect(), key=lambda row: row[1:3]
    ):
        if batch_rows + row_count > messages:
            yield batch_files
            batch_files, batch_rows = [], 0
        batch_files.append(file_name)
        batch_rows += row_count
    if batch_files:
        yield batch_files
