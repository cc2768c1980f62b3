"""Streaming deduplication that handles heavily duplicated and arbitrarily late rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit the first occurrence of each row. There is no watermark, so state keeps every distinct row.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task and compares bytes, so -0.0
    and NaN representations are normalized first, and each task deduplicates locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    columns = (
        f"nanvl({name} + 0D, double('NaN')) AS {name}" if dtype == "double" else name
        for name, dtype in stream.dtypes
    )
    normalized_df = stream.selectExpr(*columns)
    return normalized_df.mapInArrow(
        deduplicate_batches, normalized_df.schema
    ).dropDuplicates()
