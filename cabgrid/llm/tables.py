"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from cabgrid.operators.joins import measure_bytes
from cabgrid.sources.files import Folder
from cabgrid.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMMIT_MARKER = "finished.txt"


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write `df` to Parquet under `parent_dir` (default: the shared scratch directory) and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    Materialize an aggregate before joining it back on a potentially skewed key, because adaptive query
    execution only splits skewed partitions when both sides of the join come directly from a shuffle.
    """
    return _materialize_at(df, new_scratch_path(df.sparkSession, "table", parent_dir))


def load_or_materialize(
    spark: SparkSession, parent_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the committed table in `parent_dir`, materializing `compute()` there first if none exists.

    Each attempt writes to its own subdirectory and then records that name in a commit marker, so
    partial output from an interrupted attempt is never read and does not block a retry.
    """
    folder = Folder(spark, parent_dir)
    if _COMMIT_MARKER not in folder.names():
        path = new_scratch_path(spark, "table", parent_dir)
        _materialize_at(compute(), path)
        folder.publish_text(_COMMIT_MARKER, path.rpartition("/")[2])
    return spark.read.parquet(f"{parent_dir}/{folder.read_text(_COMMIT_MARKER)}")


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 32 * 2**20).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter or rewrite documents, temporarily aliasing all but `doc_id` and `text` to avoid name collisions."""
    aliases = [
        name if name in ("doc_id", "text") else f"_other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def hash_join_metadata(
    texts: DataFrame, metadata: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join one small metadata row per key onto long texts, using a shuffle hash join to avoid sorting them."""
    return texts.join(metadata.hint("shuffle_hash"), join_key, how)


def collect_in_chunks(df: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Collect a lookup table's distinct rows in one or more chunks of at most about `chunk_bytes`."""
    num_chunks = max(1, math.ceil(measure_bytes(df) / chunk_bytes))
    for chunk_index in range(num_chunks):
        yield df.filter(
            pmod(xxhash64(*df.columns), lit(num_chunks)) == chunk_index
        ).distinct().toArrow()
