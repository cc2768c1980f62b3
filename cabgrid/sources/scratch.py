"""Intermediate data stored in the cluster's shared checkpoint directory, so it survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's own subfolder of `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_root and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="cabgrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared checkpoint directory."""
    return f"{parent or get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a directory at a path from `new_scratch_path` and delete it on exit."""
    temp_dir = new_scratch_path(spark, label, parent)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame as a temporary Parquet table for repeated reads and delete it on exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, "table") as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()
