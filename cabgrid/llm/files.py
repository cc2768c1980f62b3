"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import math
import os
import re
import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from cabgrid.sources.files import Folder

MANIFEST = "manifest"
_TASK_BYTES = 128 * 2**20


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and a path within it."""
    if uri.startswith("file:") or not re.match(r"\w+:/", uri):
        return LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


def create_file(folder: str, name: str) -> NativeFile:
    """Open a new file for writing, with compression disabled regardless of its extension."""
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def task_file_name(extension: str) -> str:
    """Return a file name that is unique across tasks and task attempts."""
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{extension}"


def commit_files(entries: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write files to `folder`, save their output rows as its manifest, and return it.

    Each row names a `file`. Spark commits only one attempt per task, so orphan files from lost executors
    or speculative attempts are never listed. A folder can be committed only once.
    """
    entries.write.parquet(f"{folder}/{MANIFEST}")
    return entries.sparkSession.read.schema(entries.schema).parquet(
        f"{folder}/{MANIFEST}"
    )


def list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List a folder's non-empty files (`file`, `path`, `length`), limited to its manifest if it has one.

    Raises FileNotFoundError if a file in the manifest is missing or empty, to avoid silently losing rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{extension}")
        .load(folder)
    )
    files = files.filter("length > 0").selectExpr(
        "substring_index(path, '/', -1) AS file", "path", "length"
    )
    if MANIFEST not in Folder(spark, folder).names():
        return files
    manifest = (
        spark.read.schema("file string").parquet(f"{folder}/{MANIFEST}").distinct()
    )
    if missing := manifest.join(files, "file", "left_anti").first():
        raise FileNotFoundError(
            f"{missing.file} is in the manifest of {folder}, but is missing or empty"
        )
    return files.join(manifest, "file", "left_semi")


def repartition_reads(reads: DataFrame) -> DataFrame:
    """Repartition planned reads of `length` bytes each, based on total size and default parallelism."""
    num_reads, total_bytes = reads.agg(count("*"), zeroifnull(F.sum("length"))).first()
    num_tasks = max(
        reads.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _TASK_BYTES),
    )
    return reads.repartition(max(1, min(num_reads, num_tasks)))
