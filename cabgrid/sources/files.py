"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any file system Spark can access.
"""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(uri: str) -> str:
    """Decode a URI from `DataFrame.inputFiles` and escape glob characters so it matches only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def partition_value(folder_name: str) -> str:
    """Extract the value from a partition directory name, e.g. "7" from "day=7"."""
    return folder_name.partition("=")[2]


class Folder:
    """A directory on any file system the session can access. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._configuration = spark._jsc.hadoopConfiguration()
        self._fs = self._path.getFileSystem(self._configuration)

    def holds(self, path: str) -> bool:
        """Return whether `path` is this directory or one of its descendants."""
        hadoop_path = self._as_path(path)
        qualified_path = (
            hadoop_path.getFileSystem(self._configuration)
            .makeQualified(hadoop_path)
            .toString()
        )
        qualified_root = self._fs.makeQualified(self._path).toString()
        return f"{qualified_path}/".startswith(f"{qualified_root.rstrip('/')}/")

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, excluding hidden entries."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, name: str, into: str) -> None:
        """Move a file or subdirectory into another directory on the same file system."""
        self._fs.mkdirs(self._as_path(into))
        if not self._fs.rename(
            self._as_path(self._path, name), self._as_path(into, name)
        ):
            raise OSError(f"could not move {name} into {into}")

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it atomically with `publish`."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically. The file must not already exist."""
        temp_path = self._as_path(self._path, f".{name}.{uuid.uuid4().hex}")
        target_path = self._as_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )
