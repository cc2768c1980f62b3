"""A partitioned Parquet table with atomic commits.

Spark's built-in partition overwrite deletes old files before the new ones are in place, so an
interrupted job can lose data. Here each change is written to a new directory and becomes visible
only once a small commit file references it:

    <path>/data/version=<number>-<id>/<column>=<value>/*.parquet
    <path>/commits/<number>.json
"""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabgrid.schema import to_ddl
from cabgrid.sources.files import Folder, partition_value
from cabgrid.sources.tables import PARQUET_READ_OPTIONS, empty_table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = date | int | str | None


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the data versions in each partition, plus writer metadata in `note`."""

    number: int = 0
    versions: dict[str, list[str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


def _format_partition_name(partition: Partition) -> str:
    return NULL_PARTITION if partition is None else str(partition)


def _parse_commit_number(version: str) -> int:
    return int(version.partition("-")[0])


def _read_commits(log_dir: Folder, last: int) -> list[Commit]:
    return [
        Commit(**json.loads(log_dir.read_text(name)))
        for name in log_dir.names()[::-1][:last]
    ]


def find_unreferenced_folders(
    spark: SparkSession, path: str, keep_commits: int = 2
) -> list[str]:
    """List data directories not referenced by the latest commits, for a retention job to delete.

    The table itself never deletes anything. In-progress writes are excluded.
    """
    commits = _read_commits(Folder(spark, f"{path}/commits"), max(keep_commits, 1))
    if not commits:
        raise FileNotFoundError(f"there is no versioned table at {path}")
    referenced = {
        (version, partition)
        for commit in commits
        for partition, versions in commit.versions.items()
        for version in versions
    }
    unreferenced = []
    for name in Folder(spark, f"{path}/data").names():
        version, folder = partition_value(name), f"{path}/data/{name}"
        if _parse_commit_number(version) <= commits[0].number:
            parts = Folder(spark, folder).names()
            unreferenced += [
                f"{folder}/{part}"
                for part in parts
                if (version, partition_value(part)) not in referenced
            ]
    return unreferenced


class VersionedTable:
    """A snapshot of a table at the time it was opened, plus any commits made through this instance.

    The partition column must contain dates or integers. Writes use optimistic concurrency: a write
    fails, leaving the table unchanged, if another writer has committed since it was opened. With
    `rebalance`, rows are shuffled before writing to produce a few evenly sized files per partition.
    Each file is sorted by the `sort_by` columns so that filters on them can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        partition_by: str,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.fields = fields
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._sort_by = sort_by
        self._data = f"{path}/data"
        self._log = Folder(spark, f"{path}/commits")
        self.head = next(iter(_read_commits(self._log, last=1)), Commit())

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.head.number > 0

    def partitions(self) -> list[str]:
        """Return the non-null partition values as sorted strings."""
        return sorted(self.head.versions.keys() - {NULL_PARTITION})

    def pieces(self, partition: Partition) -> int:
        """Return the number of data versions that make up a partition."""
        return len(self.head.versions.get(_format_partition_name(partition), []))

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        commits: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to the given partitions and to rows written by the given commits."""
        folders = [
            self._folder(version, partition)
            for partition in self._names(partitions)
            for version in self.head.versions.get(partition, [])
            if commits is None or _parse_commit_number(version) in commits
        ]
        if not folders:
            return empty_table(self.spark, self.fields)
        reader = self.spark.read.schema(to_ddl({**self.fields, "version": "string"}))
        return (
            reader.options(basePath=self._data, **PARQUET_READ_OPTIONS)
            .parquet(*folders)
            .selectExpr(*self.fields)
        )

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Append rows to the table."""
        self.replace(df, partitions=[], note=note)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        note: dict | None = None,
    ) -> None:
        """Atomically truncate the given partitions (all if None) and append `df`, which may be derived from them."""
        commit_number = self.head.number + 1
        version = f"{commit_number}-{uuid.uuid4().hex}"
        version_path = f"{self._data}/version={version}"
        df = df.selectExpr(*self.fields)
        if self._rebalance:
            df = df.hint("rebalance", self.partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(self.partition_by, *self._sort_by)
        df.write.partitionBy(self.partition_by).parquet(version_path)

        truncated = self._names(partitions)
        versions = {
            name: existing
            for name, existing in self.head.versions.items()
            if name not in truncated
        }
        for name in map(partition_value, Folder(self.spark, version_path).names()):
            versions[name] = [*versions.get(name, []), version]
        commit = Commit(commit_number, versions, note or {})
        self._log.publish_text(f"{commit_number:012d}.json", json.dumps(asdict(commit)))
        self.head = commit

    def _names(self, partitions: Iterable[Partition] | None) -> set[str]:
        return set(
            self.head.versions
            if partitions is None
            else map(_format_partition_name, partitions)
        )

    def _folder(self, version: str, partition: str) -> str:
        return f"{self._data}/version={version}/{self.partition_by}={partition}"
