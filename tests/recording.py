"""Capture Spark plans and task metrics for a block of test code, using an event log in the test's directory."""

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class RecordedEvents:
    """Listener events from all jobs and streams in a `recording` block, populated when the block exits."""

    events: list[dict] = field(default_factory=list)

    def steps(self) -> list[dict]:
        """Return the nodes of every recorded physical plan."""
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes.extend(node["children"])
        return nodes

    def step_names(self) -> set[str]:
        return {node["nodeName"].strip() for node in self.steps()}

    def rows_scanned(self, path_fragment: str) -> int:
        """Return the total output row count of file scans whose location contains `path_fragment`."""
        scans = (
            node
            for node in self.steps()
            if path_fragment in node["metadata"].get("Location", "")
        )
        metrics = (metric for scan in scans for metric in scan["metrics"])
        accumulator_ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def rows_written(self) -> int:
        return sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in self._tasks()
        )

    def shuffled_rows(self) -> list[list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for task in self._tasks():
            counts_by_stage[task["Stage ID"]].append(
                task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(counts_by_stage.values())

    def rows_sent(self) -> list[int]:
        """Return the number of shuffle records written by each stage."""
        counts_by_stage = defaultdict(int)
        for task in self._tasks():
            write_metrics = task["Task Metrics"]["Shuffle Write Metrics"]
            counts_by_stage[task["Stage ID"]] += write_metrics[
                "Shuffle Records Written"
            ]
        return list(counts_by_stage.values())

    def _tasks(self) -> list[dict]:
        return [event for event in self.events if "Task Metrics" in event]


@contextmanager
def recording(spark: SparkSession, parent: Path) -> Iterator[RecordedEvents]:
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    recorded = RecordedEvents()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    no_attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", no_attempt_id, log_uri, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield recorded
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    recorded.events = [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]
