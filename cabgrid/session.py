"""SparkSession setup for the CLI and tests. Library functions never create a session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Joins between two large tables rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several milliseconds for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cabgrid", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving master, memory and partition settings to `spark-submit`."""
    conf = {**SESSION_DEFAULTS, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
