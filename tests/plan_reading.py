"""Helpers for inspecting a DataFrame's physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the query and return the partition sizes, in bytes, of each shuffle stage."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stages = (
        node
        for node in _walk_plan(execution.executedPlan())
        if node.nodeName() == "ShuffleQueryStage"
    )
    return [list(stage.mapStats().get().bytesByPartitionId()) for stage in stages]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _walk_plan(child)
