"""Incremental connected components, computed without collecting any node's adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cabgrid.llm.tables import materialize


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of `node_col`. A node missing from `roots` is its own root."""
    joined = df.join(
        roots.toDF("_node", "_root"), col(node_col) == col("_node"), "left"
    )
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def merge_components(roots: DataFrame, edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Merge the components connected by `edges` (`one`, `other`) and return the updated roots.

    `roots` maps each `node` to its `root`, the smallest node in its component. Each iteration attaches
    every component to its smallest neighbour with a lower root, then relabels the edges with the new
    roots. Every two iterations at least halve the number of components that still have edges.
    """
    while True:
        edges = with_root(
            with_root(edges, "one", roots, "one"), "other", roots, "other"
        ).filter("one != other")
        edges = edges.selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        ).distinct()
        edges = materialize(edges, scratch_dir)
        if edges.isEmpty():
            return roots
        root_updates = _compress_paths(
            materialize(
                edges.groupBy("one").min("other").toDF("node", "root"), scratch_dir
            ),
            scratch_dir,
        )
        roots = materialize(
            with_root(roots, "root", root_updates, "root").union(root_updates),
            scratch_dir,
        )


def _compress_paths(parents: DataFrame, scratch_dir: str) -> DataFrame:
    """Point every node of a forest directly at its root, using pointer jumping."""
    while True:
        grandparents = materialize(
            with_root(parents, "root", parents, "further"), scratch_dir
        )
        parents = grandparents.selectExpr("node", "further AS root")
        if grandparents.filter("further != root").isEmpty():
            return parents
