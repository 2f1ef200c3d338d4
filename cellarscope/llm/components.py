"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from cellarscope.sources.files import materialize


def connected_components(
    edges: DataFrame, forest: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``; ``forest`` is an optional previous result to
    extend. Each iteration attaches every root to its smallest neighbour and compresses paths,
    converging in a logarithmic number of iterations. A very large component causes key skew only in
    aggregations and in joins that Spark can split. Every step is materialized to shared storage.
    """
    if forest is None:
        forest = edges.select("node", col("other").alias("root")).limit(0)
    while True:
        edge_roots = with_roots(
            with_roots(edges, forest, "node", "left"), forest, "other", "right"
        )
        edges = materialize(
            edge_roots.filter(col("left") != col("right")).select(
                greatest("left", "right").alias("node"),
                least("left", "right").alias("other"),
            )
        )
        if edges.isEmpty():
            return forest
        new_parents = edges.groupBy("node").agg(F.min("other").alias("root"))
        forest = _compress_paths(forest.unionByName(new_parents))


def with_roots(
    df: DataFrame, forest: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the root of each row's node as ``root_col``, defaulting to the node itself."""
    roots = forest.select(col("node").alias(node_col), col("root").alias(root_col))
    return df.join(roots, node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, halving the tree depth at each step."""
    while True:
        ancestors = materialize(
            with_roots(forest, forest.hint("rebalance"), "root", "above")
        )
        forest = ancestors.select("node", col("above").alias("root"))
        if ancestors.filter(col("root") != col("above")).isEmpty():
            return forest
