"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the longest path length, and the edge count never grows. Each step is a per-node minimum
followed by a join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from shelfledger.operators.skew import salted_lookup_join
from shelfledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges (``node``, ``parent``) with ``parent < node``.

    The result has one row for every node in the graph except the minimum node of each component.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_lookup_join(edges, grandparents, ["parent"], salt_by="node")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that minimum."""
    joined = salted_lookup_join(edges, _min_parents(edges), ["node"], salt_by="parent")
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
