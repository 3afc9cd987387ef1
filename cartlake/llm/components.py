"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull

from cartlake.llm.frames import materialize
from cartlake.operators.joins import join_dimension


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each `node` to its component's minimum node, given edges to a smaller `parent`.

    Alternates large-star and small-star steps until the graph is a star forest. The number of
    steps is at most polylogarithmic in the component size. Neighbours are aggregated to their
    minimum and joined back, so no task holds the adjacency list of a high-degree node. The
    minimum node of each component has no output row.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = join_dimension(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    parent_edges = (
        join_dimension(edges, min_parents, "node")
        .filter("parent != least")
        .select("parent", "least")
    )
    return min_parents.union(parent_edges).toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    parent_nodes = edges.select(col("parent").alias("node"))
    by_node = edges.unionByName(parent_nodes, allowMissingColumns=True).groupBy("node")
    has_multiple_parents = F.min("parent") != F.max("parent")
    is_intermediate = bool_or(isnull("parent")) & bool_or(isnotnull("parent"))
    return (
        by_node.agg((has_multiple_parents | is_intermediate).alias("open"))
        .filter("open")
        .count()
        == 0
    )
