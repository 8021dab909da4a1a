"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps is polylogarithmic in a component's size, and the edge count never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.sinks.scratch import materialize


def find_component_roots(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Map each non-root node to its `root`, the smallest node in its connected component.

    Args:
        edges: undirected edges with non-null endpoints `a` and `b`.
        graph_keys: non-null columns that identify which graph an edge belongs to.
    """
    node_keys = [*graph_keys, "node"]
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        *graph_keys, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    current_edges = materialize(directed_edges)
    while not _is_star_forest(current_edges, graph_keys):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges, graph_keys)), graph_keys)
        )
    return current_edges.select(*node_keys, "root")


def _symmetrize_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    reversed_edges = edges.select(
        *graph_keys, F.col("root").alias("node"), F.col("node").alias("root")
    )
    return edges.unionByName(reversed_edges)


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges, graph_keys).groupBy(*graph_keys, "node")
    degrees = by_node.agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(*graph_keys, F.col("node").alias("hub")).agg(
        F.min("root").alias("least")
    )
    return (
        edges.withColumnRenamed("root", "hub")
        .join(materialize(min_neighbours), [*graph_keys, "hub"], "left")
        .select(*graph_keys, "node", F.coalesce("least", "hub").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*graph_keys, "node").agg(
        F.min("root").alias("least")
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(materialize(min_neighbours), [*graph_keys, "node"])
        .select(*graph_keys, source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )
