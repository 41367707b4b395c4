"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number
of edges never grows. Each step is an aggregation and a join, so no task has to collect a node's
adjacency list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from ledgerlake.frames import join_lookup
from ledgerlake.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` links ``node`` with ``peer`` among rows with equal, non-null ``group_cols``.
    Nodes that are their own root are omitted.
    """
    oriented_edges = edges.filter(col("node") != col("peer")).select(
        *group_cols,
        greatest("node", "peer").alias("node"),
        least("node", "peer").alias("peer")
    )
    graph = materialize(oriented_edges.distinct(), "graph")
    while not _is_star_forest(graph, group_cols):
        graph = materialize(
            _small_star(_large_star(graph, group_cols), group_cols), "graph"
        )
    return graph.withColumnRenamed("peer", "root")


def _symmetrize_edges(graph: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return graph.union(graph.select(*group_cols, "peer", "node"))


def _min_neighbours(graph: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return graph.groupBy(*group_cols, "node").agg(
        least("node", F.min("peer")).alias("lowest")
    )


def _large_star(graph: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(
        _symmetrize_edges(graph, group_cols), group_cols
    ).withColumnRenamed("node", "peer")
    return join_lookup(graph, min_neighbours, [*group_cols, "peer"]).select(
        *group_cols, "node", col("lowest").alias("peer")
    )


def _small_star(graph: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour = col("lowest")
    source_node = when(col("peer") == min_neighbour, col("node")).otherwise(col("peer"))
    joined = join_lookup(
        graph, _min_neighbours(graph, group_cols), [*group_cols, "node"]
    )
    return joined.select(
        *group_cols, source_node.alias("node"), min_neighbour.alias("peer")
    ).distinct()


def _is_star_forest(graph: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(graph, group_cols)
        .groupBy(*group_cols, "node")
        .agg(
            count("*").alias("degree"), bool_or(col("peer") < col("node")).alias("led")
        )
    )
    return nodes.filter(col("led") & (col("degree") > 1)).isEmpty()
