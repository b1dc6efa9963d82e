"""Connected components by alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of passes grows with the logarithm of a component's size rather than with its diameter,
and no pass increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import with_group_aggregates
from footfall.storage.scratch import ScratchDirectory


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], spread_by=["other"], lowest=(F.min, "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("lowest", "node").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), F.col("lowest").alias("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_intermediate = (F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_intermediate.alias("in_between"))
    )
    return nodes.filter("in_between").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns (node, component), where the component ID is its minimum node. That node and any
    isolated nodes are omitted from the result.
    """
    endpoints = input_edges.columns
    edges = (
        input_edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
        )
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
    scratch = ScratchDirectory(input_edges.sparkSession, "components")
    edges = scratch.materialize(edges)
    while not _has_converged(edges):
        with scratch:
            scratch = ScratchDirectory(input_edges.sparkSession, "components")
            edges = scratch.materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")
