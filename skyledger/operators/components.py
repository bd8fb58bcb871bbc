"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import fits_broadcast, lookup_join
from skyledger.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map a two-column edge list to (`node`, `root`), where the root is the component's smallest node id.

    Root nodes have no row of their own.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = stage(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    # Check the size once: no later lookup has more rows than the initial edge list.
    can_broadcast = fits_broadcast(current_edges)
    while not _is_star_forest(current_edges):
        current_edges = stage(
            _small_star(
                _large_star(current_edges, can_broadcast), can_broadcast
            ).distinct()
        )
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left", can_broadcast)
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges), ["node"], "inner", can_broadcast
    )
    new_src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(new_src.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
