"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
paths shrink geometrically with each iteration, the edge count never grows, and neighbours are only
aggregated with ``min``, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the smallest node in its connected component.

    Returns ``(node, root)`` for every node except the roots themselves.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    child = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(child.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize first: Spark splits skewed join partitions only if the other side is not a pending aggregation.
    return materialize(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
