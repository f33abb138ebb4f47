"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.operators.joins import join_lookup
from pillarwatch.sources.scratch import materialize, replace_materialized


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    directed_edges = undirected_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(_simplify_edges(directed_edges))
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _large_star(edges))
        edges = replace_materialized(edges, _small_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return _simplify_edges(
        joined.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return _simplify_edges(joined.select(endpoints, F.col("lowest").alias("root")))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("edges")
    )
    return degrees.where("is_upper = 1 AND edges > 1").isEmpty()
