"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tickwarden.operators.frames import join_aggregate
from tickwarden.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have distinct rows with ``low < high``. Iterations grow logarithmically with
    component size. A high-degree node costs only a partial aggregate and a join Spark can split.
    """
    edges = stage(edges)
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).toDF("low", "lowest")
    joined = join_aggregate(edges, min_neighbours, ["low"], "left")
    return joined.select(coalesce("lowest", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(
        edges, _min_neighbours(edges).toDF("high", "lowest"), ["high"]
    )
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(col("lowest").alias("low"), child.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").count() == 0
