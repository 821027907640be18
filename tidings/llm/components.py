"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import stored


def _least(links: DataFrame) -> DataFrame:
    """``a, low``: the smallest of the smaller neighbours of each node that has one.

    It is written before it is joined: Spark can then broadcast it while it is small,
    and split the links of a hot node when it is not.
    """
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (two columns of one type);
    a component is named by its smallest node.

    Alternating star steps end after about the logarithm of the longest chain;
    each is written to the checkpoint folder, so lineage stays short.
    """
    links = links.toDF("x", "y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    links = stored(links.where("a != b").distinct(), "links")
    while True:
        least = _least(links)
        inner = least.withColumnRenamed("a", "b")
        # Done when every node has one link, to a node that has no smaller neighbour.
        if least.count() == links.count() and links.join(inner, "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        # Large star: the larger neighbours of a node move to its smallest neighbour.
        links = stored(links.join(inner, "b", "left").select("a", F.coalesce("low", "b").alias("b")), "links")
        # Small star: so do the smaller ones, and the node itself.
        least = _least(links)
        moved = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(moved.union(least).distinct(), "links")
