"""Influence of nodes in a network of links (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import checkpoint_root

_STEPS = 4  # steps along the links between two looks at what is missing


def link_ranks(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``node, rank`` for every row of ``nodes`` (``node``, distinct), summing to 1.

    A node passes the share ``damping`` of its rank on, in equal parts, along its
    ``links`` (``source``, ``target``, distinct pairs of nodes); nodes without links
    spread theirs over all nodes, as does everybody the rest.

    Every node starts with the weight 1, which is passed on step by step, and ranks are
    proportional to all the weight that came by.  Spreading evenly only scales the
    result, so nodes without links pass nothing on.  Once the moving weight of each
    node shrinks by a factor q, it goes on to, which bounds what each rank still
    misses; the total weight gives a second bound, for networks that swing.  Each rank
    ends within ``tolerance`` of its own size.
    """
    checkpoint_root(nodes.sparkSession)
    out = links.groupBy("source").agg(F.count("*").alias("links"))
    shares = links.join(out, "source").select(F.col("source").alias("node"), "target", (damping / F.col("links")).alias("share"))
    shares = shares.checkpoint()
    state = nodes.select("node", F.lit(1.0).alias("total"), F.lit(1.0).alias("moving")).checkpoint()
    while True:
        start = state.select("node", F.lit(0.0).alias("recent"), "total", F.col("moving").alias("before"), "moving")
        for _ in range(_STEPS):
            passed = start.where("moving > 0").join(shares, "node").select(
                F.col("target").alias("node"), *[F.lit(0.0).alias(c) for c in ("recent", "total", "before")], (F.col("moving") * F.col("share")).alias("moving")
            )
            met = start.withColumn("moving", F.lit(0.0)).union(passed).groupBy("node")
            start = met.agg(*[F.sum(c).alias(c) for c in ("recent", "total", "before", "moving")]).withColumn("recent", F.col("recent") + F.col("moving"))
        state = start.withColumn("total", F.col("total") + F.col("recent")).checkpoint()
        shrinks, recent, moving = state.agg(
            F.max(F.try_divide("moving", "before")), F.max(F.col("recent") / F.col("total")), F.sum("moving")
        ).first()
        q = shrinks or 0.0
        if not moving or (q < 1 and recent * q / (1 - q) <= tolerance) or moving * damping / (1 - damping) <= tolerance:
            break
    whole = state.agg(F.sum("total").alias("whole"))
    return state.crossJoin(F.broadcast(whole)).select("node", (F.col("total") / F.col("whole")).alias("rank"))
