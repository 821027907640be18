"""Following links from row to row to where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import checkpoint_root


def follow_links(links: DataFrame) -> DataFrame:
    """``id, end, steps`` for every row of ``links`` (``id``, ``next``; ids distinct)
    whose links end at an id that links nowhere.

    Each round joins every open path with the path that starts where it stops, so
    paths double in length and a chain of n links takes about log2(n) rounds.  A
    round in which no path ends is the last: a longer chain would hold shorter ones
    that end in it.  What is then still open runs into a circle and is left out.
    """
    checkpoint_root(links.sparkSession)
    onward = links.select(F.col("id").alias("next"), F.lit(True).alias("onward"))
    paths = links.join(onward, "next", "left").select(
        "id", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.col("onward").isNull().alias("ended")
    )
    paths = paths.checkpoint()
    ended, still_open = paths.where("ended"), paths.where("not ended")
    while True:
        beyond = ended.union(still_open).select(
            F.col("id").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"), F.col("ended").alias("ends")
        )
        moved = still_open.join(beyond, "end").select(
            "id", F.col("further").alias("end"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("ended")
        )
        moved = moved.checkpoint()
        if moved.where("ended").isEmpty():
            return ended.drop("ended")
        ended, still_open = ended.union(moved.where("ended")), moved.where("not ended")
