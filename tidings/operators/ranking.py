"""Exact global ranks without funnelling rows through one task.

``global_rank`` sorts with Spark's range-partitioned sort, then numbers rows
the way ``zipWithIndex`` does: each row's position inside its sorted
partition comes from ``monotonically_increasing_id`` (partition index in the
upper bits, row index in the lower 33 bits), a table of partition sizes --
one row per partition -- gives each partition its offset, and that small
table is broadcast back.  The sorted rows are checkpointed to the shared
checkpoint folder first, so counting and numbering read the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` plus ``rank_col``: the 1-based position of each row in ``order``,
    which must be a total order (break ties with a unique column)."""
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    located = sorted_rows.select(
        "*", F.shiftright("_mid", 33).alias("_part"), F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_local")
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition of the sorted data: a bound fixed by the partition count.
    offsets = sizes.select("_part", (F.sum("_size").over(running) - F.col("_size")).alias("_offset"))
    ranked = located.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + 1).drop("_mid", "_part", "_local", "_offset")
