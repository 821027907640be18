"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import stored

# Keys with more than this share of the rows are hot; there are fewer than its inverse.
HOT_SHARE = 1 / 1000


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the ``table`` row that has the same ``key``, nulls
    where there is none; keys of ``table`` are distinct.

    The table's rows of hot keys, fewer than a thousand, are broadcast, so that rows
    of a hot key stay where they are; all others are joined by key.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("rows_of_key"))
    total = rows.count()
    hot = stored(table.join(counts.where(F.col("rows_of_key") > total * HOT_SHARE).select(key), key), "hot-keys")
    some = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table, key, "left")
    return some.unionByName(rest)
