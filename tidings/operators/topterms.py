"""Approximate frequent terms in bounded memory.

Uses Spark's ``approx_top_k`` aggregate (a mergeable frequent-items sketch)
per hash bucket of the term: terms are split into ``buckets`` disjoint groups,
each task keeps at most one sketch per bucket, and each bucket's sketches are
merged by its own reducer, so the final merges run in parallel instead of in
one task.  Because buckets share no term, the frequent terms overall are the
union of the buckets' frequent terms.  With ``items_tracked`` = 16,384 a
sketch's a-priori error is one or two ten-thousandths of its bucket's token
count, inside the bounds below.

Guarantee (N = number of tokens): every term with count >= ``report_share``
* N is listed; every listed term has count >= ``floor_share`` * N; each
listed count is within ``(report_share - floor_share) / 2`` * N of the truth.
Terms are listed when their estimate reaches the midpoint of the two shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEMS_TRACKED = 16_384


def approx_top_terms(
    tokens: DataFrame,
    token_col: str,
    max_terms: int = 1000,
    report_share: float = 0.002,
    floor_share: float = 0.001,
    items_tracked: int = ITEMS_TRACKED,
    buckets: int = 64,
) -> DataFrame:
    """``term, approx_count`` of the frequent terms of an array column."""
    terms = tokens.select(F.explode_outer(token_col).alias("term")).where(
        F.col("term").isNotNull() & (F.col("term") != "")
    )
    per_bucket = terms.groupBy(F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("_bucket")).agg(
        F.expr(f"approx_top_k(term, {int(max_terms)}, {int(items_tracked)})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    # One row per bucket: the total over them is a bounded single-task sum,
    # taken before the per-bucket lists are exploded.
    total = F.sum("n").over(Window.partitionBy())
    with_threshold = per_bucket.select("top", (F.lit((report_share + floor_share) / 2.0) * total).alias("threshold"))
    listed = with_threshold.select(F.explode("top").alias("t"), "threshold")
    return listed.where(F.col("t.count") >= F.col("threshold")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("approx_count")
    )
