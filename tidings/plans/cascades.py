"""How far original posts spread through reposts, and reposts of reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import posts as P
from tidings.operators.chains import follow_links
from tidings.session import checkpoint_root
from tidings.sources.tables import read_table


def cascades(posts: DataFrame) -> DataFrame:
    """``root_id, reposts, depth, authors`` for every original that some repost leads to.

    Each post counts once, by its latest delivery.  An original is an id that reposts
    nothing, delivered or not; reposts whose links run into a circle reach none.
    """
    checkpoint_root(posts.sparkSession)
    latest = P.one_row_per_post(posts, {"next": F.col("retweet_of"), "user_handle": F.col("user_handle")})
    reposts = latest.where(F.col("next").isNotNull()).checkpoint()
    reached = follow_links(reposts.select("id", "next")).join(reposts.select("id", "user_handle"), "id")
    return reached.groupBy(F.col("end").alias("root_id")).agg(
        F.count("*").alias("reposts"), F.max("steps").cast("int").alias("depth"), F.countDistinct("user_handle").alias("authors")
    )


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts, depth and distinct authors behind every reposted original."""
    return cascades(read_table(spark, data_dir, "posts"))


# Equivalent SQL (DuckDB): from the originals outwards, so circles are never entered.
REPOST_CASCADES_SQL = """
WITH RECURSIVE
  latest AS (SELECT id, retweet_of, user_handle FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
  r AS (SELECT * FROM latest WHERE retweet_of IS NOT NULL),
  reached AS (
    SELECT retweet_of AS root_id, id, user_handle, 1 AS depth FROM r WHERE retweet_of NOT IN (SELECT id FROM r)
    UNION ALL
    SELECT reached.root_id, r.id, r.user_handle, reached.depth + 1 FROM reached JOIN r ON r.retweet_of = reached.id)
SELECT root_id, count(*) AS reposts, CAST(max(depth) AS INTEGER) AS depth, count(DISTINCT user_handle) AS authors
FROM reached GROUP BY root_id
"""
