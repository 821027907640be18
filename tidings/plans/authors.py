"""Who is heard: authors ranked by who mentions them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import posts as P
from tidings.operators.influence import link_ranks
from tidings.session import checkpoint_root
from tidings.sources.tables import read_table

# A handle right after an "@"; dots at its end belong to the sentence.
_MENTION = "@([A-Za-z0-9_.]*[A-Za-z0-9_])"


def mentioned_authors(posts: DataFrame) -> DataFrame:
    """``author, mentioned_by, rank`` for everyone who posts or is mentioned.

    Each post counts once, by its latest delivery.  Handles are compared in lower case.
    An author links once to each other handle that their posts mention.
    """
    checkpoint_root(posts.sparkSession)
    handles = F.array_distinct(F.regexp_extract_all(F.lower(P.chosen_text()), F.lit(_MENTION), 1))
    latest = P.one_row_per_post(posts, {"source": F.lower("user_handle"), "handles": handles})
    # A null target stands for the author, who may mention nobody.
    pairs = latest.select("source", F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("handles", F.array().cast("array<string>")))).alias("target"))
    pairs = pairs.where(F.col("source").isNotNull()).distinct().checkpoint()
    links = pairs.where("target is not null and target != source")
    nodes = pairs.select(F.coalesce("target", "source").alias("node")).distinct()
    counts = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("mentioned_by"))
    ranked = link_ranks(nodes, links).join(counts, "node", "left")
    return ranked.select(F.col("node").alias("author"), F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), "rank")


def rank_mentioned_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every author in the network of who mentions whom."""
    return mentioned_authors(read_table(spark, data_dir, "posts"))
