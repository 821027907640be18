"""Keeping what is stored right: posts that their authors deleted go, and lexicon
scores follow the lexicon.

Stored tables live in a folder of versions (see ``tidings.store``).  A job adds a
version and readers take the newest; older ones stay until their owner removes them,
which a purge for legal reasons calls for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import lexicon_words
from tidings.operators import lexicon as lex
from tidings.operators.chains import follow_links
from tidings.session import checkpoint_root, new_run_dir
from tidings.sources.feed import deletion_notices
from tidings.store import current_table, save_table

# Scores that differ by less are the same.
SAME_SCORE = 1e-9


def deleted_posts(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """``id`` of every post that ``notices`` (``id``, distinct) name, and of every post
    with a delivery that reposts a deleted one, over any number of reposts.

    Posts follow their links to where they end, and links of deleted posts are cut, so
    whoever ends at a deleted post is deleted.  Deliveries of one post may name several
    originals: the others are looked at afterwards, and a find starts another round.
    """
    checkpoint_root(posts.sparkSession)
    links = posts.select("id", F.col("retweet_of").alias("next")).where("next is not null").distinct().checkpoint()
    first = links.groupBy("id").agg(F.min("next").alias("next")).checkpoint()
    deleted = notices.checkpoint()
    while True:
        ends = follow_links(first.join(deleted, "id", "left_anti"))
        reached = ends.join(deleted.select(F.col("id").alias("end")), "end", "left_semi").select("id")
        deleted = deleted.union(reached).checkpoint()
        others = links.join(deleted.select(F.col("id").alias("next")), "next", "left_semi").select("id").distinct()
        others = others.join(deleted, "id", "left_anti").checkpoint()
        if others.isEmpty():
            return deleted
        deleted = deleted.union(others)


def purge_deleted(posts: DataFrame, messages: DataFrame, posts_folder: str, scores_folder: str) -> DataFrame:
    """Store the deliveries of all posts that are not deleted as the newest version in
    ``posts_folder``, and the scores in ``scores_folder`` without the deleted posts;
    returns the stored deliveries.  Notices are found in the feed's ``messages``."""
    gone = deleted_posts(posts, deletion_notices(messages))
    scores = current_table(posts.sparkSession, scores_folder)
    save_table(scores.join(gone, "id", "left_anti"), scores_folder)
    return save_table(posts.join(gone, "id", "left_anti"), posts_folder)


def refresh_scores(spark: SparkSession, earlier: DataFrame, lexicon: DataFrame, scores_folder: str) -> DataFrame:
    """Bring the scores in ``scores_folder``, made with the ``earlier`` lexicon, up to
    ``lexicon``; returns ``id, old_polarity, new_polarity, old_subjectivity,
    new_subjectivity`` of the posts whose scores changed.

    Only posts that hold a word whose scores changed are scored again.
    """
    scores = current_table(spark, scores_folder)
    before = lex.word_scores(earlier).select("word", F.struct("polarity", "subjectivity").alias("before"))
    after = lex.word_scores(lexicon).select("word", F.struct("polarity", "subjectivity").alias("after"))
    changed = before.join(after, "word", "full").where(~F.col("before").eqNullSafe(F.col("after"))).select("word")
    words = scores.select("id", F.explode_outer(F.array_distinct(lexicon_words("text"))).alias("word"))
    touched = words.join(changed, "word", "left_semi").select("id").distinct()
    old = scores.join(touched, "id", "left_semi").select(
        "id", "text", F.col("polarity").alias("old_polarity"), F.col("subjectivity").alias("old_subjectivity")
    )
    path = new_run_dir(spark, "score-updates")
    lex.add_lexicon_scores(old, "text", lexicon, "new_polarity", "new_subjectivity").drop("text").write.parquet(path)
    updates = spark.read.parquet(path)
    new = updates.select("id", "new_polarity", "new_subjectivity")
    current = [F.coalesce(f"new_{c}", c).alias(c) for c in ("polarity", "subjectivity")]
    save_table(scores.join(new, "id", "left").select("id", "text", *current), scores_folder)
    moved = [F.abs(F.col(f"new_{c}") - F.col(f"old_{c}")) > SAME_SCORE for c in ("polarity", "subjectivity")]
    return updates.where(moved[0] | moved[1]).select("id", "old_polarity", "new_polarity", "old_subjectivity", "new_subjectivity")
