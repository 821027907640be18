"""Posts as delivered by the feed: one text per post, de-duplication, framing
and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import match_words, term_word


def long_form() -> Column:
    """The long-form text, null when the post was not truncated."""
    return F.col("extended_tweet.full_text")


def chosen_text() -> Column:
    """The long form when present, else the short text."""
    return F.coalesce(long_form(), F.col("text"))


def one_row_per_post(posts: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per post ``id`` with ``columns`` (name -> expression) taken from
    its latest delivery.

    Deliveries of one id are normally identical apart from ``received_at``;
    should a re-send differ, the latest one (by ``received_at``) is the post's
    current state.  ``max_by`` combines inside each task before the shuffle, so
    a heavily re-sent id costs one row per task, and only ``id``,
    ``received_at`` and ``columns`` are shuffled.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    latest = posts.groupBy("id").agg(F.max_by(packed, "received_at").alias("_latest"))
    return latest.select("id", *[F.col("_latest")[name].alias(name) for name in columns])


def active_terms(watch_terms: DataFrame) -> DataFrame:
    """``term, word`` of the actively tracked terms."""
    return watch_terms.where(F.col("active")).select("term", term_word("term").alias("word"))


def match_terms(df: DataFrame, text: Column, terms: DataFrame) -> DataFrame:
    """Rows of ``df`` joined with every term whose word is one of the text's words.

    Words are maximal runs of ASCII letters, digits and underscores of the
    lower-cased text, taken once per row; a row matching several terms gives
    several rows; null text matches nothing.
    """
    exploded = df.select("*", F.explode_outer(F.array_distinct(match_words(text))).alias("_word")).where(
        F.col("_word").isNotNull()
    )
    t = terms.select("term", F.col("word").alias("_word"))
    return exploded.join(t, "_word").drop("_word")


def keep_latest(posts: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``candidates`` (deliveries with ``id`` and ``received_at``,
    already filtered or matched) that come from their post's latest delivery,
    one row per ``keys``.

    The latest arrival time per id is found from ``id, received_at`` alone -- a
    narrow aggregation combined inside each task -- so only the candidate rows
    travel with their text.  When most deliveries are filtered out, this
    shuffles far less than first picking every post's latest delivery.
    """
    latest = posts.groupBy("id").agg(F.max("received_at").alias("_latest_at"))
    # ">=" (equivalent to "=" against the maximum) keeps the join keyed on id
    # alone, so it reuses the aggregation's partitioning by id.
    kept = candidates.join(latest, "id").where(F.col("received_at") >= F.col("_latest_at"))
    # Deliveries with equal id and arrival time are copies: keep one per key.
    return kept.dropDuplicates(keys).drop("_latest_at")


def latest_matches(posts: DataFrame, terms: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``id, term, text`` and ``columns`` for every post whose latest delivery
    mentions a term, one row per post and term.  Matching runs on every
    delivery in place; only matching deliveries are shuffled."""
    cols = {"text": chosen_text(), **columns}
    deliveries = posts.select("id", "received_at", *[expr.alias(name) for name, expr in cols.items()])
    matched = match_terms(deliveries, F.col("text"), terms)
    return keep_latest(posts, matched, ["id", "term"]).select("id", "term", *cols)
