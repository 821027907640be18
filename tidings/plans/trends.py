"""Sentiment trends over the landed feed: per tracked keyword and hour, and
per author.  Both score one text per post (its latest delivery) with the
lexicon, then aggregate with partial (map-side) aggregation, so a very active
author or a very popular keyword costs one partial row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.dates import parse_feed_time, parse_post_date
from tidings.functions.text import normalize_text, tokenize
from tidings.operators import lexicon as lex
from tidings.operators import posts as P
from tidings.operators.features import remove_stop_words
from tidings.plans.corpus import FIT_VOCABULARY_SQL, POST_WORDS_SQL, corpus_vocabulary
from tidings.sources.tables import read_table


def hourly_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active term and hour of creation: posts mentioning it and their mean
    lexicon polarity and subjectivity.  Posts with an unparsable creation time
    are counted under a null hour."""
    posts = read_table(spark, data_dir, "posts")
    terms = P.active_terms(read_table(spark, data_dir, "watch_terms"))
    matched = P.latest_matches(posts, terms, {"created": parse_feed_time("created_at")})
    scored = lex.add_lexicon_scores(matched, "text", read_table(spark, data_dir, "lexicon"))
    return scored.groupBy("term", F.date_trunc("hour", "created").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg("subjectivity").alias("mean_subjectivity"),
    )


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts written, and the mean lexicon polarity and subjectivity
    of those with text."""
    posts = read_table(spark, data_dir, "posts")
    latest = P.one_row_per_post(posts, {"text": P.chosen_text(), "user_handle": F.col("user_handle")})
    scored = lex.add_lexicon_scores(latest, "text", read_table(spark, data_dir, "lexicon"))
    return scored.groupBy("user_handle").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg("subjectivity").alias("mean_subjectivity"),
    )


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per whole hour of lag between a post's creation and its
    landing; deliveries whose creation time does not parse have a null lag.  A single aggregation over the
    deliveries (partial counts per task), so late data is watched without a
    shuffle of the texts."""
    posts = read_table(spark, data_dir, "posts")
    lag_seconds = F.unix_timestamp("received_at") - F.unix_timestamp(parse_feed_time("created_at"))
    hours = F.floor(lag_seconds / 3600).cast("int")
    return (
        posts.select(hours.alias("lag_hours"))
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of creation: posts, their words, and how many of these the sentiment
    model's vocabulary lacks.  Words are taken as in training; posts whose creation
    time cannot be read share a null day."""
    latest = P.one_row_per_post(read_table(spark, data_dir, "posts"), {"text": P.chosen_text(), "day": parse_post_date("created_at", "+0000")})
    words = F.array_remove(remove_stop_words(tokenize(normalize_text("text"))), "")
    # A null term stands for the post itself, so one pass counts posts and words.
    terms = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(words, F.array().cast("array<string>")))
    counts = latest.select("day", F.explode_outer(terms).alias("term")).groupBy("day", "term").agg(F.count("*").alias("times"))
    known = corpus_vocabulary(spark, data_dir).select("term", F.lit(True).alias("known"))
    word = F.col("term").isNotNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("times"))), F.lit(0)).cast("long")
    days = counts.join(known, "term", "left").groupBy("day").agg(
        total(~word).alias("posts"), total(word).alias("tokens"), total(word & F.col("known").isNull()).alias("unknown")
    )
    return days.withColumn("unknown_share", F.try_divide("unknown", "tokens"))


# Equivalent SQL (DuckDB).
def _sql() -> tuple[str, str]:
    from tidings.plans.posts import KEYWORD_MATCH_POSTS_SQL, _LATEST, lexicon_scores_sql

    created = (
        "CASE WHEN regexp_full_match(created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') "
        "THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END"
    )
    scores = lexicon_scores_sql(f"SELECT id AS rid, coalesce(extended_tweet.full_text, text) AS text FROM {_LATEST}")
    hourly = f"""
WITH m AS ({KEYWORD_MATCH_POSTS_SQL}),
     s AS ({scores}),
     c AS (SELECT id, {created} AS created FROM {_LATEST})
SELECT m.term, date_trunc('hour', c.created) AS hour, CAST(count(*) AS BIGINT) AS posts,
       avg(s.polarity) AS mean_polarity, avg(s.subjectivity) AS mean_subjectivity
FROM m JOIN s ON s.rid = m.id JOIN c ON c.id = m.id
GROUP BY m.term, date_trunc('hour', c.created)
"""
    authors = f"""
WITH s AS ({scores}),
     u AS (SELECT id, user_handle FROM {_LATEST})
SELECT u.user_handle, CAST(count(*) AS BIGINT) AS posts, avg(s.polarity) AS mean_polarity,
       avg(s.subjectivity) AS mean_subjectivity
FROM u JOIN s ON s.rid = u.id GROUP BY u.user_handle
"""
    lag = f"""
SELECT lag_hours, CAST(count(*) AS BIGINT) AS deliveries
FROM (SELECT CAST(floor((epoch(received_at) - epoch({created})) / 3600) AS INTEGER) AS lag_hours FROM posts)
GROUP BY lag_hours
"""
    return hourly, authors, lag


HOURLY_KEYWORD_SENTIMENT_SQL, AUTHOR_SENTIMENT_SQL, DELIVERY_LAG_PROFILE_SQL = _sql()

VOCABULARY_DRIFT_SQL = f"""
WITH words AS ({POST_WORDS_SQL}),
     terms AS (SELECT id, unnest(words) AS term FROM words),
     vocabulary AS (SELECT term, TRUE AS known FROM ({FIT_VOCABULARY_SQL})),
     per_post AS (SELECT id, count(*) AS tokens, count(*) FILTER (WHERE known IS NULL) AS unknown
                  FROM terms LEFT JOIN vocabulary USING (term) WHERE term <> '' GROUP BY id)
SELECT CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{{2}} [0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+]0000 [0-9]{{4}}')
            THEN CAST(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS DATE) END AS day,
       count(*) AS posts, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens, CAST(coalesce(sum(unknown), 0) AS BIGINT) AS unknown,
       sum(unknown) / sum(tokens) AS unknown_share
FROM words LEFT JOIN per_post USING (id) GROUP BY day
"""
