"""Jobs over the landed feed (``posts``): long forms, one text per post,
relay framing, keyword matches and lexicon sentiment.

Every "one row per post" job keeps each post's latest delivery, shuffling only
the columns the result needs, then filters and scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import lexicon as lex
from tidings.operators import posts as P
from tidings.session import new_run_dir
from tidings.sources.feed import frame_line
from tidings.sources.tables import read_table


def long_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, full_text`` of every post that carries a long-form text."""
    posts = read_table(spark, data_dir, "posts")
    # Only deliveries with a long form are shuffled with their text; a post
    # counts when its latest delivery carries one.
    long = posts.select("id", "received_at", P.long_form().alias("full_text")).where(F.col("full_text").isNotNull())
    return P.keep_latest(posts, long, ["id"]).select("id", "full_text")


def post_texts(posts: DataFrame) -> DataFrame:
    """``id, text, is_long``: one text per post, the long form when present."""
    return P.one_row_per_post(posts, {"text": P.chosen_text(), "is_long": P.long_form().isNotNull()})


def post_text_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per post: the long form when present, else the short text."""
    return post_texts(read_table(spark, data_dir, "posts"))


def frame_posts_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, value``: each post framed as the relay's text line."""
    posts = read_table(spark, data_dir, "posts")
    latest = P.one_row_per_post(posts, {"id_str": F.col("id_str"), "text": P.chosen_text()})
    framable = latest.where(F.col("id_str").isNotNull() & F.col("text").isNotNull())
    return framable.select("id", frame_line(F.col("id"), F.col("id_str"), F.col("text")).alias("value"))


def keyword_matches(posts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """``id, term``: each post and each active term it mentions as a whole word."""
    return P.latest_matches(posts, P.active_terms(watch_terms), {}).select("id", "term")


def keyword_match_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that mention each actively tracked keyword, ignoring case."""
    return keyword_matches(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "watch_terms"))


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``id, text, polarity, subjectivity`` for one text per post."""
    texts = P.one_row_per_post(posts, {"text": P.chosen_text()})
    return lex.add_lexicon_scores(texts, "text", lexicon)


def store_sentiment_scores(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Lexicon polarity and subjectivity of every post, stored as Parquet.

    The scores are written to ``output_path`` (a fresh folder under the
    session's checkpoint directory by default) and the stored table is returned.
    """
    scored = post_sentiment(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "lexicon"))
    path = output_path or new_run_dir(spark, "sentiment-scores")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def keyword_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active term: matched posts, how many lean positive or negative, and
    their mean polarity and subjectivity (null when nothing matches)."""
    posts = read_table(spark, data_dir, "posts")
    terms = P.active_terms(read_table(spark, data_dir, "watch_terms"))
    # Match first, so only posts that mention a term are shuffled and scored.
    matched = P.latest_matches(posts, terms, {})
    scored = lex.add_lexicon_scores(matched, "text", read_table(spark, data_dir, "lexicon"))
    per_term = scored.groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("polarity") > 0).alias("positive"),
        F.count_if(F.col("polarity") < 0).alias("negative"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg("subjectivity").alias("mean_subjectivity"),
    )
    return terms.select("term").join(per_term, "term", "left").select(
        "term",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("positive", F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce("negative", F.lit(0)).cast("bigint").alias("negative"),
        "mean_polarity",
        "mean_subjectivity",
    )


# Equivalent SQL (DuckDB), over the latest delivery of each post.
_CHOSEN = "coalesce(extended_tweet.full_text, text)"
_LATEST = "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"

LONG_FORM_POSTS_SQL = f"""
SELECT id, extended_tweet.full_text AS full_text FROM {_LATEST} WHERE extended_tweet.full_text IS NOT NULL
"""

POST_TEXT_WITH_FALLBACK_SQL = f"""
SELECT id, {_CHOSEN} AS text, extended_tweet.full_text IS NOT NULL AS is_long FROM {_LATEST}
"""

FRAME_POSTS_AS_LINES_SQL = f"""
SELECT id, CAST(id AS VARCHAR) || ',' || id_str || replace({_CHOSEN}, chr(10), ' ') || ' t_end ' AS value
FROM {_LATEST} WHERE id_str IS NOT NULL AND {_CHOSEN} IS NOT NULL
"""

_TERMS = "SELECT term, regexp_replace(lower(term), '^#', '') AS word FROM watch_terms WHERE active"

KEYWORD_MATCH_POSTS_SQL = f"""
WITH t AS ({_TERMS}),
     w AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower({_CHOSEN}), '[a-z0-9_]+')) AS word FROM {_LATEST})
SELECT DISTINCT w.id, t.term FROM w JOIN t USING (word)
"""


def lexicon_scores_sql(texts: str) -> str:
    """Equivalent SQL of the lexicon rule over ``texts``, a query with columns
    ``rid`` (unique row key) and ``text``; returns ``rid, text, polarity, subjectivity``."""
    return f"""
WITH lex AS (SELECT word, avg(polarity) AS p, avg(subjectivity) AS s FROM lexicon GROUP BY word),
     src AS ({texts}),
     w AS (SELECT rid, regexp_extract_all(lower(text), '[a-z'']+') AS words FROM src),
     occ AS (SELECT rid, words, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM w),
     hit AS (SELECT rid, lex.s,
                    lex.p * CASE WHEN i > 1 AND (words[i - 1] IN ('no', 'not', 'never') OR suffix(words[i - 1], 'n''t'))
                                 THEN -0.5 ELSE 1.0 END AS p
             FROM occ JOIN lex USING (word)),
     agg AS (SELECT rid, avg(p) AS p, avg(s) AS s FROM hit GROUP BY rid)
SELECT src.rid, src.text,
       CASE WHEN src.text IS NULL THEN NULL ELSE coalesce(agg.p, 0.0) END AS polarity,
       CASE WHEN src.text IS NULL THEN NULL ELSE coalesce(agg.s, 0.0) END AS subjectivity
FROM src LEFT JOIN agg USING (rid)
"""


STORE_SENTIMENT_SCORES_SQL = f"""
SELECT rid AS id, text, polarity, subjectivity
FROM ({lexicon_scores_sql(f"SELECT id AS rid, {_CHOSEN} AS text FROM {_LATEST}")})
"""

KEYWORD_SENTIMENT_SUMMARY_SQL = f"""
WITH m AS ({KEYWORD_MATCH_POSTS_SQL}),
     s AS ({STORE_SENTIMENT_SCORES_SQL}),
     per AS (SELECT m.term, CAST(count(*) AS BIGINT) AS posts,
                    CAST(count(*) FILTER (WHERE s.polarity > 0) AS BIGINT) AS positive,
                    CAST(count(*) FILTER (WHERE s.polarity < 0) AS BIGINT) AS negative,
                    avg(s.polarity) AS mean_polarity, avg(s.subjectivity) AS mean_subjectivity
             FROM m JOIN s USING (id) GROUP BY m.term)
SELECT t.term, coalesce(per.posts, 0) AS posts, coalesce(per.positive, 0) AS positive,
       coalesce(per.negative, 0) AS negative, per.mean_polarity, per.mean_subjectivity
FROM ({_TERMS}) t LEFT JOIN per USING (term)
"""


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent terms over one normalised text per post, found approximately in
    bounded memory: every term above 0.2% of all tokens, none below 0.1%."""
    from tidings.functions.text import normalize_text, tokenize
    from tidings.operators.features import remove_stop_words
    from tidings.operators.topterms import approx_top_terms as top_terms

    texts = post_texts(read_table(spark, data_dir, "posts")).where(F.col("text").isNotNull())
    words = texts.select(remove_stop_words(tokenize(normalize_text("text"))).alias("words"))
    return top_terms(words, "words")
