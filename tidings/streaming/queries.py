"""Streaming jobs run over the tables of a data folder: each starts its
queries with fresh checkpoints under the session's checkpoint directory,
drains the available input, stops, and returns what its sinks stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings import models
from tidings.functions.text import normalize_text
from tidings.operators.profile import drop_incomplete_rows, preview
from tidings.plans.sentiment import sentiment_model
from tidings.session import new_run_dir, path_exists
from tidings.sources.csv import read_cleaned_csv
from tidings.sources.tables import read_table
from tidings.streaming import jobs, launch
from tidings.streaming.parts import read_parts
from tidings.streaming.sources import table_stream


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders written under ``path`` (none yet: no rows)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    # The schema is given, so batches that were all empty still read as no rows.
    return spark.read.schema(schema).parquet(path).select(*columns)


def capture_cleaned_lines(spark: SparkSession, data_dir: str, root: str) -> str:
    """Run the cleaned-lines stream over ``socket_lines`` into ``root/csv``."""
    out = f"{root}/csv"
    lines = table_stream(spark, data_dir, "socket_lines")
    jobs.drain(jobs.start_clean_to_csv(lines, out, f"{root}/checkpoints/csv", trigger=None))
    return out


def stream_clean_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the relayed line stream into header CSV (all fields quoted) and
    return the stored rows."""
    root = new_run_dir(spark, "clean-to-csv")
    launch.run_stream(spark, launch.clean_to_csv, data_dir, root)
    return read_cleaned_csv(spark, f"{root}/csv")


def replay_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back, by header, the cleaned-post CSV the stream wrote."""
    root = new_run_dir(spark, "replay-cleaned")
    return read_cleaned_csv(spark, capture_cleaned_lines(spark, data_dir, root))


def preview_captured_posts(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Print the column types and the first ``rows`` complete captured posts, by
    ``value`` and with normalised text, and return these rows."""
    root = new_run_dir(spark, "preview-captured")
    captured = drop_incomplete_rows(read_cleaned_csv(spark, capture_cleaned_lines(spark, data_dir, root)))
    first = preview(captured.select("value", "id", normalize_text("text").alias("text")), "value", rows)
    first.printSchema()
    first.show(rows, truncate=False)
    return first


def score_captured_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the captured cleaned stream output with the saved model."""
    root = new_run_dir(spark, "score-captured")
    captured = read_cleaned_csv(spark, capture_cleaned_lines(spark, data_dir, root))
    model = sentiment_model(spark, data_dir)
    return models.scored_columns(model.transform(captured.where("text IS NOT NULL")), "id", "text")


def stream_score_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line stream to two restartable sinks -- cleaned CSV and scored
    Parquet -- plus a console view of each scored micro-batch; returns the
    scored rows."""
    root = new_run_dir(spark, "score-fan-out")
    launch.run_stream(spark, launch.score_fan_out, data_dir, root)
    return spark.read.parquet(f"{root}/scored")


def score_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon scores and predicted label of every post of the raw feed, one current
    row per post; messages without an id or a text go to the quarantine."""
    root = new_run_dir(spark, "live-feed")
    launch.run_stream(spark, launch.live_feed, data_dir, root)
    return jobs.live_posts(spark, root).read().drop("received_at", "payload")


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hashtags used in most posts on each day, late deliveries included."""
    root = new_run_dir(spark, "trending-tags")
    launch.run_stream(spark, launch.trending_tags, data_dir, root)
    return read_parts(spark, f"{root}/tags", jobs.TAG_COLUMNS, last=1)


def stream_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every relayed line, stored per micro-batch."""
    root = new_run_dir(spark, "lexicon-stream")
    lines = table_stream(spark, data_dir, "socket_lines")
    lexicon = read_table(spark, data_dir, "lexicon")
    jobs.drain(jobs.start_lexicon_scores(lines, lexicon, f"{root}/scores", f"{root}/checkpoints/scores", trigger=None))
    return read_batches(spark, f"{root}/scores", "id string, polarity double, subjectivity double")


def relay_feed_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the raw feed as a stream: accepted long-form posts as text lines,
    rejects to the quarantine; returns ``received_at, value`` of the lines."""
    root = new_run_dir(spark, "feed-relay")
    messages = table_stream(spark, data_dir, "feed_messages")
    jobs.drain(jobs.start_feed_relay(messages, root, f"{root}/checkpoints/relay"))
    return read_batches(spark, f"{root}/rows", "received_at timestamp, value string")


def stream_keyword_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay, as a stream, the deliveries that mention an active term."""
    root = new_run_dir(spark, "keyword-relay")
    posts = table_stream(spark, data_dir, "posts")
    def terms() -> DataFrame:
        return read_table(spark, data_dir, "watch_terms")

    jobs.drain(jobs.start_keyword_relay(posts, terms, root, f"{root}/checkpoints/relay"))
    return read_batches(spark, f"{root}/rows", "received_at timestamp, value string")


# Equivalent SQL (DuckDB) of what the streams store, over the source tables.
STREAM_TRENDING_TAGS_SQL = r"""
WITH used AS (
  SELECT DISTINCT id,
         CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}')
              THEN CAST(try_strptime(replace(substr(created_at, 5), '+0000 ', ''), '%b %d %H:%M:%S %Y') AS DATE) END AS day,
         lower(unnest(regexp_extract_all(coalesce(extended_tweet.full_text, text), '#([A-Za-z0-9_]+)', 1))) AS tag
  FROM posts),
counted AS (SELECT day, tag, count(*) AS posts FROM used GROUP BY day, tag)
SELECT day, tag, posts, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag) AS INTEGER) AS rank
FROM counted QUALIFY row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag) <= 10
"""

STREAM_KEYWORD_RELAY_SQL = """
WITH t AS (SELECT regexp_replace(lower(term), '^#', '') AS word FROM watch_terms WHERE active),
     p AS (SELECT received_at, id, id_str, coalesce(extended_tweet.full_text, text) AS chosen FROM posts)
SELECT received_at, CAST(id AS VARCHAR) || ',' || id_str || replace(chosen, chr(10), ' ') || ' t_end ' AS value
FROM p
WHERE id_str IS NOT NULL AND chosen IS NOT NULL
  AND EXISTS (SELECT 1 FROM t WHERE list_contains(regexp_extract_all(lower(p.chosen), '[a-z0-9_]+'), t.word))
"""


def _stream_lexicon_sql() -> str:
    from tidings.plans.posts import lexicon_scores_sql

    lines = """SELECT row_number() OVER () AS rid, split_part(value, ',', 1) AS id,
                      substr(value, strpos(value, ',') + 1) AS text
               FROM socket_lines WHERE strpos(value, ',') > 0"""
    return f"""
SELECT l.id, s.polarity, s.subjectivity
FROM ({lines}) l JOIN ({lexicon_scores_sql(f"SELECT rid, text FROM ({lines})")}) s USING (rid)
"""


STREAM_LEXICON_SCORES_SQL = _stream_lexicon_sql()
