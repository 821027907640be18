"""Streaming jobs with folders of their own: start them, stop them, resume them.

A job keeps its outputs and its checkpoints below one state folder.  Started again
with that folder, in the same application or a later one, it goes on where it stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidings.plans.sentiment import sentiment_model
from tidings.sources.tables import read_table
from tidings.streaming import jobs
from tidings.streaming.sources import table_stream

# Takes the session, the data folder, the state folder and the trigger settings.
Launcher = Callable[[SparkSession, str, str, dict], list[StreamingQuery]]


def clean_to_csv(spark: SparkSession, data_dir: str, state: str, trigger: dict) -> list[StreamingQuery]:
    """Cleaned relay lines as CSV below ``csv``."""
    lines = table_stream(spark, data_dir, "socket_lines")
    return [jobs.start_clean_to_csv(lines, f"{state}/csv", f"{state}/checkpoints/csv", **trigger)]


def score_fan_out(spark: SparkSession, data_dir: str, state: str, trigger: dict) -> list[StreamingQuery]:
    """Cleaned lines below ``csv``, scored ones below ``scored`` and on the console."""
    model = sentiment_model(spark, data_dir)
    lines = table_stream(spark, data_dir, "socket_lines")
    return [
        *clean_to_csv(spark, data_dir, state, trigger),
        jobs.start_scored_parquet(lines, model, f"{state}/scored", f"{state}/checkpoints/scored", **trigger),
        jobs.start_scored_console(lines, model, f"{state}/checkpoints/console", **trigger),
    ]


def live_feed(spark: SparkSession, data_dir: str, state: str, trigger: dict) -> list[StreamingQuery]:
    """One current, scored row per post of the raw feed below ``posts``, rejects below ``quarantine``."""
    messages, lexicon = table_stream(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "lexicon")
    return [jobs.start_live_feed(messages, sentiment_model(spark, data_dir), lexicon, state, f"{state}/checkpoints/feed", **trigger)]


def trending_tags(spark: SparkSession, data_dir: str, state: str, trigger: dict) -> list[StreamingQuery]:
    """Each day's top hashtags below ``tags``."""
    posts = table_stream(spark, data_dir, "posts")
    return [jobs.start_trending_tags(posts, f"{state}/tags", f"{state}/checkpoints/tags", **trigger)]


LAUNCHERS: dict[str, Launcher] = {
    "clean_to_csv": clean_to_csv,
    "score_fan_out": score_fan_out,
    "live_feed": live_feed,
    "trending_tags": trending_tags,
}


def run_stream(spark: SparkSession, launch: Launcher, data_dir: str, state: str, seconds: float | None = None) -> None:
    """Start or resume a job with its regular triggers, and stop it after ``seconds``.

    Without a limit it ends when the input available now is used up: after the first
    micro-batch of each query the job is stopped and resumed to drain what is left,
    which saves waiting for a trigger that finds nothing.
    """
    queries = launch(spark, data_dir, state, {})
    if seconds is None:
        try:
            while any(q.isActive and q.lastProgress is None for q in queries):
                time.sleep(0.1)
        finally:
            for q in queries:
                q.stop()
        jobs.drain(*launch(spark, data_dir, state, {"trigger": None}))
    else:
        jobs.run_for(seconds, *queries)
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.id} failed: {q.exception()}")
    if launch is live_feed:
        jobs.live_posts(spark, state).merge()
