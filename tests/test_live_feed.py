import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidings import cli
from tidings.operators import lexicon as lex
from tidings.plans.sentiment import sentiment_model
from tidings.sources import feed
from tidings.sources.tables import read_table
from tidings.streaming import jobs, launch
from tidings.streaming.parts import CurrentRows, complete_parts, read_parts
from tidings.streaming.queries import STREAM_TRENDING_TAGS_SQL, score_live_feed, stream_trending_tags
from tidings.streaming.sources import parquet_stream

from .oracle import assert_same_rows


def copied_tables(source: str, names: list[str]) -> str:
    """A data folder of our own with some tables, each a folder that files can be added to."""
    folder = tempfile.mkdtemp(prefix="feed-data-")
    for name in names:
        os.makedirs(f"{folder}/{name}.parquet")
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{folder}/{name}.parquet/a.parquet")
    return folder


def test_live_feed_keeps_the_latest_message_of_every_post(spark, odd):
    found = score_live_feed(spark, odd).collect()
    messages = read_table(spark, odd, "feed_messages")
    latest = {}
    for r in feed.post_fields(messages, keep=("received_at", "payload")).collect():
        text = r.text if r.full_text is None else r.full_text
        if r.id is not None and text is not None:
            latest[r.id] = max(latest.get(r.id, (r.received_at, "")), (r.received_at, r.payload, r.screen_name or "", text))
    assert {r.id: (r.screen_name or "", r.text) for r in found} == {i: v[2:] for i, v in latest.items()}
    assert len(found) == len(latest)
    texts = spark.createDataFrame([(r.id, r.text) for r in found], "id long, text string")
    scores = {r.id: (r.polarity, r.subjectivity) for r in lex.add_lexicon_scores(texts, "text", read_table(spark, odd, "lexicon")).collect()}
    assert {r.id: (r.polarity, r.subjectivity) for r in found} == scores
    labels = {r.id: r.predicted_label for r in sentiment_model(spark, odd).transform(texts).collect()}
    assert {r.id: r.predicted_label for r in found} == labels


def test_live_feed_resumes_without_loss_or_repeats(spark, sf0001):
    data = copied_tables(sf0001, ["feed_messages", "lexicon", "training_posts"])
    state = tempfile.mkdtemp(prefix="live-state-")
    launch.run_stream(spark, launch.live_feed, data, state)
    message = lambda i, text: json.dumps({"id": i, "id_str": str(i), "text": text, "user": {"screen_name": "a"}})
    # Made-up messages: a new post, a late correction of it, an old version, and a broken one twice.
    late = [(9, message(7, "good day")), (11, message(7, "bad day")), (10, message(7, "old day")), (9, "{cut"), (9, "{cut")]
    t0 = dt.datetime(2030, 1, 1)
    rows = spark.createDataFrame([(t0 + dt.timedelta(hours=h), p) for h, p in late], "received_at timestamp, payload string")
    rows.coalesce(1).write.mode("append").parquet(f"{data}/feed_messages.parquet")
    for _ in range(2):  # the second time, nothing is new
        assert cli.main(["stream", "live_feed", "--data", data, "--state", state]) == 0
    posts = jobs.live_posts(spark, state)
    assert {r.id: r.text for r in posts.read().where("id = 7").collect()} == {7: "bad day"}
    everything = score_live_feed(spark, data)
    assert Counter(map(tuple, posts.read().select(everything.columns).collect())) == Counter(map(tuple, everything.collect()))
    # The newest merged table is the whole result.
    merged = f"{posts.merged}/{complete_parts(spark, posts.merged)[-1]}"
    assert spark.read.parquet(merged).count() == everything.count()
    rejected = read_parts(spark, f"{state}/quarantine", "received_at timestamp, payload string")
    fields = feed.post_fields(read_table(spark, data, "feed_messages"), keep=("received_at", "payload"))
    wanted = fields.where("id is null or coalesce(full_text, text) is null").select("received_at", "payload")
    assert Counter(map(tuple, rejected.collect())) == Counter(map(tuple, wanted.collect()))


def test_current_rows_ignore_half_written_and_repeated_batches(spark):
    table = CurrentRows(spark, tempfile.mkdtemp(prefix="current-"), "id long, at long, v string", "id", F.col("at"))
    rows = lambda *r: spark.createDataFrame(list(r), "id long, at long, v string")
    assert table.read().count() == 0
    table.add(rows(*[(i, 1, "old") for i in range(20)]), 0)
    table.add(rows((3, 2, "new"), (4, 0, "late")), 1)
    table.add(rows((3, 2, "new"), (4, 0, "late")), 1)  # the batch ran again
    os.makedirs(f"{table.added}/000000000002-cut")
    want = {i: "new" if i == 3 else "old" for i in range(20)}
    assert {r.id: r.v for r in table.read().collect()} == want and table.read().count() == 20
    table.merge()
    assert {r.id: r.v for r in table.read().collect()} == want


def test_regular_triggers_run_for_a_limited_time(spark, sf0001):
    state = tempfile.mkdtemp(prefix="clean-state-")
    launch.run_stream(spark, launch.clean_to_csv, sf0001, state, seconds=8)
    assert spark.read.option("header", True).csv(f"{state}/csv").count() > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trending_tags_match_equivalent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(stream_trending_tags(spark, data_dir), data_dir, STREAM_TRENDING_TAGS_SQL) > 0


def test_trending_tags_count_late_and_repeated_deliveries_once(spark):
    work = tempfile.mkdtemp(prefix="tags-")
    schema = "id long, created_at string, text string, extended_tweet struct<full_text: string>"
    first, second = "Mon Mar 02 00:06:58 +0000 2026", "Tue Mar 03 10:00:00 +0000 2026"
    # Made-up posts; the second batch holds a restart's repeats and a delivery that is a year late.
    batches = [
        [(1, first, "#Solar #SOLAR! x#b_1", None), (2, first, "#solar", None), (3, second, "no tag # here", None)],
        [(1, first, "#Solar", None), (4, first, "cut…", ("long ##b_1 #solar",)), (5, "junk", "#x", None), (6, second, "#a#b", None)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        jobs.drain(jobs.start_trending_tags(parquet_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", trigger=None))
    jobs.drain(jobs.start_trending_tags(parquet_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", trigger=None))
    found = [(str(r.day), r.tag, r.posts, r.rank) for r in read_parts(spark, f"{work}/out", jobs.TAG_COLUMNS, last=1).collect()]
    assert sorted(found) == [
        ("2026-03-02", "b_1", 2, 2), ("2026-03-02", "solar", 3, 1), ("2026-03-03", "a", 1, 1), ("2026-03-03", "b", 1, 2), ("None", "x", 1, 1),
    ]
