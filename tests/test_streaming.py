import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidings.operators import lexicon as lex
from tidings.plans import feed as batch_feed
from tidings.plans import relay_lines
from tidings.sources.csv import read_cleaned_csv
from tidings.sources.tables import read_table
from tidings.streaming import jobs
from tidings.streaming.queries import read_batches
from tidings.streaming.sources import parquet_stream


def _split_table(src: str, pieces: int) -> list[pa.Table]:
    t = pq.read_table(src)
    step = (t.num_rows + pieces - 1) // pieces
    return [t.slice(i * step, step) for i in range(pieces)]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_to_csv_survives_restart(spark, sf001):
    """Two runs over growing input, one checkpoint: every line lands exactly once."""
    work = tempfile.mkdtemp(prefix="clean-csv-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    parts = _split_table(f"{sf001}/socket_lines.parquet", 3)
    pq.write_table(parts[0], f"{src}/part-0.parquet")
    jobs.drain(jobs.start_clean_to_csv(parquet_stream(spark, src), out, ck, trigger=None))
    first = read_cleaned_csv(spark, out).count()
    assert first == parts[0].num_rows
    for i in (1, 2):
        pq.write_table(parts[i], f"{src}/part-{i}.parquet")
    jobs.drain(jobs.start_clean_to_csv(parquet_stream(spark, src), out, ck, trigger=None))
    # A restart with nothing new adds nothing.
    jobs.drain(jobs.start_clean_to_csv(parquet_stream(spark, src), out, ck, trigger=None))
    got = _rows(read_cleaned_csv(spark, out))
    want = _rows(relay_lines.clean_stream_lines(spark, sf001))
    assert got == want


def test_cleaned_csv_keeps_null_and_empty_and_edge_spaces(spark):
    work = tempfile.mkdtemp(prefix="csv-edges-")
    src = f"{work}/src"
    os.makedirs(src)
    # Made-up relay lines with edge cases: no comma, trailing comma, edge spaces.
    values = ["no comma", "15,", "  7, padded text  ", "8,a,b,c", "   "]
    pq.write_table(pa.table({"value": values}), f"{src}/p.parquet")
    jobs.drain(jobs.start_clean_to_csv(parquet_stream(spark, src), f"{work}/out", f"{work}/ck", trigger=None))
    got = {r.value: (r.id, r.text) for r in read_cleaned_csv(spark, f"{work}/out").collect()}
    assert got["no comma"] == ("no comma", None)
    assert got["15,"] == ("15", "")
    assert got[" 7, padded text "] == (" 7", " padded text ")
    assert got["8,a,b,c"] == ("8", "a,b,c")
    assert got[" "] == (" ", None)


def test_lexicon_stream_equals_batch_and_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="lex-stream-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    parts = _split_table(f"{sf001}/socket_lines.parquet", 2)
    lexicon = read_table(spark, sf001, "lexicon")
    pq.write_table(parts[0], f"{src}/a.parquet")
    jobs.drain(jobs.start_lexicon_scores(parquet_stream(spark, src), lexicon, out, ck, trigger=None))
    pq.write_table(parts[1], f"{src}/b.parquet")
    jobs.drain(jobs.start_lexicon_scores(parquet_stream(spark, src), lexicon, out, ck, trigger=None))
    got = read_batches(spark, out, "id string, polarity double, subjectivity double")
    want = jobs.line_scores(read_table(spark, sf001, "socket_lines"), lexicon)
    r = lambda df: Counter((x.id, round(x.polarity, 9), round(x.subjectivity, 9)) for x in df.collect())
    assert r(got) == r(want)


def test_feed_relay_partitions_input_and_restarts(spark, odd):
    work = tempfile.mkdtemp(prefix="relay-")
    src, ck = f"{work}/src", f"{work}/ck"
    os.makedirs(src)
    parts = _split_table(f"{odd}/feed_messages.parquet", 2)
    pq.write_table(parts[0], f"{src}/a.parquet")
    jobs.drain(jobs.start_feed_relay(parquet_stream(spark, src), work, ck))
    pq.write_table(parts[1], f"{src}/b.parquet")
    jobs.drain(jobs.start_feed_relay(parquet_stream(spark, src), work, ck))
    rows = read_batches(spark, f"{work}/rows", "received_at timestamp, value string")
    quarantine = read_batches(spark, f"{work}/quarantine", "received_at timestamp, payload string, reason string")
    total = parts[0].num_rows + parts[1].num_rows
    assert rows.count() + quarantine.count() == total
    assert _rows(rows) == _rows(batch_feed.accepted_feed_lines(read_table(spark, odd, "feed_messages")))
    assert _rows(quarantine) == _rows(batch_feed.quarantined_feed_records(spark, odd))
    # The text files hold the same lines, carriage returns included.
    lines = spark.read.option("lineSep", "\n").text(f"{work}/lines").select("value")
    assert _rows(lines) == _rows(rows.select("value"))


def test_retried_batch_replaces_its_own_output(spark, sf001):
    """Re-running a micro-batch id (as after a failure) rewrites, never appends."""
    work = tempfile.mkdtemp(prefix="retry-")
    lines = read_table(spark, sf001, "socket_lines")
    lexicon = lex.word_scores(read_table(spark, sf001, "lexicon"))
    for _ in range(2):
        jobs.line_scores(lines, lexicon).write.mode("overwrite").parquet(jobs._batch_path(work, 0))
    got = read_batches(spark, work, "id string, polarity double, subjectivity double").count()
    assert got == lines.where(F.col("value").contains(",")).count()


def test_keyword_relay_stream_matches_batch_matches(spark, sf001):
    from tidings.plans import posts as P
    from tidings.streaming import queries as Q

    got = Q.stream_keyword_relay(spark, sf001)
    matched_ids = {r.id for r in P.keyword_match_posts(spark, sf001).collect()}
    posts = read_table(spark, sf001, "posts")
    passing = posts.where(F.col("id").isin(list(matched_ids)) & F.col("id_str").isNotNull())
    ids = {int(v.split(",", 1)[0]) for (v,) in got.select("value").collect()}
    assert ids == {r.id for r in passing.select("id").collect()}
    assert got.count() == passing.count()


def test_fan_out_equals_captured_scoring(spark, sf001):
    from tidings.streaming import queries as Q

    a = Q.stream_score_fan_out(spark, sf001)
    b = Q.score_captured_stream(spark, sf001)
    key = lambda df: Counter((r.id, r.text, r.predicted_label, tuple(round(p, 9) for p in r.probability)) for r in df.collect())
    assert key(a) == key(b)


def test_text_line_source_and_bounded_run(spark):
    from tidings.streaming.sources import text_lines

    work = tempfile.mkdtemp(prefix="text-src-")
    os.makedirs(f"{work}/in")
    # Made-up relayed lines.
    with open(f"{work}/in/a.txt", "w") as f:
        f.write("1,1Hello @bob: http://x.example/y #Fun RT\n2,2second, line\nno comma here\n")
    q = jobs.start_clean_to_csv(text_lines(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", trigger="1 second")
    q.processAllAvailable()
    jobs.run_for(0.5, q)
    assert not q.isActive
    got = sorted((r.id, r.text) for r in read_cleaned_csv(spark, f"{work}/out").collect())
    assert got == [("1", "1Hello Fun "), ("2", "2second, line"), ("no comma here", None)]


def test_binary_lines_are_decoded(spark):
    # A made-up relayed line as UTF-8 bytes.
    df = spark.createDataFrame([(bytearray("5,café ok".encode("utf-8")),)], "value binary")
    assert relay_lines.clean_lines(df).first().text == "caf ok"


def test_indexed_csv_keeps_first_column_as_key(spark):
    from tidings.sources.csv import read_csv_indexed

    work = tempfile.mkdtemp(prefix="indexed-")
    # A made-up table whose first, unnamed column is a row index.
    with open(f"{work}/t.csv", "w") as f:
        f.write(",age,y_yes\n0,41,1\n1,,0\n2,35,0\n")
    df = read_csv_indexed(spark, f"{work}/t.csv", key="row_id")
    assert df.columns == ["row_id", "age", "y_yes"]
    assert sorted(tuple(r) for r in df.collect()) == [(0, 41, 1), (1, None, 0), (2, 35, 0)]


def test_fan_out_sinks_restart_without_loss_or_repeats(spark, sf001):
    from tidings.plans.sentiment import sentiment_model

    model = sentiment_model(spark, sf001)
    work = tempfile.mkdtemp(prefix="fan-out-")
    src = f"{work}/src"
    os.makedirs(src)
    parts = _split_table(f"{sf001}/socket_lines.parquet", 2)

    def run():
        lines = parquet_stream(spark, src)
        jobs.drain(
            jobs.start_clean_to_csv(lines, f"{work}/csv", f"{work}/ck-csv", trigger=None),
            jobs.start_scored_parquet(lines, model, f"{work}/scored", f"{work}/ck-scored", trigger=None),
        )

    pq.write_table(parts[0], f"{src}/a.parquet")
    run()
    pq.write_table(parts[1], f"{src}/b.parquet")
    run()
    run()
    cleaned = relay_lines.clean_stream_lines(spark, sf001)
    assert _rows(read_cleaned_csv(spark, f"{work}/csv")) == _rows(cleaned)
    scored = spark.read.parquet(f"{work}/scored")
    assert scored.count() == cleaned.where("text IS NOT NULL").count()
    assert _rows(scored.select("id", "text")) == _rows(cleaned.where("text IS NOT NULL").select("id", "text"))


def test_console_sink_reports_every_scored_row(spark, sf001):
    from tidings.plans.sentiment import sentiment_model

    model = sentiment_model(spark, sf001)
    work = tempfile.mkdtemp(prefix="console-")
    src = f"{work}/src"
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{sf001}/socket_lines.parquet"), f"{src}/a.parquet")
    q = jobs.start_scored_console(parquet_stream(spark, src), model, f"{work}/ck", trigger=None)
    jobs.drain(q)
    scored_rows = sum(p["numInputRows"] for p in q.recentProgress)
    assert scored_rows == pq.read_table(f"{src}/a.parquet").num_rows


def test_relay_with_only_rejected_messages_stores_no_lines(spark):
    work = tempfile.mkdtemp(prefix="relay-empty-")
    src = f"{work}/src"
    os.makedirs(src)
    # Made-up broken payloads only.
    pq.write_table(
        pa.table({"received_at": pa.array([0, 1], pa.timestamp("us", tz="UTC")), "payload": ["{bad", ""]}),
        f"{src}/a.parquet",
    )
    jobs.drain(jobs.start_feed_relay(parquet_stream(spark, src), work, f"{work}/ck"))
    assert read_batches(spark, f"{work}/rows", "received_at timestamp, value string").count() == 0
    q = read_batches(spark, f"{work}/quarantine", "received_at timestamp, payload string, reason string")
    assert sorted(r.reason for r in q.collect()) == ["bad_json", "bad_json"]


def test_keyword_relay_picks_up_term_changes_between_batches(spark):
    from tidings.streaming.queries import read_batches

    work = tempfile.mkdtemp(prefix="kw-terms-")
    src, terms_dir = f"{work}/src", f"{work}/terms"
    os.makedirs(src)
    schema = "id bigint, id_str string, text string, extended_tweet struct<full_text:string>, received_at timestamp"

    def posts(rows):
        return spark.createDataFrame(rows, schema)

    def terms(rows):
        spark.createDataFrame(rows, "term string, active boolean").write.mode("overwrite").parquet(terms_dir)

    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    # Made-up posts and tracked terms.
    posts([(1, "1", "Zentrix rocks", None, t0), (2, "2", "nothing", None, t0), (1, "1", "Zentrix rocks", None, t0)]).write.parquet(f"{src}/a")
    terms([("#Zentrix", True), ("Lumora", False)])
    stream = lambda: spark.readStream.schema(schema).parquet(f"{src}/*")
    q = jobs.start_keyword_relay(stream(), lambda: spark.read.parquet(terms_dir), work, f"{work}/ck", trigger="1 second")
    q.processAllAvailable()
    terms([("#Zentrix", True), ("Lumora", True)])
    posts([(3, "3", "lumora!", None, t0), (4, "4", None, ("LUMORA and zentrix",), t0)]).write.parquet(f"{src}/b")
    q.processAllAvailable()
    jobs.drain(q)
    got = sorted(r.value for r in read_batches(spark, f"{work}/rows", "received_at timestamp, value string").collect())
    assert got == sorted(["1,1Zentrix rocks t_end ", "1,1Zentrix rocks t_end ", "3,3lumora! t_end ", "4,4LUMORA and zentrix t_end "])


def test_keyword_relay_restarts_without_loss_or_repeats(spark, sf001):
    from tidings.streaming.queries import read_batches, stream_keyword_relay

    work = tempfile.mkdtemp(prefix="kw-restart-")
    src = f"{work}/src"
    os.makedirs(src)
    terms = spark.read.parquet(f"{sf001}/watch_terms.parquet")
    first, second = _split_table(f"{sf001}/posts.parquet", 2)

    def run():
        jobs.drain(jobs.start_keyword_relay(parquet_stream(spark, src), terms, work, f"{work}/ck"))

    pq.write_table(first, f"{src}/a.parquet")
    run()
    pq.write_table(second, f"{src}/b.parquet")
    run()
    run()
    stored = read_batches(spark, f"{work}/rows", "received_at timestamp, value string")
    assert _rows(stored) == _rows(stream_keyword_relay(spark, sf001))


def test_preview_shows_complete_captured_posts(spark, sf001, capsys):
    from collections import Counter

    from tidings.functions.text import normalize_text
    from tidings.streaming.queries import preview_captured_posts

    got = preview_captured_posts(spark, sf001)
    printed = capsys.readouterr().out
    rows = [tuple(r) for r in got.collect()]
    complete = relay_lines.clean_stream_lines(spark, sf001).na.drop()
    captured = Counter(tuple(r) for r in complete.select("value", "id", normalize_text("text")).collect())
    assert got.columns == ["value", "id", "text"]
    assert len(rows) == min(20, captured.total())
    assert not Counter(rows) - captured
    assert "value: string" in printed and rows[0][0] in printed
