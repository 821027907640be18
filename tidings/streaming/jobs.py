"""Streaming queries: start functions that take a streaming DataFrame and
return a started ``StreamingQuery``, plus ``drain`` to run them to the end of
the available input.

Triggers are parameters; the defaults follow the deployed job (cleaned CSV
every 30 seconds, scored output every 10 seconds).  A trigger of ``None``
drains the input available now and stops, which is how the batch-style jobs
in ``tidings.streaming.queries`` run them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import models
from tidings.operators import lexicon as lex
from tidings.operators import posts as P
from tidings.functions.dates import parse_post_date
from tidings.functions.text import line_id, line_text
from tidings.plans.relay_lines import clean_lines
from tidings.sources import feed
from tidings.sources.csv import CLEANED_CSV_OPTIONS
from tidings.streaming.parts import CurrentRows, write_part

CSV_TRIGGER = "30 seconds"
SCORE_TRIGGER = "10 seconds"
BATCH_FOLDER = "batch_id={:012d}"


def drain(*queries: StreamingQuery) -> None:
    """Process everything available to each query, then stop them all."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {err}")


def run_for(seconds: float, *queries: StreamingQuery) -> None:
    """Let the queries run for up to ``seconds``, then stop every one of them."""
    try:
        if queries:
            queries[0].awaitTermination(seconds)
    finally:
        for q in queries:
            q.stop()


def _with_trigger(writer, trigger: str | None):
    """A processing-time trigger, or ``None`` to drain what is available and stop."""
    return writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_FOLDER.format(batch_id)}"


# --- cleaned posts to CSV


def start_clean_to_csv(lines: DataFrame, path: str, checkpoint: str, trigger: str | None = CSV_TRIGGER) -> StreamingQuery:
    """Append ``value, id, text`` of every cleaned line to CSV files with a header
    and every field quoted (exactly once, through the file sink's log)."""
    cleaned = clean_lines(lines)
    writer = (
        cleaned.writeStream.format("csv")
        .options(**CLEANED_CSV_OPTIONS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _with_trigger(writer, trigger).start(path)


# --- scored posts


def scored_stream(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """``id, text, probability, prediction, predicted_label`` of every cleaned
    line with a text, scored by the saved sentiment model."""
    cleaned = clean_lines(lines).where(F.col("text").isNotNull())
    return models.scored_columns(model.transform(cleaned), "id", "text")


def start_scored_parquet(lines: DataFrame, model: PipelineModel, path: str, checkpoint: str, trigger: str | None = SCORE_TRIGGER) -> StreamingQuery:
    writer = (
        scored_stream(lines, model)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _with_trigger(writer, trigger).start(path)


def start_scored_console(
    lines: DataFrame, model: PipelineModel, checkpoint: str, trigger: str | None = SCORE_TRIGGER, rows: int = 20
) -> StreamingQuery:
    """Print the first ``rows`` scored lines of each micro-batch.

    Only these are scored here and sent to the driver; Spark's console sink
    would collect the whole micro-batch first.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        scored_stream(batch, model).show(rows, truncate=False)

    writer = lines.writeStream.foreachBatch(show_batch).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


# --- lexicon scores per micro-batch


def line_scores(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``id, polarity, subjectivity`` of every line with a comma; the raw text
    after the first comma is scored, before any cleaning, so negations survive."""
    texts = batch.select(line_id("value").alias("id"), line_text("value").alias("text")).where(F.col("text").isNotNull())
    return lex.add_lexicon_scores(texts, "text", lexicon).select("id", "polarity", "subjectivity")


def start_lexicon_scores(lines: DataFrame, lexicon: DataFrame, path: str, checkpoint: str, trigger: str | None = SCORE_TRIGGER) -> StreamingQuery:
    """Write lexicon scores of each micro-batch as Parquet under its own batch
    folder; a retried batch overwrites exactly its own folder."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        line_scores(batch, lexicon).write.mode("overwrite").parquet(_batch_path(path, batch_id))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


# --- relays that frame posts as text lines


def _write_lines(rows: DataFrame, root: str, batch_id: int) -> None:
    """One micro-batch of ``received_at, value``: the lines as text files and the
    rows as Parquet, each in the batch's own folder."""
    rows.select("value").write.mode("overwrite").option("lineSep", "\n").text(_batch_path(f"{root}/lines", batch_id))
    rows.write.mode("overwrite").parquet(_batch_path(f"{root}/rows", batch_id))


def start_feed_relay(messages: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Relay raw feed messages: accepted long-form posts become text lines under
    ``root/lines`` (and ``root/rows`` with their arrival time); rejected
    messages go to ``root/quarantine`` with the reason."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        verdict = feed.relay_verdict(batch).persist()
        try:
            accepted = verdict.where(F.col("reason").isNull()).select(
                "received_at", feed.frame_line(F.col("id"), F.col("id_str"), F.col("full_text")).alias("value")
            )
            _write_lines(accepted, root, batch_id)
            rejected = verdict.where(F.col("reason").isNotNull()).select("received_at", "payload", "reason")
            rejected.write.mode("overwrite").parquet(_batch_path(f"{root}/quarantine", batch_id))
        finally:
            verdict.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def keyword_lines(deliveries: DataFrame, terms: DataFrame) -> DataFrame:
    """``received_at, value`` for every delivery (repeats kept) whose post text
    mentions an active term, framed as a relay line.

    Each delivery carries a number and its framed line through the term join;
    one row per number is kept, so a delivery mentioning several terms passes
    once and exact repeats stay repeated.  After the term join, only matching
    lines are shuffled.
    """
    text = P.chosen_text()
    framable = deliveries.where(F.col("id_str").isNotNull() & text.isNotNull()).select(
        "received_at", feed.frame_line(F.col("id"), F.col("id_str"), text).alias("value"), text.alias("text")
    )
    numbered = framable.withColumn("_row", F.monotonically_increasing_id())
    matched = P.match_terms(numbered, F.col("text"), P.active_terms(terms)).select("_row", "received_at", "value")
    return matched.dropDuplicates(["_row"]).select("received_at", "value")


def start_keyword_relay(
    posts: DataFrame,
    terms: DataFrame | Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Relay every delivery that mentions an active term, framed as a text line.

    ``terms`` is the tracked-term table, or a function that reads it; given a
    function, the table is read again for every micro-batch, so activating or
    retiring a term takes effect from the next batch without a restart.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = keyword_lines(batch, terms() if callable(terms) else terms).persist()
        try:
            _write_lines(lines, root, batch_id)
        finally:
            lines.unpersist()

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


# --- the live feed: one current, scored row per post

LIVE_COLUMNS = "id bigint, screen_name string, lang string, text string, polarity double, subjectivity double, predicted_label string"
_DELIVERY = "received_at timestamp, payload string"


def live_posts(spark: SparkSession, root: str) -> CurrentRows:
    """The scored posts below ``root``: of deliveries with one id, the latest counts,
    then the greater payload."""
    return CurrentRows(spark, f"{root}/posts", f"{LIVE_COLUMNS}, {_DELIVERY}", "id", F.struct("received_at", "payload"))


def score_messages(accepted: DataFrame, model: PipelineModel, lexicon: DataFrame) -> DataFrame:
    """One scored row per id of accepted messages."""
    latest = accepted.groupBy("id").agg(
        F.max_by(F.struct("screen_name", "lang", "text", "received_at", "payload"), F.struct("received_at", "payload")).alias("row")
    )
    scored = lex.add_lexicon_scores(latest.select("id", "row.*"), "text", lexicon)
    columns = [c.split()[0] for c in f"{LIVE_COLUMNS}, {_DELIVERY}".split(", ")]
    return model.transform(scored).select(*columns)


def start_live_feed(
    messages: DataFrame, model: PipelineModel, lexicon: DataFrame, root: str, checkpoint: str, trigger: str | None = SCORE_TRIGGER
) -> StreamingQuery:
    """Score raw feed messages as they arrive: one current row per post under
    ``root/posts`` (read it with ``live_posts``), and every message without an id or
    a text, unchanged, under ``root/quarantine``."""
    posts = live_posts(messages.sparkSession, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fields = feed.post_fields(batch, keep=("received_at", "payload"))
        fields = fields.withColumn("text", F.coalesce("full_text", "text")).persist()
        accepted = F.col("id").isNotNull() & F.col("text").isNotNull()
        try:
            write_part(fields.where(~accepted).select("received_at", "payload"), f"{root}/quarantine", batch_id)
            posts.add(score_messages(fields.where(accepted), model, lexicon), batch_id)
        finally:
            fields.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


# --- trending tags

TAG_COLUMNS = "day date, tag string, posts bigint, rank int"


def start_trending_tags(posts: DataFrame, root: str, checkpoint: str, trigger: str | None = SCORE_TRIGGER, top: int = 10) -> StreamingQuery:
    """Keep the ``top`` hashtags of each day by distinct posts; each micro-batch with
    new deliveries writes the whole report below ``root``.

    The stream's state remembers which posts used a tag on a day and how many did, for
    good: a delivery may come however late, and a repeated one changes nothing.
    """
    tags = F.transform(F.regexp_extract_all(P.chosen_text(), F.lit("#([A-Za-z0-9_]+)"), 1), F.lower)
    used = posts.select("id", parse_post_date("created_at", "+0000").alias("day"), F.explode_outer(tags).alias("tag"))
    used = used.where(F.col("tag").isNotNull()).dropDuplicates(["day", "tag", "id"])
    counts = used.groupBy("day", "tag").agg(F.count("*").alias("posts"))
    order = Window.partitionBy("day").orderBy(F.desc("posts"), "tag")

    def write_report(table: DataFrame, batch_id: int) -> None:
        ranked = table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        write_part(ranked.select("day", "tag", "posts", "rank"), root, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_report).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()
