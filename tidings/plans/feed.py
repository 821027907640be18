"""Jobs over raw feed messages (``feed_messages``): typed fields, the relay's
quarantine of bad messages, long-form lines, and the batch form of the relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.sources import feed
from tidings.sources.tables import read_table


def extract_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post fields of every feed message that is one valid JSON object."""
    return feed.feed_fields(read_table(spark, data_dir, "feed_messages"))


def quarantined_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the relay skips, with the first reason that applies."""
    verdict = feed.relay_verdict(read_table(spark, data_dir, "feed_messages"))
    return verdict.where(F.col("reason").isNotNull()).select("received_at", "payload", "reason")


def accepted_feed_lines(messages: DataFrame) -> DataFrame:
    """``received_at, value``: every accepted message framed as a relay line."""
    verdict = feed.relay_verdict(messages)
    accepted = verdict.where(F.col("reason").isNull())
    return accepted.select("received_at", feed.frame_line(F.col("id"), F.col("id_str"), F.col("full_text")).alias("value"))


def feed_long_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of each parsed message's long-form text."""
    fields = feed.feed_fields(read_table(spark, data_dir, "feed_messages"))
    lines = fields.where(F.col("full_text").isNotNull()).select(
        "received_at", "id", F.posexplode(F.split("full_text", "\n", -1)).alias("pos", "line")
    )
    return lines.select("received_at", "id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def feed_health(messages: DataFrame) -> DataFrame:
    """``day, messages, rejected, longest_silence, silence_start`` per UTC day.

    A silence runs from one arrival to the next later one and belongs to the day on
    which it begins; after the last arrival there is none.  The next arrival is looked
    for within the hour, then among the first arrivals of later hours, so no task sees
    all messages: the table of hours grows with the calendar alone.
    """
    day = lambda micros: F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    verdict = feed.relay_verdict(messages).select(day(F.unix_micros("received_at")).alias("day"), "reason")
    counts = verdict.groupBy("day").agg(F.count("*").alias("messages"), F.count("reason").alias("rejected"))

    arrivals = messages.select(F.unix_micros("received_at").alias("at")).distinct()
    arrivals = arrivals.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    hours = arrivals.groupBy("hour").agg(F.min("at").alias("first"))
    hours = hours.select("hour", F.lead("first").over(Window.orderBy("hour")).alias("later"))
    following = F.lead("at").over(Window.partitionBy("hour").orderBy("at"))
    silences = arrivals.withColumn("following", following).join(hours, "hour")
    length = (F.coalesce("following", "later") - F.col("at")).alias("length")
    silences = silences.select(day(F.col("at")).alias("day"), length, "at").where(F.col("length").isNotNull())
    longest = silences.groupBy("day").agg(F.max(F.struct("length", (-F.col("at")).alias("before"))).alias("longest"))
    return counts.join(longest, "day", "left").select(
        "day",
        "messages",
        "rejected",
        (F.col("longest.length") / 1_000_000).alias("longest_silence"),
        F.timestamp_micros(-F.col("longest.before")).alias("silence_start"),
    )


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the feed delivered each day, what the relay rejected, and the longest silence."""
    return feed_health(read_table(spark, data_dir, "feed_messages"))


# Equivalent SQL (DuckDB).  A payload counts as JSON when DuckDB validates it and
# its top level is an object (``j`` is null otherwise, so no JSON function ever
# sees malformed text); integers are BIGINT or UBIGINT there.
_MESSAGES = """(SELECT received_at, payload,
        CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
             THEN payload END AS j
 FROM feed_messages)"""


def _str(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


_ID = "CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END"

EXTRACT_FEED_FIELDS_SQL = f"""
SELECT received_at, {_ID} AS id, {_str('$.id_str')} AS id_str, {_str('$.user.screen_name')} AS screen_name,
       {_str('$.lang')} AS lang, {_str('$.text')} AS text,
       CASE WHEN json_type(j, '$.truncated') = 'BOOLEAN' THEN CAST(json_extract(j, '$.truncated') AS BOOLEAN) END AS truncated,
       {_str('$.extended_tweet.full_text')} AS full_text
FROM {_MESSAGES} WHERE j IS NOT NULL
"""

_VERDICT = f"""
SELECT received_at, payload,
       CASE WHEN j IS NULL THEN 'bad_json'
            WHEN ({_ID}) IS NULL THEN 'no_id'
            WHEN ({_str('$.id_str')}) IS NULL THEN 'no_id_str'
            WHEN ({_str('$.extended_tweet.full_text')}) IS NULL THEN 'no_full_text' END AS reason,
       {_ID} AS id, {_str('$.id_str')} AS id_str, {_str('$.extended_tweet.full_text')} AS full_text
FROM {_MESSAGES}
"""

QUARANTINE_BAD_FEED_RECORDS_SQL = f"SELECT received_at, payload, reason FROM ({_VERDICT}) WHERE reason IS NOT NULL"

RELAY_FEED_TO_LINES_SQL = f"""
SELECT received_at, CAST(id AS VARCHAR) || ',' || id_str || replace(full_text, chr(10), ' ') || ' t_end ' AS value
FROM ({_VERDICT}) WHERE reason IS NULL
"""

EXPLODE_FEED_LINES_SQL = f"""
SELECT received_at, id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
FROM (SELECT received_at, id, string_split(full_text, chr(10)) AS parts
      FROM ({EXTRACT_FEED_FIELDS_SQL}) WHERE full_text IS NOT NULL)
"""

FEED_HEALTH_REPORT_SQL = f"""
WITH counts AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS messages, count(reason) AS rejected FROM ({_VERDICT}) GROUP BY day),
     gaps AS (SELECT received_at AS silence_start, (epoch_us(lead(received_at) OVER (ORDER BY received_at)) - epoch_us(received_at)) / 1e6 AS longest_silence
              FROM (SELECT DISTINCT received_at FROM feed_messages)),
     longest AS (SELECT CAST(silence_start AS DATE) AS day, longest_silence, silence_start FROM gaps WHERE longest_silence IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY CAST(silence_start AS DATE) ORDER BY longest_silence DESC, silence_start) = 1)
SELECT day, messages, rejected, longest_silence, silence_start FROM counts LEFT JOIN longest USING (day)
"""
