"""URL filters from dated lists, by an as-of join.

List entries are dated changes: from its day on, an entry blocks or allows a
host (with its subdomains) or a URL prefix, or is taken off the list.  Changes
become validity intervals, and every capture is judged by the entries that were
active when it was fetched, the most specific one first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.batches import stored

_DAY = 86_400


def validity_intervals(changes: DataFrame, target: str = "target", action: str = "action", since: str = "since") -> DataFrame:
    """``target, action, valid_from, valid_to`` (exclusive; null while it lasts).

    ``action`` is ``block``, ``allow`` or ``remove``.  Of changes at the same
    time the first in that order counts.  Changes without a target or time are
    left out.  Hosts and paths count in any case, so
    an entry for ``/Offers`` covers ``/offers`` too.
    """
    # A path counts with or without its final slash; "host/" stays apart from "host" with its subdomains.
    plain = F.regexp_replace(F.lower(target), "^([^/]+/.*[^/])/+$", "$1")
    rank = F.when(F.col("action") == "block", 0).when(F.col("action") == "allow", 1).otherwise(2)
    dated = (
        changes.select(plain.alias("target"), F.col(action).alias("action"), F.col(since).cast("timestamp").alias("valid_from"))
        .dropna()
        .groupBy("target", "valid_from")
        .agg(F.min_by("action", rank).alias("action"))
    )
    # A window holds the changes of one target only.
    following = F.lead("valid_from").over(Window.partitionBy("target").orderBy("valid_from"))
    return dated.select("target", "action", "valid_from", following.alias("valid_to")).where("action in ('block', 'allow')")


def url_targets(url: Column) -> Column:
    """Every list target that covers a URL: its host with all parent domains, and
    host and path cut after each part of the path, without a final slash."""
    plain = F.lower(F.regexp_replace(url, r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?", ""))
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/?#]*", 0), r"(:\d*)?\.?$", "")
    path = F.regexp_extract(plain, r"^[^/?#]*(/[^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.split(F.regexp_replace(path, "/+$", ""), "/")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.when(i == 1, "/").otherwise(F.array_join(F.slice(parts, 1, i), "/"))))
    return F.array_distinct(F.concat(parents, F.when(F.length(path) > 0, prefixes).otherwise(F.array().cast("array<string>"))))


def filter_urls(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at", bucket_days: int = 30) -> DataFrame:
    """``row`` (the columns of ``captures``), the ``matched`` target, its
    ``action`` and ``kept``.

    The longest active target decides.  Captures without a match, a URL or a
    fetch time are kept.  Both sides also join on buckets of ``bucket_days``, so
    captures of one host spread over time and meet only entries of that time.
    """
    bucket = lambda time: F.floor(F.unix_timestamp(time) / (bucket_days * _DAY))
    # An interval that still lasts ends with the last capture.
    last = captures.agg(F.max(F.col(fetched_at).cast("timestamp"))).first()[0]
    rows = captures.select(F.struct("*").alias("row"), F.col(url).alias("url"), F.col(fetched_at).cast("timestamp").alias("at"))
    if last is None:
        return rows.select("row", F.lit(None).cast("string").alias("matched"), F.lit(None).cast("string").alias("action"), F.lit(True).alias("kept"))
    entries = validity_intervals(changes).where(F.col("valid_from") <= F.lit(last))
    until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    # Written before it is joined: Spark broadcasts a small list, so captures stay where
    # they are, and for a large one splits the captures of a hot target such as "com".
    entries = stored(entries.withColumn("bucket", F.explode(F.sequence(bucket("valid_from"), bucket(until)))), "list-entries")

    # Equal fetches are judged once; only matches move on.
    fetches = rows.select("url", "at").dropna().distinct()
    wanted = fetches.select("url", "at", bucket("at").alias("bucket"), F.explode(url_targets(F.col("url"))).alias("target"))
    active = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    verdicts = (
        wanted.join(entries, ["target", "bucket"])
        .where(active)
        .groupBy("url", "at")
        .agg(F.max(F.struct(F.length("target"), "target", "action")).alias("best"))
    )
    judged = rows.join(verdicts, ["url", "at"], "left")
    return judged.select(
        "row", F.col("best.target").alias("matched"), F.col("best.action").alias("action"), F.coalesce(F.col("best.action") != "block", F.lit(True)).alias("kept")
    )
