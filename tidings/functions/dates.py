"""Parsing the date strings of corpora and feeds."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a post's date as its source writes it, e.g.
# ``Tue May 05 23:10:00 PDT 2009``: weekday, month, day, 24-hour time, the
# literal zone, year -- single spaces between.
_POST_DATE_SHAPE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) {zone} ([0-9]{4})\z"


def parse_pdt_date(c: Column | str) -> Column:
    """Calendar date of a ``Www Mmm d HH:MM:SS PDT yyyy`` string, as the rated corpus has it."""
    return parse_post_date(c, "PDT")


def parse_post_date(c: Column | str, zone: str) -> Column:
    """Calendar date of a ``Www Mmm d HH:MM:SS <zone> yyyy`` string, with no zone shift.

    The weekday must be an English one but need not fit the date; another zone, a malformed or impossible date or time, or null gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    shape = _POST_DATE_SHAPE.replace("{zone}", re.escape(zone))
    month_day_time = F.regexp_extract(col, shape, 1)
    year = F.regexp_extract(col, shape, 2)
    stamp = F.try_to_timestamp(F.concat_ws(" ", month_day_time, year), F.lit("MMM d HH:mm:ss yyyy"))
    return F.when(col.rlike(shape), F.to_date(stamp))


# Shape of the feed's creation time, e.g. ``Mon Mar 02 00:06:58 +0000 2026``.
_FEED_TIME_SHAPE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"


def parse_feed_time(c: Column | str) -> Column:
    """The instant of a feed ``created_at`` string (``Www Mmm dd HH:MM:SS +zzzz yyyy``);
    null when the text has another shape or names an impossible time."""
    col = F.col(c) if isinstance(c, str) else c
    body = F.regexp_extract(col, _FEED_TIME_SHAPE, 1)
    return F.when(col.rlike(_FEED_TIME_SHAPE), F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss Z yyyy")))
