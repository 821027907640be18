"""Cleaning relayed text lines (``socket_lines``), step by step and as a whole.

The relay frames each post as ``<id>,<id_str><text> t_end `` and the stream
cleaner turns that line into ``value, id, text``.  Each step is exposed as its
own job over the whole table so it can be inspected in isolation; all of them
are single projections (no shuffle) that Spark fuses into one code-generated
stage next to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidings.functions import text as T
from tidings.sources.tables import read_table


def clean_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``value`` cleaned by the stream cleaner, plus ``id`` and ``text`` split at
    its first comma.  Works on batch and streaming DataFrames alike."""
    source = F.col(column)
    if isinstance(lines.schema[column].dataType, BinaryType):
        source = T.decode_utf8(source)
    cleaned = lines.select(T.clean_line(source).alias("value"))
    return cleaned.select("value", T.line_id("value").alias("id"), T.line_text("value").alias("text"))


def clean_stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relayed line, cleaned as the streaming job does: value, id, text."""
    return clean_lines(read_table(spark, data_dir, "socket_lines"))


def split_relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw relayed lines split at the first comma, without cleaning."""
    lines = read_table(spark, data_dir, "socket_lines")
    return lines.select("arrived_at", T.line_id("value").alias("id"), T.line_text("value").alias("text"))


def _one_step(spark: SparkSession, data_dir: str, step: Callable[[str], Column]) -> DataFrame:
    lines = read_table(spark, data_dir, "socket_lines")
    return lines.select("arrived_at", step("value").alias("value"))


def flatten_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines with line feeds and carriage returns turned into spaces."""
    return _one_step(spark, data_dir, T.flatten_newlines)


def strip_line_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines without links (``http`` and the non-space run after it)."""
    return _one_step(spark, data_dir, T.strip_urls)


def strip_line_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines without ``@user`` mentions."""
    return _one_step(spark, data_dir, T.strip_mentions)


def strip_line_hash_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines without ``#`` characters; tag words stay."""
    return _one_step(spark, data_dir, T.strip_hash_marks)


def strip_line_repost_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines without upper-case ``RT``, wherever it occurs."""
    return _one_step(spark, data_dir, T.strip_repost_marker)


def strip_line_colons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines without ASCII colons."""
    return _one_step(spark, data_dir, T.strip_colons)


def strip_line_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines without ASCII double quotes."""
    return _one_step(spark, data_dir, T.strip_quotes)


def keep_line_alnum_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed lines reduced to ASCII letters, digits, commas and single spaces."""
    return _one_step(spark, data_dir, T.keep_alnum_comma)


# Equivalent SQL (DuckDB dialect) for the jobs above, over a view ``socket_lines``.
# RE2's \S misses the vertical tab, so whitespace is spelled out.
_FLATTEN = "regexp_replace(regexp_replace(value, '\\n\\r', ' ', 'g'), '[\\n\\r]', ' ', 'g')"
_URLS = "regexp_replace({}, 'http[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"
_MENTIONS = "regexp_replace({}, '@[A-Za-z0-9_]+', '', 'g')"
_HASH = "replace({}, '#', '')"
_RT = "replace({}, 'RT', '')"
_COLON = "replace({}, ':', '')"
_QUOTE = "replace({}, '\"', '')"
_ALNUM = "regexp_replace({}, '[^A-Za-z0-9,]+', ' ', 'g')"


def _chain(*templates: str) -> str:
    expr = _FLATTEN
    for t in templates:
        expr = t.format(expr)
    return expr


_CLEANED = _chain(_URLS, _MENTIONS, _HASH, _RT, _COLON, _QUOTE, _ALNUM)

CLEAN_STREAM_LINES_SQL = f"""
SELECT value, split_part(value, ',', 1) AS id,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS text
FROM (SELECT {_CLEANED} AS value FROM socket_lines)
"""

SPLIT_ID_TEXT_SQL = """
SELECT arrived_at, split_part(value, ',', 1) AS id,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS text
FROM socket_lines
"""

FLATTEN_NEWLINES_SQL = f"SELECT arrived_at, {_FLATTEN} AS value FROM socket_lines"
STRIP_URLS_SQL = f"SELECT arrived_at, {_URLS.format('value')} AS value FROM socket_lines"
STRIP_MENTIONS_SQL = f"SELECT arrived_at, {_MENTIONS.format('value')} AS value FROM socket_lines"
STRIP_HASH_MARKS_SQL = f"SELECT arrived_at, {_HASH.format('value')} AS value FROM socket_lines"
STRIP_REPOST_MARKER_SQL = f"SELECT arrived_at, {_RT.format('value')} AS value FROM socket_lines"
STRIP_COLONS_SQL = f"SELECT arrived_at, {_COLON.format('value')} AS value FROM socket_lines"
STRIP_QUOTES_SQL = f"SELECT arrived_at, {_QUOTE.format('value')} AS value FROM socket_lines"
KEEP_ALNUM_COMMA_SQL = f"SELECT arrived_at, {_ALNUM.format('value')} AS value FROM socket_lines"
