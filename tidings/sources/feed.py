"""Parsing raw feed messages (one JSON text per row).

Each payload is parsed once into Spark's binary ``VARIANT`` with
``try_parse_json`` -- a JVM-native parser that returns null instead of failing
the job on cut-off or malformed text -- and fields are read from the variant
with a check of their JSON type, so ``"id": "7"`` is not mistaken for the
integer 7 and ``"id_str": 7`` is not mistaken for a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reasons a relay skips a message, in the order they are checked.
BAD_JSON = "bad_json"
NO_ID = "no_id"
NO_ID_STR = "no_id_str"
NO_FULL_TEXT = "no_full_text"


@contextmanager
def _repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Parse objects with repeated keys, the last value winning.  Spark reads the
    setting when a query is built, so it is put back right after."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with the column ``value``, computed once a row: the optimiser does not copy
    an expression inside a generator into the filters and columns that use it."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def _json_type(v: Column, path: str) -> Column:
    """The JSON type of a field as Spark names it (BIGINT, STRING, BOOLEAN,
    OBJECT<...>, VOID for JSON null, DECIMAL(p,s), ...); null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _typed(v: Column, path: str, json_type: str, spark_type: str) -> Column:
    return F.when(_json_type(v, path) == json_type, F.variant_get(v, path, spark_type))


def _parsed(messages: DataFrame, payload: str, keep: tuple[str, ...]) -> DataFrame:
    """``*keep, payload`` and ``_v``: the payload as a VARIANT when it is one
    syntactically valid JSON object, else null.

    The parser ignores what follows the first value, so the payload is parsed as
    the first element of an array that ends with its own digest: anything more
    than one value breaks the array or moves the digest.
    """
    col = F.col(payload)
    columns = list(dict.fromkeys([*keep, payload]))
    with _repeated_keys(messages.sparkSession):
        framed = F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"'), F.md5(col), F.lit('"]')))
        staged = _once(messages.select(*columns), framed, "_framed")
    value = F.col("_framed")
    whole = (F.try_variant_get(value, "$[1]", "string") == F.md5(col)) & _json_type(value, "$[0]").startswith("OBJECT")
    return _once(staged, F.when(whole, F.variant_get(value, "$[0]", "variant")), "_v").select(*columns, "_v")


def _fields(v: Column) -> list[Column]:
    return [
        _typed(v, "$.id", "BIGINT", "bigint").alias("id"),
        _typed(v, "$.id_str", "STRING", "string").alias("id_str"),
        _typed(v, "$.user.screen_name", "STRING", "string").alias("screen_name"),
        _typed(v, "$.lang", "STRING", "string").alias("lang"),
        _typed(v, "$.text", "STRING", "string").alias("text"),
        _typed(v, "$.truncated", "BOOLEAN", "boolean").alias("truncated"),
        _typed(v, "$.extended_tweet.full_text", "STRING", "string").alias("full_text"),
    ]


def post_fields(messages: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Typed post fields of every message, all null where the payload is not one valid
    JSON object.

    Columns: ``*keep, id, id_str, screen_name, lang, text, truncated,
    full_text``.  A field of the wrong JSON type is null; the long form is
    ``extended_tweet.full_text`` when it is a string.
    """
    return _parsed(messages, payload, keep).select(*keep, *_fields(F.col("_v")))


def feed_fields(messages: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """The columns of ``post_fields`` for the messages that are one valid JSON object."""
    return _parsed(messages, payload, keep).where(F.col("_v").isNotNull()).select(*keep, *_fields(F.col("_v")))


def deletion_notices(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """``id``, distinct, of the posts that the feed asks to delete: whole numbers of up to
    64 bits at ``delete.status.id`` of a valid JSON object."""
    named = _parsed(messages, payload, ()).select(_typed(F.col("_v"), "$.delete.status.id", "BIGINT", "bigint").alias("id"))
    return named.where(F.col("id").isNotNull()).distinct()


def relay_verdict(messages: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Every message with the relay's verdict: ``*keep, payload, reason, id,
    id_str, full_text``, the id as its decimal text.  ``reason`` is null for accepted messages, else the first
    failed check: bad JSON, no integer id, no string id_str, no string long form."""
    v = F.col("_v")
    # Whole numbers of any size count as ids; beyond 64 bits they are decimals of 19 digits or more.
    id_ = F.when(_json_type(v, "$.id").rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"), F.variant_get(v, "$.id", "string"))
    id_str, full_text = _typed(v, "$.id_str", "STRING", "string"), _typed(v, "$.extended_tweet.full_text", "STRING", "string")
    read = F.struct(v.isNull().alias("bad"), id_.alias("id"), id_str.alias("id_str"), full_text.alias("full_text"))
    typed = _once(_parsed(messages, payload, keep), read, "_read").select(*keep, payload, "_read.*")
    reason = (
        F.when(F.col("bad"), F.lit(BAD_JSON))
        .when(F.col("id").isNull(), F.lit(NO_ID))
        .when(F.col("id_str").isNull(), F.lit(NO_ID_STR))
        .when(F.col("full_text").isNull(), F.lit(NO_FULL_TEXT))
    )
    return typed.select(*keep, payload, reason.alias("reason"), "id", "id_str", "full_text")


def frame_line(id_col: Column, id_str_col: Column, text_col: Column) -> Column:
    """The relay's text line: ``<id>,<id_str><text> t_end `` with each line feed
    of the text turned into a space.  No separator stands between id_str and the
    text, so the id is glued to the first word."""
    return F.concat(
        id_col.cast("string"), F.lit(","), id_str_col, F.replace(text_col, F.lit("\n"), F.lit(" ")), F.lit(" t_end ")
    )
