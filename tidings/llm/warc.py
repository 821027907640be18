"""WARC archives of web pages: writing captures, reading records, and assembling
the records of one capture.

A capture is three records: the request, the response (or a revisit, when an
earlier response has the same payload) and metadata.  Request and metadata name
the response in ``WARC-Concurrent-To``.  Files are gzipped as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tidings.llm.batches import stored
from tidings.llm.skew import look_up

_END = "\r\n"
# A record ends with two line ends; the next one starts with the version.
_GAP = "\r\n\r\n"
_NEXT = "\r\n\r\nWARC/1."
_RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "fields map<string, string>, payload binary, payload_bytes long, payload_digest string"
)


def _record_id(kind: str, row: Column) -> Column:
    h = F.md5(F.concat(F.lit(kind), row.cast("string")))
    return F.regexp_replace(h, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(headers: list[tuple[str, Column | str | None]], block: Column) -> Column:
    """Text of a record without its end; headers with null values are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v, F.lit(_END)) for name, v in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END + _END))
    return F.concat(F.lit(f"WARC/1.1{_END}"), *[F.coalesce(line, F.lit("")) for line in lines], length, block)


def write_captures(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_revisit: int = 100) -> None:
    """Archive every row of ``pages`` below ``path``.

    Of captures with equal payloads of at least ``min_revisit`` bytes, the one
    with the smallest page id holds the payload and the others revisit it; among
    rows with that same id, one is chosen.  A null page is an empty payload; null
    ids come last.  Line ends in urls are removed.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("string").alias("page"), F.col(page_id).alias("id"), F.regexp_replace(url, r"[\r\n]", "").alias("url"), payload.alias("payload"))
    rows = rows.withColumns(
        {"row": F.monotonically_increasing_id(), "digest": F.sha2(F.encode("payload", "utf-8"), 256), "bytes": F.octet_length("payload")}
    )
    # Written once, so that row numbers hold for both sides of the join below.
    rows = stored(rows, "captures", "zstd")
    same = rows.where(F.col("bytes") >= min_revisit).groupBy("digest")
    first = same.agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    first = first.where("n > 1").select("digest", F.col("first.row").alias("first_row"))
    # A payload that many pages share stays where it is.
    rows = look_up(rows, first, "digest")
    revisit = F.col("first_row").isNotNull() & (F.col("first_row") != F.col("row"))

    response = _record_id("response", F.col("row"))
    target = ("WARC-Target-URI", F.col("url"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("bytes").cast("string"), F.lit(_GAP)
    )
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))
    records = F.array(
        _record(
            [
                ("WARC-Type", "request"),
                ("WARC-Record-ID", _record_id("request", F.col("row"))),
                ("WARC-Concurrent-To", response),
                target,
                ("Content-Type", "application/http;msgtype=request"),
            ],
            F.concat(F.lit(f"GET / HTTP/1.1{_END}Host: "), host, F.lit(_GAP)),
        ),
        _record(
            [
                ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                ("WARC-Record-ID", response),
                ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first_row")))),
                ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                target,
                ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
                ("Content-Type", "application/http;msgtype=response"),
            ],
            F.when(revisit, http).otherwise(F.concat(http, "payload")),
        ),
        _record(
            [
                ("WARC-Type", "metadata"),
                ("WARC-Record-ID", _record_id("metadata", F.col("row"))),
                ("WARC-Concurrent-To", response),
                target,
                ("Content-Type", "application/warc-fields"),
            ],
            F.coalesce(F.concat(F.lit("page-id: "), "page", F.lit(_END)), F.lit("")),
        ),
    )
    rows.select(F.explode(records)).write.option("lineSep", _GAP).option("compression", "gzip").text(path)


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split(_END))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _parsed(head: dict[str, str], block: bytes) -> tuple:
    kind, payload, fields = head.get("warc-type"), None, {}
    if kind == "response":
        payload = block.partition(_GAP.encode())[2]
    elif kind == "metadata":
        fields = _headers(block)
    digest = hashlib.sha256(payload).hexdigest() if payload is not None else None
    return (
        head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"),
        list(fields.items()), payload, None if payload is None else len(payload), digest,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped archives below ``path``.

    Files are cut where a record seems to start.  ``Content-Length`` decides: a
    payload that holds such a place itself is put together again, and a record that
    the text reader has left behind another one is read from there.
    """

    types = to_arrow_schema(_parse_datatype_string(_RECORD))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, parts, missing, following = {}, [], 0, _NEXT.encode()
        for batch in batches:
            rows = []
            for piece in batch.column(0).to_pylist():
                if missing:
                    piece = following + piece
                while True:
                    if not missing:
                        raw, _, piece = piece.partition(_GAP.encode())
                        head, parts = _headers(raw), []
                        missing = int(head.get("content-length", 0))
                    parts.append(piece[:missing])
                    piece, missing = piece[missing:], missing - len(parts[-1])
                    if missing:
                        break
                    rows.append(_parsed(head, b"".join(parts)))
                    if not piece.startswith(following):
                        break
                    piece = piece.removeprefix(following)
            columns = zip(*rows, strict=True) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)
        if missing:
            raise ValueError(f"an archive ends {missing} bytes before its last record does")

    lines = spark.read.option("lineSep", _NEXT).text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` (or revisit) and
    ``metadata``, joined through their concurrent-to identifiers.  Parts that an
    archive lacks are null."""
    columns = [c for c in records.columns if c != "record_type"]
    part = lambda *kinds: F.any_value(F.when(F.col("record_type").isin(*kinds), F.struct("record_type", *columns)), F.lit(True))
    return (
        records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))
    )
