"""Run a function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tidings.session import new_run_dir

# Characters of text handed to a function at once; one longer text goes alone.
BLOCK_CHARS = 4_000_000


def text_blocks(texts: Sequence[str], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` that hold at most ``limit`` characters or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: str,
    make: Callable[[], Callable[[list[str]], Sequence[Any]]],
    lengths: bool = False,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``keep`` columns of ``df`` and the columns that a function derives from texts.

    ``make`` runs once per task and returns that function; it gets a list of
    texts (null texts as empty ones) and returns one sequence per column of
    ``fields``.  With ``lengths``, it returns first how many rows each text
    yields, and the kept columns repeat accordingly.
    """
    added = _parse_datatype_string(fields)
    # Own names keep columns of the input and added ones apart, whatever they are called.
    inner = df.select(F.col(text).alias("t"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)])
    schema = StructType(inner.schema.fields[1:])
    for i, field in enumerate(added.fields):
        schema = schema.add(f"a{i}", field.dataType, True)

    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for part in text_blocks(texts, block_chars):
                rows = batch.slice(part.start, part.stop - part.start)
                out = list(function(texts[part]))
                kept = rows.columns[1:]
                if lengths:
                    repeats = pa.array([i for i, n in enumerate(out.pop(0)) for _ in range(n)], pa.int64())
                    kept = [c.take(repeats) for c in kept]
                made = [
                    v if isinstance(v, pa.Array) else pa.array(v, f.type, from_pandas=False)
                    for v, f in zip(out, list(types)[len(kept):], strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=types)

    mapped = inner.mapInArrow(run, schema)
    return mapped.select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)],
        *[F.col(f"a{i}").alias(f.name) for i, f in enumerate(added.fields)],
    )


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of what went
    before, and several readers share one computation.
    """
    path = new_run_dir(df.sparkSession, f"{name}-{uuid4().hex[:6]}")
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_texts(
    df: DataFrame, columns: Sequence[str], fields: str, fold: Callable[[Iterator[list[list[Any]]]], Iterator[Sequence[Any]]]
) -> DataFrame:
    """Rows that ``fold`` makes of all texts of a task.

    ``columns`` start with the text column.  ``fold`` gets an iterator over
    blocks, each a list of values per column, and yields sequences of column
    values for ``fields``; it can sum over a whole task before it yields.
    """
    schema = _parse_datatype_string(fields)
    inner = df.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])

    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[list[list[Any]]]:
            for batch in batches:
                values = [c.to_pylist() for c in batch.columns]
                values[0] = [t or "" for t in values[0]]
                for part in text_blocks(values[0]):
                    yield [v[part] for v in values]

        for out in fold(blocks()):
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out, types, strict=True)], schema=types)

    return inner.mapInArrow(run, schema)
