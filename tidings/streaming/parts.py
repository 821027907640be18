"""Tables that a stream writes batch by batch and that survive restarts.

Every micro-batch writes a folder of its own, named by the batch number.  A batch
that is run again after a failure writes another one; only complete folders are read,
and one per batch.  Nothing is ever overwritten or appended to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import child_folders, path_exists


def write_part(rows: DataFrame, root: str, batch_id: int) -> str:
    """Write the rows of one micro-batch; returns the folder's name."""
    name = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{root}/{name}")
    return name


def complete_parts(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete folders below ``root`` in the order of their batches,
    one per batch."""
    by_batch: dict[str, str] = {}
    for name in sorted(child_folders(spark, root)):
        if path_exists(spark, f"{root}/{name}/_SUCCESS"):
            by_batch[name.split("-")[0]] = name
    return list(by_batch.values())


def read_parts(spark: SparkSession, root: str, schema: str, last: int | None = None) -> DataFrame:
    """Rows of all batches, or of the ``last`` ones (none yet: no rows)."""
    names = complete_parts(spark, root)
    if last is not None:
        names = names[-last:]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{name}" for name in names])


class CurrentRows:
    """A table that keeps one row per ``key``: the one that comes last in ``order``.

    Batches only add their own rows.  Once these have grown to a quarter of the
    merged table, or on request, all are merged into a new table with one row per
    key; so rows are rewritten a bounded number of times on average.  Rows that were
    added twice change nothing.  One stream writes a table at a time.  Folders that
    a merge has replaced stay until their owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, order: Column) -> None:
        self.spark, self.schema, self.key, self.order = spark, schema, key, order
        self.added, self.merged = f"{root}/added", f"{root}/merged"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch, at most one per key."""
        write_part(rows, self.added, batch_id)
        new, old = self._unmerged(), self._merged()
        if old is None or 4 * self._read(new).count() >= self._read([old]).count():
            self.merge()

    def merge(self) -> None:
        """Write the current rows as one table, unless nothing was added since the last time."""
        new = self._unmerged()
        if new:
            # Named like the newest part in it.
            self.read().write.parquet(f"{self.merged}/{new[-1].rsplit('/', 1)[1]}-{uuid.uuid4().hex[:8]}")

    def read(self) -> DataFrame:
        """One current row per key."""
        new, old = self._unmerged(), self._merged()
        if not new:
            return self._read([old] if old else [])
        rows = self._read([*new, *([old] if old else [])])
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*rows.columns), self.order).alias("row"))
        return latest.select("row.*")

    def _merged(self) -> str | None:
        names = complete_parts(self.spark, self.merged)
        return f"{self.merged}/{names[-1]}" if names else None

    def _unmerged(self) -> list[str]:
        merged = complete_parts(self.spark, self.merged)
        # A batch that runs again holds the same rows, so its number is enough.
        until = merged[-1].split("-")[0] if merged else ""
        return [f"{self.added}/{name}" for name in complete_parts(self.spark, self.added) if name.split("-")[0] > until]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
