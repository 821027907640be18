"""Hard negatives for contrastive training: vectors of another label that score
nearly as high with an anchor as its positives do.

Each vector is stored with summaries of its segments: mean and deviation, for one,
then eight, then 32 segments.  The product of two segments lies within the product
of their deviations around that of their means, so summaries bound a score from
both sides.  Pairs that can't reach a list any more fall out level by level, and
only the rest are scored exactly.

Anchors are the query set.  They go out in blocks of bounded size, and each block
is held against all rows where these lie; a task keeps the best rows of each list
and passes on only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.batches import stored

LEVELS = (1, 8, 32)
# Anchors of a block and rows that are held against them at once.
BLOCK, ROWS = 4096, 1024
_ROW = "id long, label long, v array<long>, means binary, deviations binary"
_FOUND = "list long, id long, score long"
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Block(NamedTuple):
    """Anchors and the lists to fill for them; a list takes scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    anchor: np.ndarray  # of each list
    low: np.ndarray
    high: np.ndarray


def segment_summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of all levels' segments, both times the root of the
    segment's length, so that plain products bound the scores."""
    x, means, deviations = vectors.astype(np.float64), [], []
    for level in LEVELS:
        for part in np.array_split(x, min(level, x.shape[1]), axis=1):
            mean = part.mean(1, keepdims=True)
            means.append(mean[:, 0] * part.shape[1] ** 0.5)
            deviations.append(np.sqrt(((part - mean) ** 2).sum(1)))
    return np.stack(means, 1).astype(np.float32), np.stack(deviations, 1).astype(np.float32)


def possible(block: Block, means: np.ndarray, deviations: np.ndarray, need: np.ndarray, cap: np.ndarray) -> np.ndarray:
    """Anchors by rows: false where the bounds of some level show that a score is
    below the anchor's ``need`` or above its ``cap``."""
    left = np.ones((len(block.ids), len(means)), bool)
    length = lambda m, d: np.hypot(m[:, 0], d[:, 0])
    # More than single precision can be off by.
    slack = 1e-4 * np.outer(length(block.means, block.deviations), length(means, deviations)) + 1
    start = 0
    for level in LEVELS:
        at = slice(start, start + min(level, block.vectors.shape[1]))
        start = at.stop
        centre, reach = block.means[:, at] @ means[:, at].T, block.deviations[:, at] @ deviations[:, at].T + slack
        left &= (centre + reach >= need[:, None]) & (centre - reach <= cap[:, None])
    return left


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("v").to_pylist()
        summaries: list[tuple[bytes, bytes]] = [(b"", b"")] * len(vectors)
        lengths = np.array([len(v) for v in vectors])
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            x = np.array([vectors[i] for i in own])
            # The largest possible score must fit 64 bits.
            if ((x.astype(np.float64) ** 2).sum(1) >= 2.0**62).any():
                raise ValueError("vector components are too large for exact 64-bit scores")
            for i, m, d in zip(own, *segment_summaries(x), strict=True):
                summaries[i] = (m.tobytes(), d.tobytes())
        columns = [pa.array(c, pa.binary()) for c in zip(*summaries, strict=True)] if summaries else [pa.array([], pa.binary())] * 2
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["id", "label", "v", "means", "deviations"])


def _arrays(table: pa.Table | pa.RecordBatch, length: int) -> list[np.ndarray]:
    """Ids, labels, vectors and summaries of the rows with vectors of this length."""
    table = table.filter(pc.equal(pc.list_value_length(table["v"]), length))
    ids, labels = (np.asarray(table[c], np.int64) for c in ("id", "label"))
    vectors = np.array(table["v"].to_pylist(), np.int64).reshape(-1, length)
    return [ids, labels, vectors, *(np.frombuffer(b"".join(table[c].to_pylist()), np.float32).reshape(len(ids), -1) for c in ("means", "deviations"))]


def _best(found: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` best of each list; rows are list, id and score."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    starts = np.flatnonzero(np.concatenate([[True], found[0, 1:] != found[0, :-1]]))
    rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    return found[:, rank < size]


def _fill_lists(rows: DataFrame, block: Block, size: int, same_label: bool) -> DataFrame:
    """``list, id, score``: per list, the ``size`` best rows of the anchor's label or of others."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        by_anchor = np.argsort(block.anchor, kind="stable")
        first = np.searchsorted(block.anchor[by_anchor], np.arange(len(block.ids) + 1))
        low, best = block.low.copy(), np.empty((3, 0), np.int64)
        cap = np.full(len(block.ids), -np.inf)
        np.maximum.at(cap, block.anchor, block.high)
        for batch in batches:
            every = _arrays(batch, block.vectors.shape[1])
            for start in range(0, len(every[0]), ROWS):
                ids, labels, vectors, means, deviations = (c[start : start + ROWS] for c in every)
                need = np.full(len(block.ids), np.inf)
                np.minimum.at(need, block.anchor, low)
                left = ((block.labels[:, None] == labels) == same_label) & (block.ids[:, None] != ids)
                a, x = np.nonzero(left & possible(block, means, deviations, need, cap))
                scores = np.empty(len(a), np.int64)
                for i in range(0, len(a), 100_000):
                    part = slice(i, i + 100_000)
                    scores[part] = np.einsum("ij,ij->i", block.vectors[a[part]], vectors[x[part]])
                keep = (scores >= need[a]) & (scores <= cap[a])
                a, x, scores = a[keep], x[keep], scores[keep]
                # Each score meets all lists of its anchor.
                lists = first[a + 1] - first[a]
                pair = np.repeat(np.arange(len(a)), lists)
                to = by_anchor[np.repeat(first[a] - np.cumsum(lists) + lists, lists) + np.arange(len(pair))]
                fits = (scores[pair] >= low[to]) & (scores[pair] <= block.high[to])
                best = _best(np.concatenate([best, [to[fits], ids[x[pair[fits]]], scores[pair[fits]]]], axis=1), size)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(low)) == size)
                last = np.searchsorted(best[0], full, "right") - 1
                low[full] = np.maximum(low[full], best[2, last])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["list", "id", "score"])

    order = Window.partitionBy("list").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(fill, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return stored(found, "filled-lists")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    id_col: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector`` holds whole numbers.  For each row that satisfies ``is_anchor`` (an
    expression on ``id``), its ``positives`` best other rows of the same label are
    found, and for each of them the ``negatives`` best rows of other labels whose
    score is within ``percent`` of the positive's.  Equal scores order by id.

    Rows with a null id, label, vector or component and empty vectors take no part;
    equal rows count once; vectors of different lengths are not compared.  Scores
    that may pass 64 bits raise an error.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("v"))
    rows = rows.dropna().where(F.forall("v", F.isnotnull) & (F.size("v") > 0)).distinct()
    rows = stored(rows.mapInArrow(_summarised, _ROW), "summarised-vectors")

    anchors = rows.where(is_anchor).withColumn("length", F.size("v"))
    sizes = {r["length"]: -(-r["count"] // BLOCK) for r in anchors.groupBy("length").count().collect()}
    result = None
    for length, blocks in sorted(sizes.items()):
        for number in range(blocks):
            block = anchors.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).drop("length")
            parts = _arrays(block.toArrow(), length)
            count = len(parts[0])
            if not count:
                continue
            every = Block(*parts, np.arange(count), np.full(count, _LOWEST), np.full(count, _HIGHEST))
            # At most the lists of one block: bounded, like the block itself.
            near = _fill_lists(rows, every, positives, same_label=True).orderBy("list", "rank").toArrow()
            anchor, positive, score = (np.asarray(near[c], np.int64) for c in ("list", "id", "score"))
            if not len(anchor):
                continue
            low, high = (-(-score * percent[0] // 100), score * percent[1] // 100)
            found = _fill_lists(rows, Block(*parts, anchor, low, high), negatives, same_label=False)
            lists = pa.table({"list": np.arange(len(anchor)), "anchor_id": parts[0][anchor], "positive_id": positive, "positive_score": score})
            named = found.join(F.broadcast(rows.sparkSession.createDataFrame(lists)), "list")
            named = named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            result = named if result is None else result.union(named)
    if result is None:
        names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], names)
    return result
