"""Toxicity scores from a linear classifier over character n-grams whose
features are scaled by naive Bayes log-count ratios.

The presence of each hashed character n-gram (lower case, 3 to 5 characters) is
weighed by the log ratio of its document frequencies in toxic and other labelled
texts; a logistic regression is fitted on the scaled features.  Texts are read
whole, in blocks, so memory does not grow with their length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import fold_texts, map_texts
from tidings.llm.labelled import labelled_sample

SIZES = (3, 4, 5)
BUCKETS = 1 << 20
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def gram_hits(texts: list[str], table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of (row, hashed n-gram) over ``texts``.

    With a ``table`` (bucket to feature number, or -1), only n-grams that are
    features count, and feature numbers stand for buckets.
    """
    width = len(table) if table is not None else BUCKETS
    found = []
    # A separator that no n-gram may hold keeps neighbouring texts apart.
    joined = "\0".join(t.lower().replace("\0", " ") for t in texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(codes == 0)
    step = 1 << 20
    for start in range(0, len(codes), step):
        block = codes[start : start + step + max(SIZES) - 1]
        mixed = None
        for size in range(1, max(SIZES) + 1):
            n = len(block) - size + 1
            if n <= 0:
                break
            term = block[size - 1 :] * _MULTIPLIERS[size - 1]
            mixed = term.copy() if mixed is None else ((mixed[:n] << np.uint32(5)) | (mixed[:n] >> np.uint32(27))) ^ term
            if size not in SIZES:
                continue
            hashed = mixed[: min(n, step)]
            bucket = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(12)
            if table is not None:
                feature = table[bucket]
                at = np.flatnonzero(feature >= 0)
                bucket = feature[at]
            else:
                at = np.arange(len(bucket))
            row = np.searchsorted(ends, at + start)
            inside = at + start + size <= ends[np.minimum(row, len(ends) - 1)]
            found.append(_distinct(row[inside].astype(np.int64) * width + bucket[inside]))
    pairs = _distinct(np.concatenate(found)) if found else np.empty(0, np.int64)
    return pairs // width, pairs % width


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats hashing at these sizes."""
    values = np.sort(values)
    return values[np.flatnonzero(np.diff(values, prepend=-1))]


@dataclass(frozen=True)
class ToxicityModel:
    """``table`` maps an n-gram bucket to a feature or -1; ``weights`` already
    hold the naive Bayes scaling."""

    table: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic label, per text."""
        rows, features = gram_hits(texts, self.table)
        z = self.bias + np.bincount(rows, self.weights[features], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def log_count_ratios(positive: np.ndarray, negative: np.ndarray, n_positive: int, n_negative: int, smoothing: float) -> np.ndarray:
    """Log ratio of smoothed document frequencies in the two classes."""
    return np.log((positive + smoothing) / (n_positive + 2 * smoothing)) - np.log(
        (negative + smoothing) / (n_negative + 2 * smoothing)
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 30) -> tuple[np.ndarray, float]:
    """L2-regularised logistic regression by Newton steps; the bias is free."""
    x1 = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x1.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        gradient = x1.T @ (p - y) + ridge * w
        curvature = (x1 * (p * (1 - p) + 1e-9)[:, None]).T @ x1 + np.diag(ridge)
        move = np.linalg.solve(curvature, gradient)
        w -= move
        if np.abs(move).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 8_000,
    n_features: int = 512,
    smoothing: float = 1.0,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents.

    The ``n_features`` n-grams whose document frequencies differ most between
    the classes (as a two-sample z value) become features.  Without labelled
    rows of both classes, every text scores the smoothed share of toxic rows.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    n_negative, n_positive = (int(sample.where(F.col("label") == k).count()) for k in (0, 1))
    bias = float(np.log((n_positive + 1) / (n_negative + 1)))
    if not n_positive or not n_negative:
        return ToxicityModel(np.full(BUCKETS, -1, np.int16), np.zeros(1), bias)

    def count(blocks):
        counts = np.zeros((2, BUCKETS), np.int64)
        for texts, classes in blocks:
            rows, buckets = gram_hits(texts)
            toxic = np.array(classes)[rows] == 1
            counts[1] += np.bincount(buckets[toxic], minlength=BUCKETS)
            counts[0] += np.bincount(buckets[~toxic], minlength=BUCKETS)
        used = np.flatnonzero(counts.any(0))
        yield used, counts[1][used], counts[0][used]

    p, q = F.col("positive") / n_positive, F.col("negative") / n_negative
    pooled = (F.col("positive") + F.col("negative") + 1) / (n_positive + n_negative)
    top = (
        fold_texts(sample, ["text", "label"], "bucket long, positive long, negative long", count)
        .groupBy("bucket")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
        .orderBy(F.desc(F.abs(p - q) / F.sqrt(pooled)), "bucket")
        .limit(n_features)
        .toPandas()
    )
    ratios = log_count_ratios(top.positive.to_numpy(), top.negative.to_numpy(), n_positive, n_negative, smoothing)
    table = np.full(BUCKETS, -1, np.int16)
    table[top.bucket.to_numpy()] = np.arange(len(top))
    width = len(top)

    def presence(texts: list[str]) -> list[list[bytes]]:
        matrix = np.zeros((len(texts), width), bool)
        matrix[gram_hits(texts, table)] = True
        return [[row.tobytes() for row in np.packbits(matrix, axis=1)]]

    # At most max_rows rows of n_features bits reach the driver.
    rows = map_texts(sample, "text", ["label"], "bits binary", lambda: presence).toPandas().sort_values(["label", "bits"])
    bits = np.frombuffer(b"".join(map(bytes, rows.bits)), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1)[:, :width] * ratios
    weights, bias = fit_logistic(x, rows.label.to_numpy().astype(float), penalty)
    return ToxicityModel(table, weights * ratios, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns and the ``score`` (0 to 1) of every whole text; a null
    text scores as an empty one."""
    return map_texts(docs, text, keep, "score double", lambda: lambda texts: [model.score(texts)])
