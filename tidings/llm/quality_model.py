"""Document quality from random-indexing word vectors and a small network.

Every vocabulary token has a sparse random index vector; a token's word vector
adds the index vectors of the tokens around it.  A document is the mean of its
word vectors, read by a two-layer network whose probabilities are calibrated
with a temperature fitted on rows that the training steps did not see.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import fold_texts, map_texts
from tidings.llm.labelled import labelled_sample

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
# Tokens outside the vocabulary read as their shape; a token equal to the one
# before it reads as a repeat.
SHAPES = ("<repeat>", "<lower>", "<title>", "<upper>", "<digits>", "<mixed>", "<marks>", "<empty>")
REPEAT, LOWER, TITLE, UPPER, DIGITS, MIXED, MARKS, EMPTY = range(len(SHAPES))
DIMENSIONS = 64
WINDOW = 2
SLICE = 50_000  # tokens whose contexts are held at once


def shape(token: str) -> int:
    """Number of the shape of a token."""
    if token.islower():
        return LOWER
    if token.istitle():
        return TITLE
    if token.isupper():
        return UPPER
    if token.isdigit():
        return DIGITS
    return MIXED if token[0].isalpha() else MARKS


class Vocabulary(dict):
    """Token to number; a token outside it reads as its shape."""

    def __missing__(self, token: str) -> int:
        return shape(token)


def token_ids(text: str, vocabulary: Vocabulary) -> np.ndarray:
    """Vocabulary numbers of the tokens of a whole text; an empty text has one."""
    tokens = TOKEN.findall(text)
    if not tokens:
        return np.array([EMPTY], np.int32)
    ids = np.fromiter(map(vocabulary.__getitem__, tokens), np.int32, len(tokens))
    ids[1:][np.fromiter(map(eq, tokens[1:], tokens), bool, len(tokens) - 1)] = REPEAT
    return ids


def index_vectors(size: int, seed: int = 7) -> np.ndarray:
    """Sparse ternary vectors: four entries of +1 and four of -1 (or their sums) each."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((size, DIMENSIONS), np.float32)
    at = rng.integers(0, DIMENSIONS, (size, 8))
    for k in range(8):
        vectors[np.arange(size), at[:, k]] += 1 if k % 2 else -1
    return vectors


def context_sums(sequences: list[np.ndarray], index: np.ndarray) -> np.ndarray:
    """Per token, the sum of the index vectors of its neighbours in the texts."""
    gap = np.full(WINDOW, -1, np.int32)
    ids = np.concatenate([part for s in sequences for part in (s, gap)])
    padded = np.vstack([index, np.zeros((1, index.shape[1]), np.float32)])  # row -1: a gap
    out = np.zeros_like(index)
    for start in range(0, len(ids), SLICE):
        own = ids[start : start + SLICE]
        around = np.zeros((len(own), index.shape[1]), np.float32)
        for step in range(1, WINDOW + 1):
            after = ids[start + step : start + len(own) + step]
            around[: len(after)] += padded[after]
            before = ids[max(start - step, 0) : max(start + len(own) - step, 0)]
            around[len(own) - len(before) :] += padded[before]
        order = np.argsort(own, kind="stable")
        ordered = own[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-2))
        sums = np.add.reduceat(around[order], starts)
        real = ordered[starts] >= 0
        out[ordered[starts][real]] += sums[real]
    return out


def word_vectors(contexts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Unit context vectors with the token's own index vector added."""
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-6)
    return (unit(contexts) + unit(index)).astype(np.float32)


def pooled(text: str, vocabulary: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of a whole text."""
    counts = np.bincount(token_ids(text, vocabulary), minlength=len(vectors))
    used = np.flatnonzero(counts)
    weights = counts[used].astype(np.float64) / counts.sum()
    return (weights @ vectors[used]).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """Two dense layers over standardised inputs, with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, penalty: float = 1e-4, seed: int = 3) -> Network:
    """Train with Adam on nine tenths of the rows; calibrate on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    cut = len(x) // 10
    held, used = order[:cut], order[cut:]
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z, t = (x[used] - mean) / scale, y[used].astype(np.float64)
    parameters = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)),
        np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden),
        np.zeros(1),
    ]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
            w1, b1, w2, b2 = parameters
            h = np.maximum(z[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2[0], -30, 30))) - t[rows]) / len(rows)
            back = np.outer(error, w2) * (h > 0)
            gradients = [z[rows].T @ back + penalty * w1, back.sum(0), h.T @ error + penalty * w2, error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    w1, b1, w2, b2 = parameters
    network = Network(mean, scale, w1, b1, w2, float(b2[0]))
    return Network(mean, scale, w1, b1, w2, float(b2[0]), fit_temperature(network.logits(x[held]), y[held]))


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature of least log loss, over a grid from 0.25 to 16."""
    grid = np.exp2(np.linspace(-2, 4, 61))
    if not len(y):
        return 1.0
    losses = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


@dataclass(frozen=True)
class QualityModel:
    vocabulary: Vocabulary
    vectors: np.ndarray
    network: Network | None
    prior: float = 0.5

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the good label, per text."""
        if self.network is None:
            return np.full(len(texts), self.prior)
        x = np.stack([pooled(t, self.vocabulary, self.vectors) for t in texts])
        return self.network.probabilities(x)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 8_000,
    max_tokens: int = 20_000,
    min_docs: int = 5,
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents.

    The vocabulary holds the ``max_tokens`` tokens found in most documents of
    that sample, from ``min_docs`` on.  Without labelled rows of both classes,
    every text scores the smoothed share of good rows.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    n_negative, n_positive = (int(sample.where(F.col("label") == k).count()) for k in (0, 1))
    if not n_positive or not n_negative:
        return QualityModel(Vocabulary(), index_vectors(len(SHAPES)), None, (n_positive + 1) / (n_positive + n_negative + 2))

    def count(blocks):
        found = Counter()
        for (texts,) in blocks:
            for text in texts:
                found.update(set(TOKEN.findall(text)))
        yield list(found), list(found.values())

    tokens = (
        fold_texts(sample, ["text"], "token string, docs long", count)
        .groupBy("token")
        .agg(F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .orderBy(F.desc("docs"), "token")
        .limit(max_tokens)
        .collect()
    )
    vocabulary = Vocabulary({row.token: i for i, row in enumerate(tokens, len(SHAPES))})
    index = index_vectors(len(vocabulary) + len(SHAPES))

    def contexts(blocks):
        sums = np.zeros_like(index)
        for (texts,) in blocks:
            sums += context_sums([token_ids(t, vocabulary) for t in texts], index)
        used = np.flatnonzero(sums.any(1))
        yield used, list(sums[used])

    # One row per vocabulary token reaches the driver.
    summed = (
        fold_texts(sample, ["text"], "token long, v array<float>", contexts)
        .groupBy("token")
        .agg(*[F.sum(F.col("v")[i]).alias(f"v{i}") for i in range(DIMENSIONS)])
        .toPandas()
    )
    context = np.zeros_like(index)
    context[summed.token.to_numpy()] = summed.drop(columns="token").to_numpy()
    vectors = word_vectors(context, index)

    def pool(texts: list[str]) -> list[list[np.ndarray]]:
        return [[pooled(t, vocabulary, vectors) for t in texts]]

    rows = map_texts(sample, "text", ["label"], "x array<float>", lambda: pool).toPandas()
    x, y = np.stack(rows.x.to_numpy()), rows.label.to_numpy()
    order = np.lexsort([*x.T, y])  # the fit does not depend on partitioning
    return QualityModel(vocabulary, vectors, fit_network(x[order], y[order]))


def score_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns and the ``score`` (0 to 1) of every whole text; a null
    text scores as an empty one."""
    return map_texts(docs, text, keep, "score double", lambda: lambda texts: [model.score(texts)])
