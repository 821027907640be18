"""Quality rules: fixed limits on word counts and repetition, then robust
multivariate outliers per language and source.

The text statistics become a vector of four transformed values.  For every
(language, source) group, minimum-covariance-determinant steps find the centre
and the covariance of its most concentrated share of documents; a document too
far from that centre, by Mahalanobis distance, is rejected.  Everything is a
DataFrame expression, and groups are only ever aggregated, so one group may
hold any share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import stored

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_GROUP = ("lang", "source")
# Transformed values: log of the mean word length, then the arcsine-root of the
# shares of symbols, repeated lines and repeated words.  A spread below these
# floors does not count, so a group of near-equal documents rejects no small change;
# they are low enough for each value alone to reach the largest distance allowed.
FLOORS = (0.05, 0.03, 0.22, 0.11)
_SIZE = len(FLOORS)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs`` as a struct) with the statistics of its
    whole text and ``n_lines``, the lines that hold a word.

    Words are runs of anything but ASCII white space; a null text has none.
    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included.
    """
    blank = r"[ \t-\r]"
    level = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    level = level.select(
        "row",
        "text",
        F.expr(rf"filter(split(text, r'{blank}+'), w -> w != '')").alias("words"),
        F.expr(r"filter(split(text, '\n', -1), l -> l rlike r'[^ \t-\r]')").alias("lines"),
    )
    level = level.select(
        "row",
        F.size("words").alias("n"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(
            """case when size(words) > 3 then
                 zip_with(zip_with(slice(words, 1, size(words) - 2), slice(words, 2, size(words) - 2), (a, b) -> xxhash64(a, b)),
                          slice(words, 3, size(words) - 2), (ab, c) -> xxhash64(ab, c)) end"""
        ).alias("windows"),
    )
    # Only texts in which some window repeats need its positions.
    level = level.withColumn(
        "ordered",
        F.expr("case when size(array_distinct(windows)) < n - 2 then sort_array(transform(windows, (w, i) -> struct(w as w, i as i))) end"),
    ).drop("windows")
    level = level.withColumn(
        "repeats",
        F.expr(
            """sort_array(array_distinct(flatten(filter(
                 zip_with(slice(ordered, 1, size(ordered) - 1), slice(ordered, 2, size(ordered) - 1),
                          (a, b) -> case when a.w = b.w then array(a.i, b.i) end),
                 pair -> pair is not null))))"""
        ),
    ).drop("ordered")
    covered = F.expr(
        "aggregate(zip_with(repeats, slice(repeats, 2, size(repeats)), (a, b) -> least(3, coalesce(b - a, 3))), 0, (s, x) -> s + x)"
    )
    return level.select(
        "row",
        F.col("n").cast("long").alias("n_words"),
        *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_lines")],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _vector() -> list[Column]:
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.try_divide(part, whole))))
    return [
        F.log(F.try_divide("word_chars", "n_words")),
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
    ]


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return left["lang"].eqNullSafe(right["g_lang"]) & left["source"].eqNullSafe(right["g_source"])


def _join_group(rows: DataFrame, groups: DataFrame, how: str = "left") -> DataFrame:
    """Join small per-group values; Spark picks a broadcast while they are few."""
    named = groups.withColumnsRenamed({c: f"g_{c}" for c in _GROUP})
    return rows.join(named, _same_group(rows, named), how).drop("g_lang", "g_source")


def _consistency(share: float) -> float:
    """Factor that makes the covariance of the closest ``share`` of normal
    vectors with four components match that of all of them."""
    chi4 = lambda x: 1 - math.exp(-x / 2) * (1 + x / 2)
    low, high = 0.0, 200.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi4(middle) < share else (low, middle)
    chi6 = 1 - math.exp(-low / 2) * (1 + low / 2 + low * low / 8)
    return share / chi6


def _initial(rows: DataFrame) -> DataFrame:
    """Medians and quartile ranges, as a diagonal first estimate."""
    quartiles = [F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(f"q{i}") for i in range(_SIZE)]
    out = rows.groupBy(*_GROUP).agg(*quartiles)
    centre = [F.col(f"q{i}")[1].alias(f"m{i}") for i in range(_SIZE)]
    spread = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) for i in range(_SIZE)]
    root = [
        (F.sqrt(spread[i] * spread[i] + FLOORS[i] ** 2) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(_SIZE) for j in range(i + 1)
    ]
    return out.select(*_GROUP, *centre, *root)


def _concentrated(rows: DataFrame, share: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows."""
    pairs = [(i, j) for i in range(_SIZE) for j in range(i + 1)]
    out = rows.groupBy(*_GROUP).agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs],
    )
    factor = _consistency(share)
    for i, j in pairs:
        value = F.col(f"c{i}{j}") * factor + (FLOORS[i] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i, j in pairs])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance to their group's centre."""
    out = _join_group(rows, estimates)
    for i in range(_SIZE):
        value = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", value / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, _SIZE)), F.col("z0") * F.col("z0"))
    dropped = [*[f"m{i}" for i in range(_SIZE)], *[f"z{i}" for i in range(_SIZE)], *[f"l{i}{j}" for i in range(_SIZE) for j in range(i + 1)]]
    return out.withColumn("distance", distance).drop(*dropped)


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    share: float = 0.75,
    max_distance: float = 50.0,
    steps: int = 3,
) -> DataFrame:
    """``row`` (the columns of ``docs``), its statistics, ``base_failed``,
    ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of them in repeated windows; ``kept``
    is false for these and for outliers beyond ``max_distance``.  Null languages
    and sources form groups of their own.  A group of one or two documents has
    no outliers.  Repeated rows are judged alike.
    """
    rows = text_statistics(docs, text)
    rows = rows.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
            "lang": F.col("row")[lang],
            "source": F.col("row")[source],
        }
    )
    # Texts are read once; the steps below scan only the numbers of this table.
    rows = stored(rows, "text-statistics")
    rows = rows.withColumns({f"x{i}": v for i, v in enumerate(_vector())})
    usual = rows.where(~F.col("base_failed")).select(*_GROUP, *[f"x{i}" for i in range(_SIZE)])
    estimates = stored(_initial(usual), "group-centres")
    for _ in range(steps):
        placed = _with_distance(usual, estimates)
        limits = placed.groupBy(*_GROUP).agg(F.percentile_approx("distance", share, 10_000).alias("limit"))
        closest = _join_group(placed, limits).where("distance <= limit")
        estimates = stored(_concentrated(closest, share), "group-centres")
    placed = _with_distance(rows, estimates)
    near = F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return placed.select("row", *STATISTICS, "base_failed", "distance", (~F.col("base_failed") & near).alias("kept"))
