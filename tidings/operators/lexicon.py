"""Lexicon sentiment: polarity (-1 negative .. 1 positive) and subjectivity
(0 factual .. 1 opinion) of free text.

Rule: the words of a text are the maximal runs of ``a-z`` and apostrophe in
its lower-cased form.  Every word found in the lexicon contributes its
subjectivity, and its polarity -- multiplied by -0.5 when the word right
before it is ``no``, ``not``, ``never`` or ends in ``n't``.  A text's scores
are the means of these contributions over all occurrences, 0.0 when no word is
found, and null for null text.  A word with several senses in the lexicon
scores the mean of its senses.

Words are joined with the lexicon and averaged back per row, whatever the size of
the lexicon; Spark broadcasts it while it is small.  Rows that are already
partitioned by one of their columns, such as one row per post, stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import lexicon_words

# Words whose presence right before a lexicon word flips and damps its polarity.
NEGATIONS = ("no", "not", "never")
NEGATION_SUFFIX = "n't"
NEGATION_FACTOR = -0.5

# Contributions are summed as decimals, so their order changes no result.
_EXACT = "decimal(20, 15)"


def word_scores(lexicon: DataFrame) -> DataFrame:
    """``word, senses, polarity, subjectivity``: one row per distinct word, the
    scores being the means over its senses."""
    return lexicon.groupBy("word").agg(
        F.count(F.lit(1)).alias("senses"),
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
    )


def _negated(prev: Column) -> Column:
    return prev.isNotNull() & (prev.isin(*NEGATIONS) | prev.endswith(NEGATION_SUFFIX))


def _word_pairs(words: Column) -> Column:
    """Array of ``struct(w, prev)``: each word with the word right before it."""
    shifted = F.concat(F.array(F.lit(None).cast("string")), words)
    pairs = F.zip_with(words, shifted, lambda w, prev: F.struct(w.alias("w"), prev.alias("prev")))
    return F.filter(pairs, lambda p: p["w"].isNotNull())


def add_lexicon_scores(
    df: DataFrame, text: str, lexicon: DataFrame, polarity: str = "polarity", subjectivity: str = "subjectivity"
) -> DataFrame:
    """``df`` with ``polarity`` and ``subjectivity`` of its ``text`` column, which holds
    short texts; repeated rows stay repeated."""
    scores = word_scores(lexicon).select(F.col("word").alias("_word"), F.col("polarity").alias("_p"), F.col("subjectivity").alias("_s"))
    own = df.columns
    # Each row also stands for itself once, under a key that is no word, so that rows
    # without a hit stay and repeated rows can be counted.
    itself = F.concat(F.lit(" "), F.pmod(F.xxhash64(text), F.lit(1000)).cast("string"))
    staged = df.withColumn("_words", F.coalesce(lexicon_words(text), F.array().cast("array<string>")))
    marked = F.concat(F.array(F.struct(itself.alias("w"), F.lit(None).cast("string").alias("prev"))), _word_pairs(F.col("_words")))
    words = staged.select(*own, F.explode_outer(marked).alias("_x")).select(*own, F.col("_x.w").alias("_word"), F.col("_x.prev").alias("_prev"))

    row = F.col("_word").startswith(" ")
    hits = words.join(scores, "_word", "left").where(row | F.col("_s").isNotNull())
    factor = F.when(_negated(F.col("_prev")), F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    sums = hits.groupBy(*own).agg(
        F.count_if(row).alias("_rows"),
        F.count("_s").alias("_n"),
        F.sum((F.col("_p") * factor).cast(_EXACT)).cast("double").alias("_p"),
        F.sum(F.col("_s").cast(_EXACT)).cast("double").alias("_s"),
    )
    mean = lambda total: F.when(F.col(text).isNotNull(), F.coalesce(F.try_divide(total, F.col("_n")), F.lit(0.0)))
    scored = sums.select(*own, mean(F.col("_p")).alias(polarity), mean(F.col("_s")).alias(subjectivity), "_rows")
    return scored.withColumn("_rows", F.explode(F.sequence(F.lit(1).cast("long"), "_rows"))).drop("_rows")
