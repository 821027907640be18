"""Bag-of-words features: tokens, stop words, label indices, vocabulary, counts.

These are the DataFrame forms of the classifier's feature stages.  The
vocabulary and label index are computed here with deterministic tie-breaking
(equal counts ordered by term/label in byte order) and then handed to Spark ML
as fixed models, so the ranking never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.stopwords import ENGLISH_STOP_WORDS

# Spark ML's CountVectorizer default vocabulary cap.
DEFAULT_VOCAB_SIZE = 1 << 18


def remove_stop_words(tokens: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens in order, repeats kept, without those equal (ignoring case) to a stop word."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    # A literal IN list of this size is planned as a hashed set lookup.
    return F.filter(col, lambda t: ~F.lower(t).isin(*stop_words))


def label_index(df: DataFrame, label_col: str) -> DataFrame:
    """``label, count, label_index``: labels numbered from 0 by falling frequency,
    equal counts by ascending label.  The number of distinct labels is the number
    of classes of a classifier, so ranking them in one task is bounded."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.desc("count"), F.asc("label"))
    return counts.select(
        "label", "count", (F.row_number().over(order) - 1).cast("double").alias("label_index")
    )


def term_totals(words_df: DataFrame, words_col: str) -> DataFrame:
    """``term, count``: total occurrences of every term over all rows.

    Partial counts are combined inside each task before the shuffle, so a very
    frequent term costs one row per task, not one row per occurrence.
    """
    # explode_outer + a null filter, rather than explode: explode makes the
    # optimizer infer a "non-empty array" filter below the projection, which
    # would evaluate the whole text pipeline a second time.
    return (
        words_df.select(F.explode_outer(words_col).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fit_vocabulary(words_df: DataFrame, words_col: str, vocab_size: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``term, count, term_index``: terms ranked by falling total count, ties by
    ascending term, keeping at most ``vocab_size`` terms (the lowest indices), or
    every term when it is ``None``.

    The ranking is a distributed sort with partition offsets (see
    ``tidings.operators.ranking``), so no single task ever sees every distinct
    term, however large the corpus.
    """
    from tidings.operators.ranking import global_rank

    totals = term_totals(words_df, words_col)
    ranked = global_rank(totals, [F.desc("count"), F.asc("term")], "_rank")
    if vocab_size is not None:
        ranked = ranked.where(F.col("_rank") <= vocab_size)
    return ranked.select("term", "count", (F.col("_rank") - 1).cast("int").alias("term_index"))


def distinct_term_counts(words_df: DataFrame, key_cols: list[str], words_col: str) -> DataFrame:
    """``key_cols`` and ``_counts``, an array of ``struct(term, count)`` for the
    distinct terms of each row's word array.

    The words are sorted, the places where runs of equal words start are listed,
    and the distance to the next start is the count, so the work grows with the
    words of a row and not with its distinct terms times its words.
    """
    rows = words_df.select(*key_cols, F.array_sort(F.filter(words_col, lambda w: w.isNotNull())).alias("_sorted"))
    previous = F.concat(F.array(F.lit(None).cast("string")), "_sorted")
    marked = F.zip_with("_sorted", previous, lambda w, p: F.struct(w.alias("term"), (~w.eqNullSafe(p)).alias("first")))
    placed = F.transform(marked, lambda m, i: F.struct(m["term"].alias("term"), m["first"].alias("first"), i.alias("at")))
    # The last pair has no word: it marks the end of the last run.
    rows = rows.select(*key_cols, F.filter(placed, lambda m: m["first"] | m["term"].isNull()).alias("_starts"))
    ends = F.expr("slice(_starts, 2, size(_starts))")
    runs = F.zip_with("_starts", ends, lambda a, b: F.struct(a["term"].alias("term"), (b["at"] - a["at"]).cast("int").alias("count")))
    return rows.select(*key_cols, F.filter(runs, lambda r: r["term"].isNotNull()).alias("_counts"))


def term_counts(
    words_df: DataFrame, key_cols: list[str], words_col: str, vocabulary: DataFrame, capped: bool = True
) -> DataFrame:
    """One row per input row and distinct vocabulary term among its words:
    ``*key_cols, term, term_index, count`` (raw counts, no weighting).

    Counting happens inside each row (no shuffle).  A ``capped`` vocabulary of
    ``fit_vocabulary`` has a bound known before it is computed and is broadcast;
    for others Spark picks the join.
    """
    exploded = (
        distinct_term_counts(words_df, key_cols, words_col)
        .select(*key_cols, F.explode_outer("_counts").alias("tc"))
        .where(F.col("tc").isNotNull())
        .select(*key_cols, F.col("tc.term").alias("term"), F.col("tc.count").alias("count"))
    )
    terms = vocabulary.select("term", "term_index")
    vocab = F.broadcast(terms) if capped else terms
    return exploded.join(vocab, "term").select(*key_cols, "term", "term_index", "count")
