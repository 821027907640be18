from collections import Counter

from pyspark.sql import functions as F

from tidings.functions.text import normalize_text, tokenize
from tidings.operators.features import remove_stop_words
from tidings.operators.topterms import approx_top_terms
from tidings.plans import posts as P
from tidings.sources.tables import read_table


def _check_bounds(got, exact):
    n = sum(exact.values())
    assert len(got) <= 1000
    for term, c in exact.items():
        if c >= 0.002 * n:
            assert term in got, term
    for term, approx in got.items():
        assert exact[term] >= 0.001 * n
        assert abs(approx - exact[term]) <= 0.0005 * n


def test_top_terms_within_bounds(spark, sf001):
    got = {r.term: r.approx_count for r in P.approx_top_terms(spark, sf001).collect()}
    texts = P.post_texts(read_table(spark, sf001, "posts")).where(F.col("text").isNotNull())
    words = texts.select(remove_stop_words(tokenize(normalize_text("text"))).alias("w"))
    exact = Counter(t for r in words.collect() for t in r.w if t)
    _check_bounds(got, exact)
    assert got


def test_top_terms_with_small_sketch_on_skewed_input(spark):
    # One term takes a third of all tokens; many rare terms fill the rest.
    rows = [(["hot"] * 10 + [f"w{i % 700}", f"r{i}"] + ["warm"] * (i % 3),) for i in range(3000)]
    df = spark.createDataFrame(rows, "w array<string>").repartition(8)
    got = {r.term: r.approx_count for r in approx_top_terms(df, "w", items_tracked=8192).collect()}
    exact = Counter(t for (ws,) in rows for t in ws)
    _check_bounds(got, exact)
    assert "hot" in got and "warm" in got
