import pytest
from pyspark.sql import functions as F

from tidings.operators import lexicon as lex
from tidings.plans import lexicon as L
from tidings.plans import posts as P

from .oracle import assert_same_rows

CASES = [
    (P.long_form_posts, P.LONG_FORM_POSTS_SQL),
    (P.post_text_with_fallback, P.POST_TEXT_WITH_FALLBACK_SQL),
    (P.frame_posts_as_lines, P.FRAME_POSTS_AS_LINES_SQL),
    (P.keyword_match_posts, P.KEYWORD_MATCH_POSTS_SQL),
    (P.store_sentiment_scores, P.STORE_SENTIMENT_SCORES_SQL),
    (P.keyword_sentiment_summary, P.KEYWORD_SENTIMENT_SUMMARY_SQL),
    (L.lexicon_word_scores, L.LEXICON_WORD_SCORES_SQL),
    (L.lexicon_label_agreement, L.LEXICON_LABEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


# A small lexicon and texts made up for the test.
LEXICON = [("good", 0.8, 0.4), ("good", 0.6, 0.6), ("bad", -0.6, 0.8), ("great", 0.9, 0.9), ("ok", 0.1, 0.2)]

SCORED = [
    ("good", 0.7, 0.5),
    ("not good", -0.35, 0.5),
    ("I don't like it, bad!", -0.6, 0.8),
    ("isn't bad at all, GREAT", (0.3 + 0.9) / 2, (0.8 + 0.9) / 2),
    ("7Great day", 0.9, 0.9),
    ("never ok never good", (-0.05 - 0.35) / 2, (0.2 + 0.5) / 2),
    ("nothing here", 0.0, 0.0),
    ("", 0.0, 0.0),
    (None, None, None),
    ("bäd good", 0.7, 0.5),
    ("bädgood", 0.0, 0.0),
]


@pytest.mark.parametrize("more", [0, 50_000], ids=["small", "large"])
def test_lexicon_rule_examples(spark, more):
    # Made-up words that no text holds.
    words = [*LEXICON, *[(f"filler{i}", 0.1, 0.2) for i in range(more)]]
    lexicon = spark.createDataFrame(words, "word string, polarity double, subjectivity double")
    texts = spark.createDataFrame([(t,) for t, _, _ in SCORED] * 2, "text string")
    out = lex.add_lexicon_scores(texts, "text", lexicon).collect()
    got = {}
    for r in out:
        got.setdefault(r.text, set()).add((None if r.polarity is None else round(r.polarity, 9),
                                           None if r.subjectivity is None else round(r.subjectivity, 9)))
    for t, p, s in SCORED:
        want = (None, None) if p is None else (round(p, 9), round(s, 9))
        assert got[t] == {want}, t
    assert len(out) == 2 * len(SCORED)


def test_scoring_runs_without_python(spark, sf001):
    plan = P.store_sentiment_scores.__wrapped__ if hasattr(P.store_sentiment_scores, "__wrapped__") else None
    from tidings.sources.tables import read_table

    df = P.post_sentiment(read_table(spark, sf001, "posts"), read_table(spark, sf001, "lexicon"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_summary_covers_every_active_term(spark, odd):
    from tidings.sources.tables import read_table

    out = P.keyword_sentiment_summary(spark, odd)
    active = read_table(spark, odd, "watch_terms").where("active").count()
    assert out.count() == active
    assert out.where(F.col("posts") < F.col("positive") + F.col("negative")).count() == 0


def test_one_row_per_post_with_a_hot_id(spark):
    """One id re-sent so often it holds a third of all rows still yields one
    row, taken from its latest delivery."""
    import datetime as dt

    from tidings.operators import posts as ops

    t0 = dt.datetime(2026, 3, 1)
    # Made-up deliveries: id 1 re-sent 3000 times, its last one with new text.
    hot = [(1, f"old {i}", t0 + dt.timedelta(seconds=i)) for i in range(3000)]
    hot.append((1, "newest", t0 + dt.timedelta(hours=5)))
    rest = [(i, f"post {i}", t0) for i in range(2, 6002)]
    df = spark.createDataFrame(hot + rest, "id bigint, text string, received_at timestamp").repartition(8)
    out = ops.one_row_per_post(df, {"text": F.col("text")})
    assert out.count() == 6001
    assert out.where("id = 1").first().text == "newest"


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = P.keyword_match_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    posts_scans = [line for line in plan.splitlines() if "posts.parquet" in line]
    assert posts_scans and all("user_handle" not in s and "lang" not in s for s in posts_scans)
    terms_scans = [line for line in plan.splitlines() if "watch_terms.parquet" in line]
    assert terms_scans and all("EqualTo(active,true)" in s for s in terms_scans)
    plan = P.long_form_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(extended_tweet.full_text)" in plan
