import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tidings.functions.stopwords import ENGLISH_STOP_WORDS
from tidings.functions.text import normalize_text, tokenize
from tidings.operators import features as feat
from tidings.plans import corpus as C

from .oracle import assert_same_rows

CASES = [
    (C.training_null_profile, C.NULL_PROFILE_TRAINING_SQL),
    (C.rated_null_profile, C.NULL_PROFILE_RATED_SQL),
    (C.contacts_null_profile, C.NULL_PROFILE_CONTACTS_SQL),
    (C.complete_training_rows, C.DROP_INCOMPLETE_ROWS_SQL),
    (C.normalized_training_corpus, C.NORMALIZE_TRAINING_CORPUS_SQL),
    (C.corpus_label_index, C.LABEL_INDEX_SQL),
    (C.tokenized_corpus, C.TOKENIZE_NORMALIZED_SQL),
    (C.corpus_without_stop_words, C.REMOVE_STOP_WORDS_SQL),
    (C.corpus_vocabulary, C.FIT_VOCABULARY_SQL),
    (C.corpus_term_counts, C.TERM_COUNTS_PER_POST_SQL),
    (C.rated_vocabulary, C.RATED_MODEL_VOCABULARY_SQL),
    (C.rated_dates, C.PARSE_RATED_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def test_stop_word_list_is_sparks(spark):
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS


# Example texts made up for the test, with their normal form, tokens and words.
NORMALISE = [
    ("I LOVE it!!", "i love it ", ["i", "love", "it"], ["love"]),
    ("@Bob not good", " bob not good", ["", "bob", "not", "good"], ["", "bob", "good"]),
    ("don't stop", "don t stop", ["don", "t", "stop"], ["stop"]),
    ("!!!", " ", [], []),
    ("", "", [""], [""]),
    ("café", "caf ", ["caf"], ["caf"]),
    ("tab\there\x0bvt", "tab here vt", ["tab", "here", "vt"], ["tab", "vt"]),
]


def test_normalise_tokenise_examples(spark):
    df = spark.createDataFrame([(t,) for t, *_ in NORMALISE], "text string")
    norm = df.select(normalize_text("text").alias("text"))
    out = norm.select("text", tokenize("text").alias("tokens")).withColumn(
        "words", feat.remove_stop_words("tokens")
    )
    got = [(r.text, r.tokens, r.words) for r in out.collect()]
    assert got == [(n, t, w) for _, n, t, w in NORMALISE]
    # The native tokenizer agrees with Spark ML's Tokenizer and stop-word remover.
    ml = StopWordsRemover(inputCol="t2", outputCol="w2").transform(
        Tokenizer(inputCol="text", outputCol="t2").transform(out)
    )
    assert all(r.tokens == r.t2 and r.words == r.w2 for r in ml.collect())


def test_normalise_is_idempotent(spark, sf001):
    df = C.normalized_training_corpus(spark, sf001)
    twice = df.select("text", normalize_text("text").alias("again"))
    assert twice.filter(F.col("text") != F.col("again")).count() == 0
    assert df.filter(~F.col("text").rlike("^[a-z0-9 ]*$") | F.col("text").contains("  ")).count() == 0


def test_label_index_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "str_target string")
    got = {r.label: r.label_index for r in feat.label_index(df, "str_target").collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_vocabulary_cap_keeps_lowest_indices(spark):
    df = spark.createDataFrame([(["b", "a", "c", "c", "a", "d"],), (["a"],)], "words array<string>")
    got = [(r.term, r["count"], r.term_index) for r in feat.fit_vocabulary(df, "words", 2).orderBy("term_index").collect()]
    assert got == [("a", 3, 0), ("c", 2, 1)]


def test_term_counts_brute_force(spark):
    from collections import Counter

    rows = [(1, ["x", "y", "x", ""]), (1, ["x", "y", "x", ""]), (2, []), (3, ["z"] * 5 + ["y"])]
    df = spark.createDataFrame(rows, "id int, words array<string>")
    vocab = feat.fit_vocabulary(df, "words")
    index = {r.term: r.term_index for r in vocab.collect()}
    got = Counter((r.id, r.term, r.term_index, r["count"]) for r in feat.term_counts(df, ["id"], "words", vocab).collect())
    want = Counter()
    for i, words in rows:
        for t, n in Counter(words).items():
            want[(i, t, index[t], n)] += 1
    assert got == want


def test_dates(spark):
    df = spark.createDataFrame(
        [("Tue May 05 23:10:00 PDT 2009",), ("Tue Dec 01 23:10:00 PST 2009",), ("junk",), (None,),
         ("Mon Feb 30 10:00:00 PDT 2009",), ("Mon Apr 6 03:32:16 PDT 2026",), ("Mon Apr 06 25:32:16 PDT 2026",)],
        "d string",
    )
    from tidings.functions.dates import parse_pdt_date

    got = [str(r[0]) if r[0] else None for r in df.select(parse_pdt_date("d")).collect()]
    assert got == ["2009-05-05", None, None, None, None, "2026-04-06", None]


def test_global_rank_matches_python_sort(spark):
    from tidings.operators.ranking import global_rank

    rows = [(i % 37, f"t{(i * 7919) % 5000:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "count long, term string").repartition(7)
    ranked = global_rank(df, [F.desc("count"), F.asc("term")], "r").collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.r, r["count"], r.term) for r in ranked) == [(i + 1, c, t) for i, (c, t) in enumerate(want)]


def test_uncapped_vocabulary_lists_every_term(spark):
    words = spark.createDataFrame([([f"t{i}" for i in range(50)],), (["t7"],)], "words array<string>")
    from tidings.operators.features import fit_vocabulary

    assert fit_vocabulary(words, "words", vocab_size=3).count() == 3
    every = fit_vocabulary(words, "words", vocab_size=None)
    assert every.count() == 50 and every.where("term_index = 0").first().term == "t7"


def test_term_counts_of_a_row_with_many_distinct_words(spark):
    from tidings.operators.features import distinct_term_counts

    rows = [(1, [f"w{i % 30_000}" for i in range(40_000)]), (2, []), (3, None), (4, ["b", None, "a", "b"])]
    counted = distinct_term_counts(spark.createDataFrame(rows, "id int, words array<string>"), ["id"], "words")
    got = {r.id: {c.term: c["count"] for c in r._counts or []} for r in counted.collect()}
    assert got[1] == {f"w{i}": 2 if i < 10_000 else 1 for i in range(30_000)}
    assert got[2] == got[3] == {} and got[4] == {"a": 1, "b": 2}


def test_malformed_dates_give_null(spark):
    from tidings.functions.dates import parse_pdt_date

    texts = ["Foo May 05 23:10:00 PDT 2009", "Tue May 05 23:10:00 PDT 2009\n", "Tue May 05 23:10:00 PDT 2009"]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_pdt_date("t").alias("d")).collect()]
    assert got[:2] == [None, None] and got[2].isoformat() == "2009-05-05"
