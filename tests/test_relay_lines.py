import pytest

from tidings.functions import text as T
from tidings.plans import relay_lines as R

from .oracle import assert_same_rows

CASES = [
    (R.clean_stream_lines, R.CLEAN_STREAM_LINES_SQL),
    (R.split_relay_lines, R.SPLIT_ID_TEXT_SQL),
    (R.flatten_line_breaks, R.FLATTEN_NEWLINES_SQL),
    (R.strip_line_urls, R.STRIP_URLS_SQL),
    (R.strip_line_mentions, R.STRIP_MENTIONS_SQL),
    (R.strip_line_hash_marks, R.STRIP_HASH_MARKS_SQL),
    (R.strip_line_repost_marker, R.STRIP_REPOST_MARKER_SQL),
    (R.strip_line_colons, R.STRIP_COLONS_SQL),
    (R.strip_line_quotes, R.STRIP_QUOTES_SQL),
    (R.keep_line_alnum_comma, R.KEEP_ALNUM_COMMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


# Hand-worked examples of the stream cleaner, including odd inputs; the lines are made up for the test.
CLEANER_EXAMPLES = [
    ("7,7Great day, friends t_end ", "7", "7Great day, friends t end "),
    ("8,RT @ann: see https://x.example/a #wow", "8", " see wow"),
    ("9,SMART PARTY", "9", "SMA PAY"),
    ("10,R#T R:T", "10", " RT"),
    ('11,at 10:30 say "hi"', "11", "at 1030 say hi"),
    ("12,café don't", "12", "caf don t"),
    ("13,mail bob@site.example", "13", "mail bob example"),
    ("14,HTTP://A.B", "14", "HTTP A B"),
    ("15,", "15", ""),
    ("no comma", "no comma", None),
    ("", "", None),
    ("a\r\nb,c\n\rd", "a b", "c d"),
]


def test_cleaner_examples(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CLEANER_EXAMPLES], "value string")
    got = [(r.id, r.text) for r in R.clean_lines(df).collect()]
    assert got == [(i, t) for _, i, t in CLEANER_EXAMPLES]


def test_single_steps(spark):
    df = spark.createDataFrame(
        [("see https://x.example/a now http", "bob@site.example @ann_b: hi @", "RRTT Rt rt", "café don't a,,b")],
        "a string, b string, c string, d string",
    )
    r = df.select(
        T.strip_urls("a").alias("a"), T.strip_mentions("b").alias("b"),
        T.strip_repost_marker("c").alias("c"), T.keep_alnum_comma("d").alias("d"),
    ).first()
    assert r.a == "see  now http"
    assert r.b == "bob.example : hi @"
    assert r.c == "RT Rt rt"
    assert r.d == "caf don t a,,b"


def test_cleaner_is_one_projection(spark, sf001):
    plan = R.clean_stream_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
