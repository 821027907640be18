import pytest

from tidings.functions.dates import parse_feed_time
from tidings.plans import trends as T

from .oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (T.hourly_keyword_sentiment, T.HOURLY_KEYWORD_SENTIMENT_SQL),
        (T.author_sentiment, T.AUTHOR_SENTIMENT_SQL),
        (T.delivery_lag_profile, T.DELIVERY_LAG_PROFILE_SQL),
    ],
    ids=["hourly", "authors", "lag"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def test_feed_time(spark):
    df = spark.createDataFrame(
        [("Mon Mar 02 00:06:58 +0000 2026",), ("Mon Mar 02 23:06:58 -0200 2026",), ("junk",), (None,), ("Mon Feb 30 00:00:00 +0000 2026",)],
        "c string",
    )
    got = [None if r[0] is None else r[0].isoformat() for r in df.select(parse_feed_time("c")).collect()]
    assert got == ["2026-03-02T00:06:58", "2026-03-03T01:06:58", None, None, None]
