import datetime as dt

import pytest

from tidings.operators.chains import follow_links
from tidings.plans import cascades as C

from .oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(C.repost_cascades(spark, data_dir), data_dir, C.REPOST_CASCADES_SQL) > 0


def test_long_chains_circles_and_late_deliveries(spark):
    t0 = dt.datetime(2026, 3, 1)
    late = t0 + dt.timedelta(days=1)
    # Made-up posts: id, what it reposts, author, arrival.
    chain = [(i, i - 1, f"u{i % 7}", t0) for i in range(2, 3001)]
    circle = [(10_001, 10_002, "a", t0), (10_002, 10_003, "a", t0), (10_003, 10_001, "a", t0), (10_004, 10_001, "a", t0)]
    other = [(1, None, "u", t0), (20_000, 20_000, "self", t0), (30_001, 29_999, "x", t0), (30_002, 29_999, "X", t0), (30_002, 30_001, "X", late), (30_002, 30_001, "X", late)]
    posts = spark.createDataFrame([*chain, *circle, *other], "id long, retweet_of long, user_handle string, received_at timestamp")
    assert sorted(map(tuple, C.cascades(posts).collect())) == [(1, 2999, 2999, 7), (29_999, 2, 2, 2)]


def test_only_circles_end_nowhere(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 3)], "id long, next long")
    assert follow_links(links).count() == 0
    assert follow_links(links.limit(0)).count() == 0
