import datetime as dt

import numpy as np
import pytest

from tidings.operators.influence import link_ranks
from tidings.plans.authors import mentioned_authors, rank_mentioned_authors

T0 = dt.datetime(2026, 3, 1)


def _exact(nodes, links):
    """Ranks as the solution of the linear equations."""
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for source, target in links:
        passed[at[target], at[source]] = 1
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def _random(n, m):
    rng = np.random.default_rng(3)
    return {(int(a), int(b)) for a, b in zip(rng.integers(0, n, m), rng.integers(0, n, m) ** 2 // n, strict=True) if a != b}


@pytest.mark.parametrize(
    "links",
    [
        _random(60, 150),
        {(i, (i + 1) % 3) for i in range(3)} | {(9, 0)},  # a circle of three
        {(0, i) for i in range(1, 40)} | {(i, 0) for i in range(1, 40)},  # a hub, where weight swings
        {(i, i + 1) for i in range(50)},  # a chain
        set(),
    ],
)
def test_ranks_solve_the_equations(spark, links):
    nodes = sorted({x for pair in links for x in pair} | {1000, 1001})
    df = spark.createDataFrame(sorted(links), "source long, target long")
    found = {r.node: r.rank for r in link_ranks(spark.createDataFrame([(x,) for x in nodes], "node long"), df).collect()}
    expected = _exact(nodes, links)
    assert found.keys() == expected.keys()
    assert all(found[x] == pytest.approx(expected[x], rel=1e-3) for x in nodes)


def test_mentions(spark):
    # Made-up posts.
    rows = [
        (1, "Ann", "hi @Bob. and @bob, @ann @ @.. @@c.d_1...", None, T0),
        (1, "Ann", "an older delivery: @old", None, T0 - dt.timedelta(days=1)),
        (2, "bob", "short", ("long @ANN x@eve.org",), T0),
        (3, "Zoe", "nobody", (None,), T0),
    ]
    posts = spark.createDataFrame(rows, "id long, user_handle string, text string, extended_tweet struct<full_text string>, received_at timestamp")
    found = {r.author: r.mentioned_by for r in mentioned_authors(posts).collect()}
    assert found == {"ann": 1, "bob": 1, "c.d_1": 1, "eve.org": 1, "zoe": 0}
    assert mentioned_authors(posts.limit(0)).count() == 0


def test_ranks_of_the_feed(spark, sf001):
    ranked = rank_mentioned_authors(spark, sf001).collect()
    assert len({r.author for r in ranked}) == len(ranked)
    assert sum(r.rank for r in ranked) == pytest.approx(1)
