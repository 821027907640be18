import datetime as dt
import json

import pytest

from tidings import store
from tidings.operators.lexicon import word_scores
from tidings.plans import upkeep
from tidings.plans.posts import post_sentiment
from tidings.session import new_run_dir
from tidings.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1)
POSTS = "id long, user_handle string, text string, extended_tweet struct<full_text string>, retweet_of long, received_at timestamp"


def _posts(spark, links):
    return spark.createDataFrame([(i, "u", f"good text {i}", None, to, T0) for i, to in links], POSTS)


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_reposts_of_deleted_posts_go_too(spark):
    # Made-up posts: a chain of 2,000, a circle with one deleted post, a circle without, a
    # repost of an absent original, and a post whose deliveries name two originals.
    chain = [(1, None), *[(i, i - 1) for i in range(2, 2001)]]
    circles = [(3001, 3002), (3002, 3003), (3003, 3001), (3101, 3102), (3102, 3101)]
    other = [(4001, 4000), (5001, 1), (5001, 6000), (5002, 5001), (7000, None), (7001, 7000), (7001, 7000)]
    posts = _posts(spark, [*chain, *circles, *other])
    notices = spark.createDataFrame([(1000,), (3002,), (4000,), (6000,)], "id long")
    gone = upkeep.deleted_posts(posts, notices)
    assert _ids(gone) == sorted([*range(1000, 2001), 3001, 3002, 3003, 4000, 4001, 5001, 5002, 6000])


def test_purge_reads_notices_and_cleans_posts_and_scores(spark):
    posts = _posts(spark, [(1, None), (2, 1), (3, None), (3, None), (2**62, None), (5, None)])
    lexicon = spark.createDataFrame([("good", None, 0.5, 0.5)], "word string, pos_tag string, polarity double, subjectivity double")
    # Made-up notices; only the first two name a post.
    notes = [{"delete": {"status": {"id": n}}} for n in (1, 2**62, "3", 5.5, 2**70)] + [{"delete": {}}, {"id": 3}]
    payloads = [json.dumps(n) for n in notes] + ['{"delete":{"status":{"id":5}}', "", None]
    messages = spark.createDataFrame([(p,) for p in payloads], "payload string")
    scores, stored = new_run_dir(spark, "scores"), new_run_dir(spark, "posts")
    store.save_table(post_sentiment(posts, lexicon), scores)
    assert _ids(upkeep.purge_deleted(posts, messages, stored, scores)) == [3, 3, 5]
    assert _ids(store.current_table(spark, scores)) == [3, 5]
    again = upkeep.purge_deleted(store.current_table(spark, stored), messages, stored, scores)
    assert _ids(again) == [3, 3, 5]


def test_refreshed_scores_equal_a_full_run(spark, sf0001):
    posts, lexicon = read_table(spark, sf0001, "posts"), read_table(spark, sf0001, "lexicon")
    earlier = lexicon.where("pos_tag is not null")
    folder = new_run_dir(spark, "scores")
    old = {r.id: r for r in store.save_table(post_sentiment(posts, earlier), folder).collect()}
    report = {r.id: r for r in upkeep.refresh_scores(spark, earlier, lexicon, folder).collect()}
    new = {r.id: r for r in post_sentiment(posts, lexicon).collect()}
    stored = {r.id: r for r in store.current_table(spark, folder).collect()}
    assert stored.keys() == new.keys() and report
    for i, row in new.items():
        assert (stored[i].text, stored[i].polarity, stored[i].subjectivity) == (row.text, pytest.approx(row.polarity), pytest.approx(row.subjectivity))
        moved = max(abs(row.polarity - old[i].polarity), abs(row.subjectivity - old[i].subjectivity)) > upkeep.SAME_SCORE
        assert moved == (i in report)
    assert upkeep.refresh_scores(spark, lexicon, lexicon, folder).count() == 0
    assert word_scores(earlier).count() < word_scores(lexicon).count()


def test_no_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        store.current_table(spark, new_run_dir(spark, "nothing"))
