from pyspark.sql import functions as F

from tidings.functions.text import normalize_text
from tidings.plans import sentiment, trends
from tidings.plans.corpus import normalized_training_corpus

from .oracle import assert_same_rows


def test_least_sure_posts_come_first(spark, sf0001):
    picked = sentiment.posts_to_label(spark, sf0001, rows=50).withColumn("norm", normalize_text("text")).collect()
    labelled = {r.text for r in normalized_training_corpus(spark, sf0001).collect()}
    probability = {r.id: sorted(r.probability, reverse=True) for r in sentiment.scored_posts(spark, sf0001).collect()}
    assert len(picked) == 50 == len({r.norm for r in picked}) and not labelled & {r.norm for r in picked}
    assert all(abs(r.margin - (probability[r.id][0] - probability[r.id][1])) < 1e-9 for r in picked)
    everything = sentiment.posts_to_label(spark, sf0001, rows=10**6)
    assert everything.count() < len(probability)
    assert everything.where(F.col("margin") < max(r.margin for r in picked)).count() < 50


def test_vocabulary_drift_matches_equivalent_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert assert_same_rows(trends.vocabulary_drift(spark, data_dir), data_dir, trends.VOCABULARY_DRIFT_SQL) > 0
