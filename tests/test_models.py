import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidings import models
from tidings.operators import metrics
from tidings.plans import rated, sentiment
from tidings.sources.tables import read_table

LABELS = {"Positive", "Negative", "Neutral", "Irrelevant"}


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return sentiment.train_sentiment_model(spark, sf001).first()


def test_training_metrics_laws(spark, sf001, trained):
    corpus = read_table(spark, sf001, "training_posts").na.drop()
    assert trained.rows_used == corpus.count()
    assert trained.classes == 4
    assert abs(trained.weighted_recall - trained.accuracy) < 1e-12
    majority = corpus.groupBy("str_target").count().agg(F.max("count")).first()[0] / trained.rows_used
    assert trained.accuracy >= majority


def test_scores_are_distributions(spark, sf001, trained):
    scored = sentiment.scored_posts(spark, sf001)
    bad = scored.where(
        (F.abs(F.aggregate("probability", F.lit(0.0), lambda a, p: a + p) - 1) > 1e-9)
        | ~F.forall("probability", lambda p: (p >= 0) & (p <= 1))
        | (F.array_position("probability", F.array_max("probability")) - 1 != F.col("prediction"))
    )
    assert bad.count() == 0
    assert {r[0] for r in scored.select("predicted_label").distinct().collect()} <= LABELS
    posts = read_table(spark, sf001, "posts")
    with_text = posts.where(F.coalesce("extended_tweet.full_text", "text").isNotNull()).select("id").distinct().count()
    assert scored.count() == with_text


def test_saved_model_round_trip(spark, sf001, trained):
    model = sentiment.sentiment_model(spark, sf001)
    path = tempfile.mkdtemp(prefix="model-copy-") + "/m"
    model.write().save(path)
    again = PipelineModel.load(path)
    texts = read_table(spark, sf001, "validation_posts").select("id", "text").na.drop()
    a = models.scored_columns(model.transform(texts), "id").collect()
    b = models.scored_columns(again.transform(texts), "id").collect()
    assert a == b


def test_holdout_metrics_agree(spark, sf001, trained):
    summary = sentiment.evaluate_holdout(spark, sf001).first()
    per_class = sentiment.per_class_metrics(spark, sf001).collect()
    confusion = sentiment.confusion_counts(spark, sf001).collect()
    n = sum(r.rows for r in confusion)
    assert summary.rows_scored == n == sum(r.support for r in per_class) == sum(r.predicted for r in per_class)
    correct = sum(r.rows for r in confusion if r.label == r.predicted_label)
    assert abs(summary.accuracy - correct / n) < 1e-12
    assert abs(summary.weighted_recall - summary.accuracy) < 1e-12
    wp = sum(r.precision * r.support for r in per_class) / n
    assert abs(summary.weighted_precision - wp) < 1e-12
    assert {r.label for r in per_class} == LABELS


def test_metrics_example(spark):
    scored = spark.createDataFrame(
        [("0", "0"), ("0", "0"), ("0", "1"), ("1", "1"), ("1", "0"), ("2", "0")], "label string, pred string"
    )
    labels = spark.createDataFrame([("0",), ("1",), ("2",)], "label string")
    s = metrics.weighted_summary(metrics.per_class_metrics(metrics.confusion_counts(scored, "label", "pred"), labels)).first()
    assert abs(s.accuracy - 0.5) < 1e-12
    assert abs(s.weighted_precision - 0.416667) < 1e-6
    assert abs(s.weighted_recall - 0.5) < 1e-12


def test_scored_csv_round_trip(spark, sf001, trained):
    csv = sentiment.scored_posts_to_csv(spark, sf001)
    scored = {r.id: r for r in sentiment.scored_posts(spark, sf001).collect()}
    labels = models.model_labels(sentiment.sentiment_model(spark, sf001))
    rows = csv.collect()
    assert len(rows) == len(scored)
    for r in rows[:200]:
        s = scored[r.id]
        for label, col in sentiment.PROBABILITY_COLUMNS:
            assert abs(r[col] - s.probability[labels.index(label)]) < 1e-12
        assert r.predicted_label == s.predicted_label


def test_rated_model_predicts_only_seen_classes(spark, sf001):
    out = rated.train_rated_model(spark, sf001)
    preds = {r[0] for r in out.select("prediction").distinct().collect()}
    assert preds <= {0.0, 4.0}
    n = out.count()
    assert n == read_table(spark, sf001, "rated_posts").count()
    assert out.where(F.col("prediction") == F.col("target")).count() > 0.6 * n


def test_predicted_label_counts_cover_every_scored_post(spark, sf001, trained):
    counts = sentiment.predicted_label_counts(spark, sf001).collect()
    assert {r.predicted_label for r in counts} <= LABELS
    posts = read_table(spark, sf001, "posts")
    with_text = posts.where(F.coalesce("extended_tweet.full_text", "text").isNotNull()).select("id").distinct().count()
    assert sum(r.posts for r in counts) == with_text


def test_unseen_validation_label_is_an_error(spark, sf001, trained):
    model = sentiment.sentiment_model(spark, sf001)
    # A made-up validation row with a label the model never saw.
    rows = spark.createDataFrame([(1, "Zentrix", "Sarcastic", "great stuff")], "id int, dontknow string, str_target string, text string")
    scored = sentiment.labelled_scores(model, rows)
    with pytest.raises(Exception):
        metrics.confusion_counts(scored, "str_target", models.PREDICTED_LABEL_COL).collect()
    # Known labels score normally.
    ok = sentiment.labelled_scores(model, rows.withColumn("str_target", F.lit("Positive")))
    assert metrics.confusion_counts(ok, "str_target", models.PREDICTED_LABEL_COL).count() == 1


def test_training_rows_have_no_more_partitions_than_cores(spark):
    # Texts made up for this test.
    rows = [(f"word{i % 7} other{i % 3}", "a" if i % 2 else "b") for i in range(300)]
    cores = spark.sparkContext.defaultParallelism
    corpus = spark.createDataFrame(rows, "text string, kind string").repartition(5 * cores)
    training = models.prepare_training(corpus, "kind")
    try:
        assert training.rows.rdd.getNumPartitions() == cores and training.rows.count() == 300
    finally:
        training.release()
