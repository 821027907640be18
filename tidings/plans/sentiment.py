"""The four-class sentiment model: train, evaluate on the holdout corpus, and
score stored posts.

``train_sentiment_model`` fits on ``training_posts`` and saves the model;
the scoring and evaluation jobs load the newest saved model for the same data
folder, whichever application saved it, and train only where there is none.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidings import models
from tidings.functions.text import normalize_text
from tidings.operators import metrics
from tidings.operators import posts as P
from tidings.operators.profile import missing_value_profile
from tidings.plans.corpus import complete_corpus, normalized_corpus
from tidings.session import new_run_dir
from tidings.sources.tables import read_table
from tidings.store import save_model, saved_model

MODEL_NAME = "sentiment-model"

# Probability columns of the CSV export, one per sentiment label.
PROBABILITY_COLUMNS = (
    ("Positive", "p_positive"),
    ("Negative", "p_negative"),
    ("Neutral", "p_neutral"),
    ("Irrelevant", "p_irrelevant"),
)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and fit the sentiment model on ``training_posts``, save it in
    place of any earlier one, and report ``rows_used, classes, accuracy,
    weighted_precision, weighted_recall`` measured on the training rows."""
    raw = read_table(spark, data_dir, "training_posts")
    print("missing values per column of training_posts:")
    for r in missing_value_profile(raw).collect():
        print(f"  {r.column}: {r.missing}")
    corpus = complete_corpus(raw)
    fitted = models.fit_text_classifier(corpus, "str_target")
    try:
        save_model(spark, fitted.model, MODEL_NAME, data_dir)
        confusion = metrics.confusion_counts(fitted.scored(), "str_target", models.PREDICTED_LABEL_COL)
        labels = spark.createDataFrame([(x,) for x in fitted.labels], "label string")
        summary = metrics.weighted_summary(metrics.per_class_metrics(confusion, labels)).first()
    finally:
        fitted.release()
    return spark.createDataFrame(
        [(summary.rows, len(fitted.labels), summary.accuracy, summary.weighted_precision, summary.weighted_recall)],
        "rows_used bigint, classes int, accuracy double, weighted_precision double, weighted_recall double",
    )


def sentiment_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved sentiment model for ``data_dir``, training it if absent."""
    model = saved_model(spark, MODEL_NAME, data_dir)
    if model is None:
        train_sentiment_model(spark, data_dir)
        model = saved_model(spark, MODEL_NAME, data_dir)
    return model


def _holdout_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    model = sentiment_model(spark, data_dir)
    validation = complete_corpus(read_table(spark, data_dir, "validation_posts"))
    return labelled_scores(model, validation), model


def labelled_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Labelled rows scored by the model.  Each true label is looked up in the
    model's label index, so a label the model never saw fails the job rather
    than being scored (without this use, column pruning would skip the lookup)."""
    return model.transform(rows).where(F.col(models.LABEL_INDEX_COL) >= 0)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows per pair of true and predicted sentiment label."""
    scored, _ = _holdout_scored(spark, data_dir)
    return metrics.confusion_counts(scored, "str_target", models.PREDICTED_LABEL_COL)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and support per label on the validation corpus."""
    scored, model = _holdout_scored(spark, data_dir)
    labels = spark.createDataFrame([(x,) for x in models.model_labels(model)], "label string")
    return metrics.per_class_metrics(metrics.confusion_counts(scored, "str_target", models.PREDICTED_LABEL_COL), labels)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision and weighted recall on the validation corpus."""
    summary = metrics.weighted_summary(per_class_metrics(spark, data_dir))
    return summary.select(F.col("rows").alias("rows_scored"), "accuracy", "weighted_precision", "weighted_recall")


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, probability, prediction, predicted_label`` for one text per post."""
    model = sentiment_model(spark, data_dir)
    texts = P.one_row_per_post(read_table(spark, data_dir, "posts"), {"text": P.chosen_text()})
    return models.scored_columns(model.transform(texts.where(F.col("text").isNotNull())), "id")


def score_unlabelled_posts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score every stored post with the saved model and store the result as Parquet."""
    path = output_path or new_run_dir(spark, "scored-posts")
    scored_posts(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scored_posts_to_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Scored posts as CSV with a header, one probability column per label."""
    labels = models.model_labels(sentiment_model(spark, data_dir))
    scored = scored_posts(spark, data_dir)
    cols = [F.col("id"), F.col(models.PREDICTED_LABEL_COL)]
    for label, name in PROBABILITY_COLUMNS:
        prob = F.get(F.col("probability"), labels.index(label)) if label in labels else F.lit(None)
        cols.append(prob.cast("double").alias(name))
    flat = scored.select(*cols)
    path = output_path or new_run_dir(spark, "scored-posts-csv")
    flat.write.mode("errorifexists").option("header", True).csv(path)
    schema = StructType(
        [StructField("id", LongType()), StructField(models.PREDICTED_LABEL_COL, StringType())]
        + [StructField(name, DoubleType()) for _, name in PROBABILITY_COLUMNS]
    )
    return spark.read.schema(schema).option("header", True).csv(path)


def predicted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per predicted sentiment label."""
    return scored_posts(spark, data_dir).groupBy(models.PREDICTED_LABEL_COL).agg(F.count(F.lit(1)).alias("posts"))


def posts_to_label(spark: SparkSession, data_dir: str, rows: int = 200) -> DataFrame:
    """``id, text, predicted_label, margin`` of the ``rows`` posts that the saved model
    is least sure of: those with the smallest margin between their two likeliest labels.

    Posts with equal normalised texts are one candidate, under their lowest id, and
    texts of the training corpus are left out; both before anything is scored.
    """
    model = sentiment_model(spark, data_dir)
    texts = P.one_row_per_post(read_table(spark, data_dir, "posts"), {"text": P.chosen_text()}).where(F.col("text").isNotNull())
    # Digests stand for the texts in the shuffles.
    known = normalized_corpus(read_table(spark, data_dir, "training_posts")).select(F.sha2("text", 256).alias("digest"))
    distinct = texts.groupBy(F.sha2(normalize_text("text"), 256).alias("digest")).agg(F.min("id").alias("id"), F.min_by("text", "id").alias("text"))
    scored = models.scored_columns(model.transform(distinct.join(known, "digest", "left_anti").select("id", "text")), "id", "text")
    falling = F.sort_array("probability", asc=False)
    margin = F.get(falling, 0) - F.coalesce(F.get(falling, 1), F.lit(0.0))
    return scored.select("id", "text", models.PREDICTED_LABEL_COL, margin.alias("margin")).orderBy("margin", "id").limit(rows)
