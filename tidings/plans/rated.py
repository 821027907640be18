"""The numeric-label sentiment classifier trained on the rated corpus.

The rated corpus labels posts 0 (negative) or 4 (positive); the raw number is
used as the class index, so the classifier has five classes of which only 0
and 4 occur -- predictions are therefore always 0.0 or 4.0.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import models
from tidings.functions.dates import parse_pdt_date
from tidings.operators.metrics import grouped_auc
from tidings.operators.profile import missing_value_profile
from tidings.session import new_run_dir
from tidings.sources.tables import read_table
from tidings.store import save_model

MODEL_NAME = "rated-model"
POSITIVE = 4


def train_rated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rated-corpus classifier on every row (dates parsed, nothing
    dropped), save it, and return ``id, target, date, prediction`` for the
    training rows (stored next to the model, so the result does not depend
    on cached training data)."""
    rated = read_table(spark, data_dir, "rated_posts")
    print("missing values per column of rated_posts:")
    for r in missing_value_profile(rated).collect():
        print(f"  {r.column}: {r.missing}")
    rows = rated.select("id", "target", parse_pdt_date("date").alias("date"), "text")
    fitted = models.fit_text_classifier(rows, "target", string_labels=False, keep=("id", "date"))
    out = new_run_dir(spark, "rated-predictions")
    try:
        save_model(spark, fitted.model, MODEL_NAME, data_dir)
        fitted.scored().select("id", "target", "date", "prediction").write.parquet(out)
    finally:
        fitted.release()
    return spark.read.parquet(out)


def backtest(rated: DataFrame, share: float = 0.7) -> DataFrame:
    """``week_start, rows, accuracy, auc`` per calendar week of the later days, for a
    model that was fitted on the earlier ones.

    Training takes the first ``share`` of the distinct dates, rounded down; rows
    whose date can't be read take no part.  The list of days, one entry per calendar
    day, is all that reaches the driver.
    """
    spark = rated.sparkSession
    dated = rated.select("target", "text", parse_pdt_date("date").alias("date")).where(F.col("date").isNotNull())
    days = sorted(r.date for r in dated.select("date").distinct().collect())
    cut = math.floor(share * len(days))
    if not cut:
        raise ValueError(f"{len(days)} dates leave no day to train on")
    path = new_run_dir(spark, "backtest")
    fitted = models.fit_text_classifier(dated.where(F.col("date") < days[cut]), "target", string_labels=False)
    try:
        scored = fitted.model.transform(dated.where(F.col("date") >= days[cut]))
        score = F.coalesce(F.get(vector_to_array("probability"), POSITIVE), F.lit(0.0))
        scored.select(F.trunc("date", "week").alias("week_start"), "target", "prediction", score.alias("score")).write.parquet(path)
    finally:
        fitted.release()
    scored = spark.read.parquet(path)
    weeks = scored.groupBy("week_start").agg(
        F.count("*").alias("rows"), F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy")
    )
    return weeks.join(grouped_auc(scored, "week_start", "score", F.col("target") == POSITIVE), "week_start")


def backtest_rated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly accuracy and AUC of the rated-corpus classifier on days after its training."""
    return backtest(read_table(spark, data_dir, "rated_posts"))
