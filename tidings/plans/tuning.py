"""Choosing the sentiment model's regularisation by cross-validation."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import models
from tidings.operators.ranking import global_rank
from tidings.plans.corpus import complete_corpus
from tidings.sources.tables import read_table
from tidings.store import save_model

MODEL_NAME = "tuned-sentiment-model"
PENALTIES = (0.0, 0.01, 0.1, 1.0)
FOLDS = 3


def with_folds(corpus: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``corpus`` with a ``fold``: ids are dealt out evenly in a repeatable random
    order, and all rows of an id, the variants of one post, share a fold."""
    ids = global_rank(corpus.select("id").distinct(), [F.xxhash64("id"), F.col("id")], "_rank")
    return corpus.join(ids.select("id", (F.col("_rank") % folds).cast("int").alias("fold")), "id")


def cross_validate(corpus: DataFrame, penalties: tuple[float, ...] = PENALTIES, folds: int = FOLDS) -> dict[float, tuple[int, int]]:
    """Rows tested and rows predicted right per L2 penalty.

    Everything that learns, the vocabulary included, sees only the other folds; their
    features are prepared once and shared by the fits of all penalties.
    """
    rows = with_folds(corpus, folds).select("fold", "str_target", "text").persist()
    totals = {p: (0, 0) for p in penalties}
    try:
        for fold in range(folds):
            # The true label goes under another name: a label that the other folds lack is an error, not a failure.
            tested = rows.where(F.col("fold") == fold).select("text", F.col("str_target").alias("actual"))
            training = models.prepare_training(rows.where(F.col("fold") != fold), "str_target")

            def score(penalty: float, training=training, tested=tested) -> tuple[float, int, int]:
                scored = training.fit(reg_param=penalty).transform(tested)
                right = F.count_if(F.col(models.PREDICTED_LABEL_COL) == F.col("actual"))
                return penalty, *scored.agg(F.count("*"), right).first()

            try:
                # A fit is a chain of small jobs, so the fits run side by side.
                with ThreadPool(len(penalties)) as pool:
                    for penalty, count, right in pool.map(inheritable_thread_target(corpus.sparkSession)(score), penalties):
                        totals[penalty] = (totals[penalty][0] + count, totals[penalty][1] + right)
            finally:
                training.release()
    finally:
        rows.unpersist()
    return totals


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``penalty, rows_tested, accuracy, chosen`` per L2 penalty.  The model with the
    chosen one, the most accurate or of equals the largest, is fitted on all rows and
    saved apart from the plain sentiment model."""
    corpus = complete_corpus(read_table(spark, data_dir, "training_posts"))
    totals = cross_validate(corpus)
    best = max(totals, key=lambda p: (totals[p][1], p))
    fitted = models.fit_text_classifier(corpus, "str_target", reg_param=best)
    try:
        save_model(spark, fitted.model, MODEL_NAME, data_dir)
    finally:
        fitted.release()
    report = [(p, count, right / count if count else None, p == best) for p, (count, right) in totals.items()]
    return spark.createDataFrame(report, "penalty double, rows_tested bigint, accuracy double, chosen boolean")
