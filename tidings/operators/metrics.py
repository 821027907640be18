"""Classification metrics from one table of confusion counts.

Every holdout figure -- accuracy, per-label precision and recall, and their
support-weighted means -- derives from ``label, predicted_label, rows``, which
one aggregation over the scored rows produces (partial counts per task, then a
table of at most classes^2 rows).  Nothing iterates over rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import checkpoint_root


def confusion_counts(scored: DataFrame, label_col: str, predicted_col: str) -> DataFrame:
    """``label, predicted_label, rows`` for every pair that occurs."""
    return scored.groupBy(
        F.col(label_col).alias("label"), F.col(predicted_col).alias("predicted_label")
    ).agg(F.count(F.lit(1)).alias("rows"))


def per_class_metrics(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """``label, support, predicted, precision, recall`` for every label of
    ``labels`` (a one-column ``label`` table, e.g. the model's classes).

    Precision is correct over predicted (0 when never predicted), recall is
    correct over support (0 when the label has no rows).
    """
    support = confusion.groupBy("label").agg(F.sum("rows").alias("support"))
    predicted = confusion.groupBy(F.col("predicted_label").alias("label")).agg(F.sum("rows").alias("predicted"))
    correct = confusion.where(F.col("label") == F.col("predicted_label")).select("label", F.col("rows").alias("correct"))
    table = (
        labels.select("label")
        .join(support, "label", "left")
        .join(predicted, "label", "left")
        .join(correct, "label", "left")
        .fillna(0, ["support", "predicted", "correct"])
    )
    return table.select(
        "label",
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0)).alias("recall"),
    )


def weighted_summary(per_class: DataFrame) -> DataFrame:
    """One row: ``rows, accuracy, weighted_precision, weighted_recall``.

    Each per-label figure is weighted by the label's share of true labels, so
    weighted recall always equals accuracy.
    """
    total = F.sum("support")
    return per_class.agg(
        total.cast("bigint").alias("rows"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("weighted_recall"),
    )


def grouped_auc(scored: DataFrame, group: str, score: str, positive: Column) -> DataFrame:
    """``group, auc``: the exact area under the ROC curve per group, tied scores
    counting half; null where a group has no positive or no other rows.

    Rows are first summed per distinct score.  These are sorted over all tasks, and
    each task starts from the sums of those before it, so a large group is never
    ranked in one task.
    """
    checkpoint_root(scored.sparkSession)
    counts = scored.groupBy(group, score).agg(F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"))
    ranged = counts.repartitionByRange(group, score).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(group, "_part").agg(F.sum("_neg").alias("_neg"))
    # One row per task and group that meet.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)).alias("_before"))
    lower = Window.partitionBy(group, "_part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_lower", F.coalesce(F.sum("_neg").over(lower), F.lit(0))).join(parts, [group, "_part"])
    # Twice the pairs won; whole decimals, as products may pass 64 bits.
    whole = lambda c: c.cast("decimal(19, 0)")
    won = whole(F.col("_pos")) * whole(2 * (F.col("_before") + F.col("_lower")) + F.col("_neg"))
    totals = placed.groupBy(group).agg(F.sum(won).cast("double").alias("_won"), F.sum("_pos").cast("double").alias("_p"), F.sum("_neg").cast("double").alias("_n"))
    return totals.select(group, F.try_divide("_won", 2 * F.col("_p") * F.col("_n")).alias("auc"))
