"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents.

    Rows without an id or label, and ids with contradicting labels, are left
    out; an id that several documents share stands for its smallest text.  The
    choice follows a hash of the id, so it does not depend on partitioning.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .drop("other")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # At most max_rows pairs of numbers, so the broadcast is bounded.
    joined = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return stored(joined.select("text", "label"), "labelled-sample")
