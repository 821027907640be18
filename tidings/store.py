"""Saved models and tables that outlive the application that made them.

A model has one folder for its name and the data it was trained on.  Every save adds
a version there and marks it when it is complete: a reader never meets half a model,
nothing saved earlier is touched, and the newest complete version counts.

A model's folder lies below the ``spark.tidings.models`` setting, or below the session's
checkpoint folder where that is unset.
Tables are kept alike, in folders that their owner names.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tidings.session import checkpoint_root, child_folders, path_exists, touch

_COMPLETE = "_COMPLETE"


def model_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the versions of a model are kept, in every application."""
    root = spark.conf.get("spark.tidings.models", None) or f"{checkpoint_root(spark)}/tidings/models"
    where = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, where).hex[:12]}"


def save_model(spark: SparkSession, model: PipelineModel, name: str, data_dir: str) -> str:
    """Save ``model`` as the newest version; returns its path."""
    path = f"{model_folder(spark, name, data_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    model.write().save(path)
    touch(spark, f"{path}/{_COMPLETE}")
    return path


def saved_model(spark: SparkSession, name: str, data_dir: str) -> PipelineModel | None:
    """The newest complete version, or ``None`` when none was ever saved."""
    folder = model_folder(spark, name, data_dir)
    for version in sorted(child_folders(spark, folder), reverse=True):
        if path_exists(spark, f"{folder}/{version}/{_COMPLETE}"):
            return PipelineModel.load(f"{folder}/{version}")
    return None


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Store ``rows`` as the newest version of the table in ``folder``; returns them as stored."""
    path = f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table in ``folder``."""
    for version in sorted(child_folders(spark, folder), reverse=True):
        if path_exists(spark, f"{folder}/{version}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{version}")
    raise FileNotFoundError(f"no complete table in {folder}")
