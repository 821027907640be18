"""Reading the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` as a DataFrame (column pruning and filter
    pushdown reach the Parquet scan because nothing is materialised here)."""
    return spark.read.parquet(table_path(data_dir, name))
