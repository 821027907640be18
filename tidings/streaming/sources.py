"""Streaming sources over the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder as they arrive, with the folder's schema."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of ``data_dir``.

    A table stored as a folder of part files is streamed directly; a table
    stored as a single file is streamed from its folder with a file-name
    filter, since the file source needs a directory.
    """
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return parquet_stream(spark, path, max_files_per_trigger)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, one row per line (column ``value``).

    A socket cannot replay data, so a restart may lose lines; prefer a file or
    message-queue source where exactly-once output matters.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of the files arriving in ``path`` (column ``value``): the
    replayable counterpart of ``socket_lines``."""
    return spark.readStream.option("lineSep", "\n").text(path)
