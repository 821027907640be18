"""Where jobs keep the files they write: models, stream checkpoints, sinks.

Jobs never invent a machine-local folder on a cluster.  They write below the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent and Spark runs in local mode (tests, a laptop) is a fresh
temporary folder taken and registered as the checkpoint directory.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "tidings"

# Rows of one cached partition; beyond this a partition no longer fits beside others.
_MOST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Register it with the context too, so Dataset.checkpoint() can use it.
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (HDFS, S3, ABFS, ...) before running tidings jobs"
        )
    local = tempfile.mkdtemp(prefix="tidings-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def training_partitions(spark: SparkSession, rows: int, least_rows: int = 1) -> int:
    """Partitions for rows that a model fit passes over many times: one per core, so a
    pass is one even wave of tasks.  Few rows get fewer, of about ``least_rows`` each;
    very many rows get a multiple."""
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(rows / (cores * _MOST_ROWS)))
    return max(1, min(cores * waves, math.ceil(rows / least_rows)))


def _session_folder(spark: SparkSession) -> str:
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/{_PACKAGE_FOLDER}/{app}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one job's outputs and checkpoints."""
    return f"{_session_folder(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def model_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable folder for a model trained on ``data_dir`` in this application.

    Jobs that score with a saved model look here first and train only when the
    model is missing, so one application trains each model once.
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir) if "://" not in data_dir else data_dir)
    return f"{_session_folder(spark)}/models/{name}-{key.hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it doesn't exist."""
    fs, folder = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, file = _file_system(spark, path)
    fs.create(file, False).close()
