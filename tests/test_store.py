import os
import subprocess
import sys
import tempfile

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Tokenizer

from tidings import store
from tidings.session import child_folders


def test_newest_complete_version_counts_and_earlier_ones_stay(spark):
    folder = tempfile.mkdtemp(prefix="models-")
    spark.conf.set("spark.tidings.models", folder)
    try:
        assert store.saved_model(spark, "words", "/data/a") is None
        for column in ("first", "second"):
            store.save_model(spark, PipelineModel([Tokenizer(inputCol="text", outputCol=column)]), "words", "/data/a")
        # A save that was cut off leaves no mark.
        os.makedirs(f"{store.model_folder(spark, 'words', '/data/a')}/99999999999999999999-cut")
        assert store.saved_model(spark, "words", "/data/a").stages[0].getOutputCol() == "second"
        assert store.saved_model(spark, "words", "/data/b") is None
        assert len(child_folders(spark, store.model_folder(spark, "words", "/data/a"))) == 3
    finally:
        spark.conf.unset("spark.tidings.models")


def test_another_application_scores_with_the_saved_model(sf0001):
    """Two runs of the command line share a model folder: the second trains nothing."""
    models = tempfile.mkdtemp(prefix="models-")
    run = [sys.executable, "-m", "tidings", "run"]
    options = ["--data", sf0001, "--models", models]
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    first = subprocess.run([*run, "train_sentiment_model", *options], env=env, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    versions = [os.listdir(f"{models}/{name}") for name in os.listdir(models)]
    second = subprocess.run([*run, "predicted_label_counts", *options, "--show", "5"], env=env, capture_output=True, text=True, timeout=600)
    assert second.returncode == 0, second.stderr[-2000:]
    assert "missing values" in first.stdout and "missing values" not in second.stdout and "predicted_label" in second.stdout
    assert [os.listdir(f"{models}/{name}") for name in os.listdir(models)] == versions
