from tidings import session


def test_run_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a = session.new_run_dir(spark, "x")
    b = session.new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()


def test_model_dir_is_stable_per_data_folder(spark):
    assert session.model_dir(spark, "m", "/data/a") != session.model_dir(spark, "m", "/data/b")
    assert session.model_dir(spark, "m", "/data/a") == session.model_dir(spark, "m", "/data/a")
