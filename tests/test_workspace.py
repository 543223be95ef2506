"""The shared folder for checkpoints, stored tables and models."""

from quarry.workspace import fresh_path, shared_dir


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert "checkpoints" in folder


def test_fresh_paths_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_path(spark, "t"), fresh_path(spark, "t")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/t-") and b.startswith(shared_dir(spark) + "/t-")
