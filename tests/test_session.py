"""Session helpers: the shared working folder and settings for large runs."""

from carelake.session import cluster_settings, run_dir, shared_dir


def test_shared_folder_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(folder + "/job-") and b.startswith(folder + "/job-")


def test_cluster_settings_scale_with_cluster_and_input():
    small = cluster_settings(10, 4)
    assert small["spark.sql.shuffle.partitions"] == "120"
    big = cluster_settings(1000, 8, input_bytes=100 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.adaptive.enabled"] == "true"
