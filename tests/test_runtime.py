"""Test checkpoint directory setup, bounded collects and parallel actions."""

from unittest.mock import Mock

import pytest

from liftline import runtime


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert runtime.ensure_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(make_session(master, None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), "ids", 5)) == 5
    with pytest.raises(ValueError, match="at most 5 ids"):
        runtime.collect_bounded(spark.range(6), "ids", 5)


def test_parallel_actions_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "campaign")
    try:
        job_groups = runtime.map_parallel(
            spark, sc.getLocalProperty, ["spark.jobGroup.id"] * 12
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["campaign"] * 12
    with pytest.raises(ZeroDivisionError):
        runtime.run_parallel(spark, lambda: 1, lambda: 1 / 0)
