from unittest.mock import Mock

import pytest

from lendlake.session import checkpoint_as_table, get_checkpoint_dir


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session(master))


def test_local_mode_falls_back_to_default_checkpoint_dir():
    spark = make_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_checkpoint_as_table_writes_to_checkpoint_dir(spark):
    files = checkpoint_as_table(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )
