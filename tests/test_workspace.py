"""Verify that scratch space uses the shared checkpoint directory, with no local fallback on a cluster."""

from unittest import mock

import pytest

from gradedesk.workspace import materialize_checkpoint, create_scratch_folder


def make_stub_df(master, configured=None):
    """Return a mock DataFrame whose SparkContext has no checkpoint directory set."""
    df = mock.Mock()
    df.sparkSession.sparkContext.configure_mock(
        master=master, getCheckpointDir=lambda: None
    )
    df.sparkSession.conf.get.return_value = configured
    return df


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "trial")
    second = create_scratch_folder(spark, "trial")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_uses_checkpoint_dir_from_session_config():
    df = make_stub_df("yarn", configured="hdfs:///scratch")
    materialize_checkpoint(df)
    df.sparkSession.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )


def test_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize_checkpoint(make_stub_df("yarn"))
