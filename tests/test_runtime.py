"""Tests for checkpointing, input size checks and parallel execution."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from forecourt.runtime import (
    run_in_parallel,
    materialize,
    has_small_input,
    shared_folder,
)
from tests.support import session_options


def unconfigured_session(master, checkpoint_dir=None):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = unconfigured_session("yarn", "hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(unconfigured_session("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = unconfigured_session("local[2]")
    shared_folder(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert df.count() == 10


def test_has_small_input_uses_input_size_not_output_size(spark):
    assert has_small_input(spark.range(10))
    assert not has_small_input(spark.range(10**9).limit(1))
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not has_small_input(spark.range(10))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(n).count for n in range(4)]) == [
        0,
        1,
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])
