"""Intermediate results are written to shared storage, never to node-local disk."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from ratecast.errors import RatecastError
from ratecast.session import new_work_dir, pin, run_concurrently, get_shared_dir


def make_fake_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_dirs_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert new_work_dir(session, "features").startswith(
        "hdfs:///shared/ratecast/features-"
    )
    assert new_work_dir(session, "features") != new_work_dir(session, "features")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RatecastError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, None))


def test_pin_writes_to_checkpoint_dir(spark):
    checkpointed_df = pin(spark.range(10))
    assert list(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )
    assert checkpointed_df.count() == 10


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(6)]
    ) == list(range(6))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
