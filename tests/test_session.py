from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from tallyhouse.session import computed_once, map_concurrently, scratch_path


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"})
    first = scratch_path(session, "rows")
    second = scratch_path(session, "rows")
    assert first != second
    assert first.startswith("hdfs://shared/tallyhouse/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "rows")


def test_concurrent_readers_share_one_computation(spark):
    calls = []

    class SlowComputation:
        @computed_once
        def value(self):
            calls.append(time.sleep(0.05))
            return 7

    computation = SlowComputation()
    assert map_concurrently(spark, lambda _: computation.value, range(5)) == [7] * 5
    assert len(calls) == 1


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0, 2])
