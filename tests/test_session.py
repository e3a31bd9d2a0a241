"""Tests for shared directory resolution, metrics collection and concurrent actions."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from courtside.session import materialize_with_metrics, run_concurrently, get_shared_dir


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_local_mode_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert {get_shared_dir(session), get_shared_dir(session)} == set(
        map(str, tmp_path.iterdir())
    )


def test_metrics_are_collected_during_materialization(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(10), rows=F.count("*"), top=F.max(F.col("id") / 7)
    )
    assert (materialized_df.count(), metrics) == (10, {"rows": 10, "top": 9 / 7})


def test_run_concurrently_raises_only_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
