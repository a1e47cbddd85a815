"""Tests for shared storage, concurrent execution and session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tillcast.operators.staging import pin
from tillcast.session import (
    TASK_ROWS,
    run_concurrently,
    clone_session,
    get_shared_dir,
    configure_shuffle_partitions,
)
from tillcast.sources.folders import Folder


def make_fake_session(master, conf):
    """Create a fake SparkSession with no checkpoint directory set."""
    dirs = [None]
    sc = SimpleNamespace(
        master=master, setCheckpointDir=dirs.append, getCheckpointDir=lambda: dirs[-1]
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_dir(make_fake_session("local[2]", {}))).is_dir()


def test_pin_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in pin(spark.range(3)).rdd.toDebugString()


def test_existing_outputs_are_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_table("rows", spark.range(3))
    folder.write_json("report", {"city": "Thèvre"})
    with pytest.raises(AnalysisException, match="already exists"):
        folder.write_table("rows", spark.range(1))
    with pytest.raises(Py4JJavaError, match="already exists"):
        folder.write_json("report", {})
    assert (folder.read_table("rows").count(), folder.read_json("report")) == (
        3,
        {"city": "Thèvre"},
    )


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "mine")
    try:
        steps = [spark.range(5).count, lambda: sc.getLocalProperty("spark.jobGroup.id")]
        assert run_concurrently(spark, steps) == [5, "mine"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_shuffle_partitions_scale_with_input_size_unless_already_set(spark):
    key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.unset(key)
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(key) == "4096"
    configure_shuffle_partitions(session, 0)
    assert session.conf.get(key) == "4096"


def test_cloned_session_inherits_config(cramped_spark):
    assert (
        TASK_ROWS.of(clone_session(cramped_spark))
        == TASK_ROWS.of(cramped_spark)
        != TASK_ROWS.default
    )
