"""Tests for checkpoint directories and parallel job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from stockwright.operators.checkpoints import materialize
from stockwright.session import iter_parallel_results, get_shared_folder


def session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).columns == ["id"]
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoint_dir(master))


def test_local_session_creates_temp_checkpoint_dir_once():
    spark = session_without_checkpoint_dir("local[2]")
    sc = spark.sparkContext
    sc.setCheckpointDir.side_effect = lambda path: sc.getCheckpointDir.configure_mock(
        return_value=f"file:{path}/subfolder"
    )
    assert get_shared_folder(spark) == get_shared_folder(spark) == sc.getCheckpointDir()
    sc.setCheckpointDir.assert_called_once()


def test_parallel_results_are_yielded_in_submission_order(spark):
    results = iter_parallel_results(
        spark, [spark.range(5).count, lambda: 1 / 0, spark.range(7).count]
    )
    assert next(results) == 5
    with pytest.raises(ZeroDivisionError):
        next(results)


def test_failure_cancels_concurrent_jobs(spark):
    results = []

    def run_many_jobs():
        while len(results) < 500:
            results.append(spark.range(10**7).selectExpr("sum(hash(id))").first())

    with pytest.raises(ZeroDivisionError):
        list(iter_parallel_results(spark, [lambda: 1 / 0, run_many_jobs]))
    assert len(results) < 500
