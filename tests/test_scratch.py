import threading
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint_with_metrics,
    new_scratch_path,
    get_scratch_dir,
)
from tallyhouse.session import run_concurrently


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert (checkpointed_df.count(), metrics) == (5, {"total": 10})
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(urlparse(new_scratch_path(spark, "output")).path).is_relative_to(
        checkpoint_dir
    )


def make_session_without_checkpoint_dir(master):
    spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(make_session_without_checkpoint_dir("yarn"))


def test_local_mode_creates_default_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("local[2]")
    get_scratch_dir(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(1)) == [
        3,
        1,
    ]


def test_error_is_raised_only_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
