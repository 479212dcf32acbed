"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk or memory, so losing an executor loses no data.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from functools import cache
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the session's checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and PurePosixPath(urlparse(configured_dir).path).as_posix()
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(_get_temp_dir().name)
        return sc.getCheckpointDir()


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, for jobs without an output directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` and return a DataFrame that reads from the checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the global aggregates in `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get
