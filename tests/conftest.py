"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.tables import write_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with implicit cross joins disabled and a time zone with a DST gap."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths by disabling partition coalescing and size-based broadcasts."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.tallyhouse.broadcastBytes", 0)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes a job fail once, leaving a batch written without `_SUCCESS`."""

    def inject_failure(table: str, batch: int = 2) -> None:
        original_write = DataFrameWriter.parquet
        batch_counter = itertools.count(1)

        def write_and_maybe_fail(writer, path, **options):
            original_write(writer, path, **options)
            if Path(path).parent.name == table and next(batch_counter) == batch:
                Path(path, "_SUCCESS").unlink()
                raise RuntimeError("stopped for the test")

        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_maybe_fail)

    return inject_failure


@pytest.fixture
def out(tmp_path) -> Path:
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture(scope="session")
def odd_inputs(tmp_path_factory) -> str:
    """Return a data directory containing the tables from `generate_edge_case_tables`."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), ()),
    )


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path of a sample dataset with a few thousand till rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_sample() -> str:
    """Return the path of a sample dataset large enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
