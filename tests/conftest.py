"""Shared fixtures: the Spark session, sample data and small edge-case datasets."""

import os
from pathlib import Path

import pytest

from liftline.session import build_session
from liftline.sources import files
from liftline.sources.workspace import Workspace
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The optimising JIT compiler is not worth its overhead for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Avoid rendering unused detailed query plans after every stage.
            "spark.sql.ui.explainMode": "simple",
            # Use a time zone with DST, and keep AQE from coalescing small range partitions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {"forest_trees": awkward_data.generate_tables()["forest_trees"]}
    return awkward_data.write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def out(spark, tmp_path):
    return Workspace.open(spark, str(tmp_path / "out"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit fail after its data is written."""

    def inject_failure(n):
        original_publish, calls = files.publish_text, []

        def failing_publish(*args):
            calls.append(args)
            if len(calls) == n:
                raise OSError("stopped")
            original_publish(*args)

        monkeypatch.setattr(files, "publish_text", failing_publish)

    return inject_failure
