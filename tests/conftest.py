"""Shared fixtures: the Spark session, sample and edge-case tables, and streaming test helpers."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from footfall.operators import dedup, ordering, skew
from footfall.schemas import APP_LOG_SCHEMA
from footfall.session import build_session
from footfall.sources.folder import FileLogSource
from footfall.storage.table import create_small_df
from footfall.streaming.job import StreamSettings
from tests import odd_tables
from tests.support import write_parquet, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "footfall-tests",
        # Retry failed tasks, as on a cluster.
        master="local[*,2]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Far from UTC, to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.generate_tables(seed=1)


@pytest.fixture(scope="session")
def odd_data(spark, odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def log_of(spark):
    """Return a factory that builds a log DataFrame from the given rows."""
    return lambda *rows: create_small_df(spark, rows, APP_LOG_SCHEMA)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small inputs: many chunks and blocks, no broadcasts."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    monkeypatch.setattr(dedup, "FEW_MESSAGES", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame that is written as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return written_dfs


class LandingDirectory(FileLogSource):
    """A landing directory that tests can add messages to."""

    def __init__(self, spark, folder: Path):
        super().__init__(spark, str(folder))
        self._folder = folder
        self._files = 0

    def add(self, *messages: dict) -> None:
        self._files += 1
        # Write, then rename, so a running stream never reads a partial file.
        write_parquet(self._folder / "_landing", messages, APP_LOG_SCHEMA)
        (self._folder / "_landing").rename(self._folder / f"{self._files}.parquet")


@pytest.fixture
def inbox(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def settings(tmp_path):
    """Return a settings factory for a job that starts from ``earliest`` and commits its offsets."""
    paths = {"folder": f"{tmp_path}/job", "offset_store": f"{tmp_path}/offsets"}
    return partial(StreamSettings, reset="earliest", **paths)


@pytest.fixture
def forget_commit(tmp_path):
    """Return a function that deletes a batch's commit file to simulate a crash before commit."""

    def delete_commit(batch_id: int) -> None:
        commits_dir = tmp_path / "job/checkpoint/commits"
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)

    return delete_commit
