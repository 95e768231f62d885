from __future__ import annotations

import os

import pytest

from flowlane.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables the test builds into a data folder; returns the folder."""
    folder = tmp_path / "data"
    folder.mkdir()

    def make(name: str, rows: list, schema: str) -> str:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(folder / f"{name}.parquet"))
        return str(folder)

    return make
