"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridhouse import Landing, Warehouse, build_session
from gridhouse.sources.folders import Folder
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A Spark session in a time zone with DST, which must never affect results."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest supplied dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a supplied dataset with enough history to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset of edge cases."""
    return samples.write_dataset(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which only the lookup tables are populated."""
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scratch(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> Path:
    """A per-test folder for intermediate tables, overriding the session's scratch location."""
    scratch_folder = Folder(spark, str(tmp_path / "scratch"))
    make_temporary = Folder.make_temporary
    monkeypatch.setattr(
        Folder, "make_temporary", lambda _, name: make_temporary(scratch_folder, name)
    )
    return Path(scratch_folder.path)


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Landing:
    """An empty landing zone. The areas DE, FR and FI map to different buckets."""
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
