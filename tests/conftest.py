"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from heliovine.operators.joins import BROADCAST_LIMIT_SETTING
from heliovine.session import build_session
from heliovine.sources.folders import Location
from tests import awkward
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
    }
    return build_session(settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables with realistic data quality issues and skew."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """An output directory that does not exist yet."""
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session with broadcast joins and partition coalescing disabled, to simulate large data."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["broadcasting", "shuffling"])
def either_way(request, spark, spread_out):
    """Run a test with the default session, then again with broadcast joins disabled."""
    return spark if request.param == "broadcasting" else spread_out
