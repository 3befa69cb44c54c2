import os
from pathlib import Path

import pytest

from arrcast.jobs import build
from arrcast.session import get_session
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import Warehouse
from tests.support import DuckDBReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        8, {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def source_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_source_dir() -> str:
    """Return the path to a dataset large enough for most companies to get their own model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def expected(source_dir) -> DuckDBReference:
    return DuckDBReference(source_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def built(spark, source_dir, tmp_path_factory) -> Warehouse:
    """Build a shared rules-only warehouse. Tests must treat it as read-only."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build.build_warehouse(Sources(spark, source_dir), warehouse)
    return warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
