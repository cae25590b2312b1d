"""Shared fixtures for the Spark session and test data."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbstone.session import build_session
from kerbstone.storage.target import Target
from tests.odd_tables import write_edge_case_source
from tests.support import get_sample_folder, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per failed task to mimic cluster behaviour.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def without_a_real_database() -> Iterator[None]:
    """Unset the database environment variables so tests load only into embedded databases."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in ("DB_URL", "DB_HOST", "DB_NAME"):
            monkeypatch.delenv(name, raising=False)
        yield


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_edge_case_source(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
