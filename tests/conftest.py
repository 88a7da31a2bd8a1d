"""Shared pytest fixtures for the Spark session and test configuration."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rackwatch.scaling.skew import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS
from rackwatch.session import build_session
from rackwatch.storage import Folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[4]", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "job"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small inputs: split hot keys and disable lookup broadcasts."""
    spark.conf.set(MIN_HOT_KEY_ROWS, "1")
    spark.conf.set(MAX_BROADCAST_BYTES, "0")
    yield
    spark.conf.unset(MIN_HOT_KEY_ROWS)
    spark.conf.unset(MAX_BROADCAST_BYTES)


@pytest.fixture(params=["small", "huge"])
def at_any_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
