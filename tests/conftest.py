"""Spark session fixtures shared by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelstream.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC, to catch zone-dependent results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
