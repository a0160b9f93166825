import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallwatch.session import SETTING_PREFIX, build_session
from tests.awkward import MarketplaceGenerator
from tests.rows import write_dataset

# Low enough that a few dozen rows trigger the code paths for hot keys and oversized buckets.
LOW_LIMITS = {
    SETTING_PREFIX + name: value
    for name, value in {
        "blockRows": 7,
        "bucketRows": 4,
        "roomFanOut": 1,
        "tileRows": 5,
        "fileRows": 30,
    }.items()
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"),
        MarketplaceGenerator(seed=2).tables(),
        files=2,
    )


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides session settings until the end of the test."""
    overridden_keys = set()

    def apply_settings(settings: dict) -> None:
        overridden_keys.update(settings)
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield apply_settings
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def everything_hot(configure) -> None:
    configure(LOW_LIMITS)


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Create a session with `LOW_LIMITS` and 70 kB micro-batches, so that the edge-case log spans several batches."""
    session = spark.newSession()
    batch_settings = {
        SETTING_PREFIX
        + "batchBytesPerCore": 70_000 // spark.sparkContext.defaultParallelism
    }
    for name, value in (LOW_LIMITS | batch_settings).items():
        session.conf.set(name, value)
    return session
