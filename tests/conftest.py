from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fibreledger import Feeds, Warehouse, build_session
from tests.feed_rows import write_feeds
from tests.messy_feeds import generate_messy_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=7))


@pytest.fixture
def feeds_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by feed name, to a new directory. Omitted feeds are empty."""
    return lambda **rows_by_feed: write_feeds(
        tmp_path_factory.mktemp("feeds"), **rows_by_feed
    )


@pytest.fixture
def make_feeds(
    spark: SparkSession, feeds_dir: Callable[..., str]
) -> Callable[..., Feeds]:
    return lambda **rows_by_feed: Feeds.in_folder(spark, feeds_dir(**rows_by_feed))


@pytest.fixture
def warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
