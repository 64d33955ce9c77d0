import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tripfold.runtime import start_spark
from tripfold.settings import CHECKPOINT_DIR, MIN_HOT_KEY_ROWS

# Lower the hot-key threshold so that small inputs exercise the cross-partition logic.
SMALL_PARTITION_CONF = {
    MIN_HOT_KEY_ROWS: "2",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "48",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_spark(
        "tripfold-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must be in UTC for any session time zone; this one has a DST change in March.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def create_isolated_session(
    spark: SparkSession, values: dict[str, str]
) -> SparkSession:
    """Create a separate session so that config overrides do not affect other tests."""
    session = spark.newSession()
    for key, value in values.items():
        session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark config values and unset them on exit. Previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    with settings(spark, SMALL_PARTITION_CONF):
        yield


@pytest.fixture(params=["whole_keys", "tiny_slices"])
def either_slicing(request) -> None:
    if request.param == "tiny_slices":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return made_up.write_dataset(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"), {})
