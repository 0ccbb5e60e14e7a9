import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastemap import limits
from tests import odd_shop
from tests.helpers import settings_changed

# Limits low enough for a few hundred rows to exercise the code paths intended for billions.
TIGHT_LIMITS = {
    limits.GROUP_ROWS.setting: 40,
    limits.INDEX_ROWS.setting: 12,
    limits.BUCKET_ROWS.setting: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run the slow checks marked 'thorough'",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        # Use a time zone with daylight saving and an unusual UTC offset to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_shop.write(odd_shop.generate_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_shop.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(spark):
    with settings_changed(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
