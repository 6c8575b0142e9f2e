"""Shared pytest hooks and fixtures for the Spark session and test data."""

import os

import pytest

from assayer.session import build_session
from assayer.timelines.cuts import MAX_KEY_ROWS_SETTING
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every query on every kind of data",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        deselected = [item for item in items if item.get_closest_marker("thorough")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs that finish before the C2 JIT compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            # The data spans this time zone's switch to DST, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables with 150 feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_tables(data_dir, **made_up.EDGE_CASE_TABLES)
    return str(data_dir)


@pytest.fixture
def short_segments(spark):
    """Split every key with more than 60 rows into segments shorter than an indicator's period."""
    spark.conf.set(MAX_KEY_ROWS_SETTING, "60")
    yield
    spark.conf.unset(MAX_KEY_ROWS_SETTING)


@pytest.fixture(params=["whole", "cut"])
def whole_or_cut(request):
    """Run a test twice: once with unsplit keys and once with `short_segments`."""
    if request.param == "cut":
        request.getfixturevalue("short_segments")
