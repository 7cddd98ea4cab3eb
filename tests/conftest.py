import os
from functools import partial

import pytest

from loanrisk.runtime import session as sessions
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        # Disable AQE coalescing so that small tables span multiple partitions, as large ones do.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a non-UTC time zone to catch results that depend on a UTC session.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = sessions.get_session("loanrisk-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Provide a context manager that temporarily overrides the session configuration."""
    return partial(sessions.configured, spark)


def _test_data_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory with enough loans to measure model quality."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), scorecards=builders.SCORECARDS
    )
