import os

import pytest

from shelfwise.session import start_session
from tests.awkward_shop import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # The tests run thousands of short jobs, for which the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Results must not depend on the session's time zone, so test in one with daylight saving.
            "spark.sql.session.timeZone": "America/Santiago",
            # Any join that degenerates into a cartesian product fails its test.
            "spark.sql.crossJoin.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small tables are spread over several tasks, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a sample dataset name, such as ``sf0.01``, to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets")
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with model parameters but no purchases, articles, customers or requests."""
    tables = make_edge_case_tables()
    model_tables = {
        name: tables[name]
        for name in ("ranker_nodes", "tower_units", "segment_centres")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **model_tables)
