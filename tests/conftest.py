import os
from pathlib import Path

import pytest

from driftgauge.session import session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, to expose any dependence on the session time zone."""
    session = (
        session_builder("driftgauge-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """A folder of realistic input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """A folder of small input tables covering edge cases."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_latest_tables(tmp_path_factory) -> str:
    return made_up.write_edge_case_tables(
        tmp_path_factory.mktemp("empty_latest"), empty_versions={made_up.LATEST}
    )


@pytest.fixture(scope="session")
def empty_previous_tables(tmp_path_factory) -> str:
    versions = {made_up.OLDEST, made_up.PREVIOUS}
    return made_up.write_edge_case_tables(
        tmp_path_factory.mktemp("empty_previous"), empty_versions=versions, events=0
    )


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request) -> str:
    """A folder of input tables, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
