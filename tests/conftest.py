import os
from pathlib import Path

import pytest

from tests.support import EventLog, Sandbox
from tidewharf.session import build_session


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> EventLog:
    log_dir = tmp_path_factory.getbasetemp() / "events"
    log_dir.mkdir(exist_ok=True)
    return EventLog(log_dir)


@pytest.fixture(scope="session")
def spark(event_log):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings | event_log.settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    scope="session", params=["sf0.01", pytest.param("odd", marks=pytest.mark.thorough)]
)
def data_dir(request, data_root) -> str:
    """The sample tables, and their copy with extra nulls and repeats where there is one."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("there is no copy of the tables with extra nulls and repeats")
    return str(dataset_dir)


@pytest.fixture
def sandbox(spark, tmp_path) -> Sandbox:
    return Sandbox(spark, tmp_path)
