import os

import pytest

from tallyrx.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    # Tests run on one machine, so a fresh temporary folder stands in for the shared one.
    conf["spark.checkpoint.dir"] = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("tallyrx-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
