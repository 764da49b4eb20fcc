import os

import pytest

from botsieve.session import build_session
from tests.support.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "botsieve-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A UTC+05:45 time zone exposes any code that assumes a UTC session.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the recorded tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(path)
    return path


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
