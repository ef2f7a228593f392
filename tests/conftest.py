import os
import tempfile

import pytest

from postlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", "postlake-tests", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="postlake-case-")
