import os
import tempfile

import pytest

from tunelake.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tunelake-tests-")
    session = build_session(
        "local[4]", app_name="tunelake-tests", shuffle_partitions=4,
        **{"spark.checkpoint.dir": os.path.join(scratch, "shared"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tunelake-case-")
