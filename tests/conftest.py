import os
import tempfile

import pytest

from reposcope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="reposcope-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reposcope-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
