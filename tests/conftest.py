import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tickbars.session import build_session
    session = build_session(
        master="local[*]", app_name="tickbars-tests", shuffle_partitions=8,
        extra={"spark.ui.enabled": "false", "spark.driver.memory": "6g",
               "spark.sql.execution.pyspark.udf.faulthandler.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="tickbars-test-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="tickbars-case-")
