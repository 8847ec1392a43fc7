import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dimfold.session import configure


@pytest.fixture(scope="session")
def spark():
    builder = configure(SparkSession.builder.master("local[4]").appName("dimfold-tests"), shuffle_partitions=4)
    session = builder.config("spark.driver.memory", "4g").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dimfold-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="dimfold-wh-")
