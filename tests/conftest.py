import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from riskflow.session import SESSION_DEFAULTS


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("riskflow-tests")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "4")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="riskflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
