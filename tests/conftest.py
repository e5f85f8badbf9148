import os
import sys
import tempfile

import pytest

REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO_ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from cobertura.session import ensure_checkpoint_dir

    session = (
        SparkSession.builder.master("local[4]")
        .appName("cobertura-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("cobertura.output.dir", tempfile.mkdtemp(prefix="cobertura-test-out-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Python workers import the package from this checkout, whatever their cwd.
    session.sparkContext.environment["PYTHONPATH"] = REPO_ROOT
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
