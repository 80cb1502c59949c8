import os

import pytest

from tallylake.session import build_session
from tallylake.sources.lakehouse import Lakehouse
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session far from UTC, so every test also checks that dates don't depend on the session time zone.

    The current directory is not on the Python workers' path, so, as on a cluster, they can't import this package.
    """
    os.environ["PYTHONSAFEPATH"] = "1"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, data_root, tmp_path_factory):
    return write_edge_case_tables(
        spark, os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("odd")
    )
