import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.compare import duckdb_over


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendscope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lendscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="session")
def split_tables(spark, sf001):
    """The tables of ``sf001``, each a folder of files that came in no order of days."""
    root = tempfile.mkdtemp(prefix="lendscope-split-")
    for name in ("user_balances", "reserve_snapshots", "reserve_symbols", "emode_snapshots", "protocol_events"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        key = "day" if "day" in table.columns else "underlyingAsset"
        table.repartitionByRange(4, F.desc(key)).write.parquet(f"{root}/{name}.parquet")
    return root
