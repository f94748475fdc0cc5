import os
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, so startup overhead matters more than peak throughput.
    fast_startup_conf = SparkConf().setAll(
        [
            ("spark.driver.memory", "4g"),
            (
                "spark.driver.extraJavaOptions",
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            ),
            ("spark.sql.codegen.cache.maxEntries", "4000"),
            ("spark.python.sql.dataFrameDebugging.enabled", "false"),
        ]
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config(conf=fast_startup_conf)
        .config("spark.sql.shuffle.partitions", "8")
        # Spark's input metrics omit vectored reads, and some tests measure bytes read.
        .config("spark.hadoop.parquet.hadoop.vectored.io.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Tokyo")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_tables.TABLE_FIELDS}
    )
