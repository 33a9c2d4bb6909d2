import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("colloscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="colloscope-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="colloscope-test-")


def lines_df(spark, values, start=0):
    """A line table (line_id, shard, value, ingested_at) from raw texts."""
    return spark.createDataFrame(
        [(start + i, "s-0", v, None) for i, v in enumerate(values)],
        "line_id long, shard string, value string, ingested_at timestamp",
    )


def stop_df(spark, words, list_name="english"):
    return spark.createDataFrame([(list_name, w) for w in words], "list string, word string")
