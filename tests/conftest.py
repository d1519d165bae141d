import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("voyagelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def lines_df(spark, rows):
    """A landing line table from (source_file, line_no, raw_line) triples."""
    import datetime as dt

    landed = dt.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(f, n, landed, raw) for f, n, raw in rows],
        "source_file string, line_no bigint, landed_at timestamp, raw_line string",
    )
