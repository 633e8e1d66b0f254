import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("metricwatch-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def records_frame(spark, rows):
    """Queue records from (topic, offset, append_seconds, payload text or None) tuples."""
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(
        [(t, 0, o, s, p) for t, o, s, p in rows],
        "topic string, partition int, offset long, secs long, payload string",
    )
    return frame.select(
        "topic", "partition", "offset",
        F.timestamp_seconds("secs").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.when(F.col("payload").isNotNull(), F.encode("payload", "UTF-8")).alias("value"),
    )
