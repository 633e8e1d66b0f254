"""Raw queue records: tables, file streams and Kafka subscriptions.

Every source yields the columns of a Kafka record
``(topic, partition, offset, timestamp, key, value)``. Topic selection is a
regular expression ``prefix + ".*"`` matched against the whole topic name,
as a Kafka ``subscribePattern`` does; the prefix is not escaped, so its dots
match any character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.settings import ALERT_TOPIC

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Scan partitions (of 128 MB by default) up to which a table is dealt over more tasks.
SMALL_SCAN = 8


def topic_pattern(prefix: str) -> str:
    """The subscription pattern for a topic prefix."""
    return f"{prefix}.*"


def check_prefix(prefix: str, alert_topic: str = ALERT_TOPIC) -> str:
    """Refuse a prefix whose pattern would also select the alert topic.

    A detector subscribed to its own output would score its alerts and
    feed back on itself.
    """
    pattern = topic_pattern(prefix)
    try:
        compiled = re.compile(pattern)
    except re.error as exc:
        raise ValueError(f"topic prefix {prefix!r} is not a valid pattern: {exc}") from exc
    if compiled.fullmatch(alert_topic):
        raise ValueError(
            f"topic prefix {prefix!r} also matches the alert topic {alert_topic!r}"
        )
    return pattern


def matches_topics(prefix: str, topic: Column | None = None) -> Column:
    """Predicate: the whole topic name matches ``prefix + '.*'``.

    A prefix without pattern characters is a plain ``startsWith``, which the
    Parquet reader uses to skip row groups and a topic-partitioned archive
    uses to skip whole folders; other prefixes are matched as patterns.
    """
    topic = F.col("topic") if topic is None else topic
    if re.fullmatch(r"[A-Za-z0-9_\-]*", prefix):
        return topic.startswith(prefix)
    return topic.rlike(f"^(?:{topic_pattern(prefix)})$")


def spread(frame: DataFrame) -> DataFrame:
    """Deal a small table's rows over all task slots.

    A single large Parquet row group is read by one task; decoding JSON
    payloads is CPU-bound, so a round-robin shuffle before decoding pays for
    itself there. Tables of more scan partitions than ``SMALL_SCAN`` are read
    as they are, never shuffled.
    """
    slots = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= min(slots, SMALL_SCAN):
        return frame
    return frame.repartition(slots)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A table of queue records, stored as Parquet, spread over the task slots."""
    return spread(spark.read.parquet(path).select(*RECORD_COLUMNS))


def subscribe(frames: Iterable[DataFrame], prefix: str,
              alert_topic: str = ALERT_TOPIC) -> DataFrame:
    """All records of several record tables whose topic matches the prefix.

    The union keeps duplicates, like a pattern subscription that reads every
    matching topic. The prefix is checked before anything is read.
    """
    check_prefix(prefix, alert_topic)
    frames = list(frames)
    merged = frames[0].select(*RECORD_COLUMNS)
    for frame in frames[1:]:
        merged = merged.unionByName(frame.select(*RECORD_COLUMNS))
    return merged.where(matches_topics(prefix))


def kafka_options(servers: str, prefix: str, alert_topic: str = ALERT_TOPIC,
                  **options: str) -> dict[str, str]:
    """Options of a Kafka source subscribed to every topic matching the prefix.

    No starting offset is set, so a new query starts at the latest records;
    pass ``startingOffsets`` to change that. Delivery is at least once.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": check_prefix(prefix, alert_topic),
    }
    opts.update(options)
    return opts


def kafka_stream(spark: SparkSession, servers: str, prefix: str,
                 alert_topic: str = ALERT_TOPIC, **options: str) -> DataFrame:
    """Streaming records from Kafka (needs the Spark Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(servers, prefix, alert_topic, **options).items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_COLUMNS)


ALERT_SCHEMA = "topic STRING, key BINARY, value BINARY"


def alert_stream(spark: SparkSession, servers: str, topic: str = ALERT_TOPIC, **options: str) -> DataFrame:
    """The alert topic itself as a stream, from its first message on unless ``startingOffsets`` says otherwise."""
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options)
    return reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic).load().select("topic", "key", "value")


def file_stream(spark: SparkSession, path: str, prefix: str | None = None,
                max_files_per_trigger: int | None = None,
                alert_topic: str = ALERT_TOPIC) -> DataFrame:
    """Streaming records from a folder of Parquet record files.

    Files are taken in the order they were written; with
    ``max_files_per_trigger`` each micro-batch reads at most that many files.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    frame = reader.parquet(path).select(*RECORD_COLUMNS)
    if prefix is not None:
        check_prefix(prefix, alert_topic)
        frame = frame.where(matches_topics(prefix))
    return frame
