"""Where alerts go: the alert topic, an alert folder, a queryable alert store.

An alert record is what the queue receives: topic ``alert``, no key, and the
JSON message as UTF-8 bytes. Writes are batch writes, usable directly or
inside ``foreachBatch``; each micro-batch's folder is written once, so a
retried batch never writes an alert twice.
"""

from __future__ import annotations

import hashlib

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.functions.times import utc_date
from metricwatch.sinks.files import write_once
from metricwatch.settings import ALERT_TOPIC


def alert_records(alerts: DataFrame, topic: str = ALERT_TOPIC, message: str = "value") -> DataFrame:
    """``topic, key, value`` records of the alert topic: unkeyed, UTF-8 message bytes."""
    return alerts.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(message), "UTF-8").alias("value"),
    )


@dataclass
class KafkaAlertSink:
    """Alert messages appended to a Kafka topic (at-least-once)."""

    servers: str
    topic: str = ALERT_TOPIC
    options: dict[str, str] = field(default_factory=dict)

    def write(self, alerts: DataFrame, batch_id: int | None = None) -> None:
        writer = alert_records(alerts, self.topic).drop("topic").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", self.servers).option("topic", self.topic)
        for key, value in self.options.items():
            writer = writer.option(key, value)
        writer.save()


@dataclass
class FolderAlertSink:
    """Alerts kept as Parquet below ``path``, one folder per micro-batch.

    Each batch's folder is written once (see :func:`write_once`): a retried
    or replayed batch finds its committed folder and adds nothing, which
    makes the sink exactly-once under retries and restarts. With ``topic_path``
    each batch's messages are also appended there as records of the alert topic.
    """

    path: str
    columns: list[str] | None = None
    topic_path: str | None = None

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, alerts: DataFrame, batch_id: int | None = None) -> None:
        frame = alerts.select(*self.columns) if self.columns else alerts
        if batch_id is None:
            frame.write.mode("append").parquet(self.path)
        else:
            write_once(frame, self.batch_path(batch_id))
            if self.topic_path:
                written = frame.sparkSession.read.schema(frame.schema).parquet(self.batch_path(batch_id))
                write_once(alert_records(written), f"{self.topic_path}/batch_id={batch_id}")


def publish_alerts(alerts: DataFrame, path: str, topic: str = ALERT_TOPIC) -> None:
    """Write alert records (topic, key, value) to a folder standing in for the topic."""
    alert_records(alerts, topic).write.mode("append").parquet(path)


ALERT_STORE_SCHEMA = "timestamp STRING, pkts BIGINT, interface STRING"


def alert_store_rows(messages: DataFrame, message: str = "value",
                     schema: str = ALERT_STORE_SCHEMA) -> DataFrame:
    """Every field of each alert message, typed, with the UTC ``alert_date`` of its time."""
    parsed = messages.select(F.from_json(F.col(message), schema).alias("m")).select("m.*")
    typed = parsed.withColumn("timestamp", F.col("timestamp").try_cast("timestamp"))
    return typed.select(
        utc_date(F.col("timestamp")).alias("alert_date"), *[c for c in typed.columns]
    )


def message_fingerprint(rows: DataFrame) -> str:
    """Order-independent fingerprint of a multiset of rows: count and two hash sums."""
    cols = [F.col(c) for c in rows.columns]
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("a"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("b"),
    ).first()
    text = f"{summary['n']}:{summary['a'] or 0}:{summary['b'] or 0}"
    return hashlib.sha256(text.encode("ascii")).hexdigest()[:24]


def index_alerts(messages: DataFrame, target: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None, message: str = "value") -> None:
    """Copy alert messages into a store partitioned by alert date.

    Each copy lands in its own ``copy=<fingerprint>`` folder, named after the
    messages it holds and partitioned by ``alert_date`` inside; copying the
    same messages again finds that folder committed and adds nothing, and
    nothing already in the store is rewritten. ``fmt`` and ``options`` pass
    through to another connector (for a search index) when the store is not
    a folder of Parquet files.
    """
    rows = alert_store_rows(messages, message)
    if fmt == "parquet":
        folder = f"{target.rstrip('/')}/copy={message_fingerprint(rows)}"
        write_once(rows, folder, partition_by=["alert_date"])
    else:
        rows.write.format(fmt).options(**(options or {})).mode("append").save(target)


# Fields of packet and CPU alerts, and the rows that the index makes of them.
INDEXED_MESSAGE = (
    "timestamp STRING, pkts BIGINT, interface STRING, created_at STRING, usage INT, source_computer STRING"
)
INDEXED_ALERT = (
    "alert_date DATE, timestamp TIMESTAMP, pkts BIGINT, interface STRING, "
    "created_at TIMESTAMP, usage INT, source_computer STRING"
)


def indexed_alerts(messages: DataFrame) -> DataFrame:
    """One row per message of the alert topic with every field it has, and the UTC date of its time."""
    fields = messages.select(F.from_json(F.col("value").cast("string"), INDEXED_MESSAGE).alias("m")).select("m.*")
    times = {name: F.col(name).try_cast("timestamp") for name in ("timestamp", "created_at")}
    rows = fields.withColumns(times)
    return rows.select(utc_date(F.coalesce("timestamp", "created_at")).alias("alert_date"), *rows.columns)


def start_alert_index(messages: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Follow the alert topic and add each new message to a store partitioned by alert date.

    Messages are known by their place in the topic, which the checkpoint
    records, so equal messages are separate rows and none is copied again. The
    file store commits each micro-batch in its own log: a restart or a retried
    batch neither loses nor repeats a row. ``fmt`` and ``options`` pass through to the
    connector of a search index.
    """
    writer = indexed_alerts(messages).writeStream.format(fmt).outputMode("append").options(**(options or {}))
    if fmt == "parquet":
        writer = writer.partitionBy("alert_date")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(target)


def start_console(stream: DataFrame, rows: int = 20):
    """Print each micro-batch of a streaming DataFrame to the console, for debugging."""
    return (
        stream.writeStream.format("console")
        .outputMode("append")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .start()
    )
