"""Delivery-quality measures: lateness, redelivery, alert rates and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.windows import in_windows


def delay_seconds(appended: str, event_time: str) -> F.Column:
    """Seconds from the sample's event time to the record's append time."""
    return (F.unix_micros(F.col(appended)) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000.0)


def lateness_by_topic(samples: DataFrame, lateness_seconds: float = 300.0,
                      appended: str = "timestamp", event_time: str = "event_time") -> DataFrame:
    """Per topic: samples with a time, how many arrive later than the watermark delay, and the worst delay."""
    timed = samples.where(F.col(event_time).isNotNull()).withColumn(
        "_delay", delay_seconds(appended, event_time)
    )
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("_delay") > F.lit(lateness_seconds), 1)).alias("late"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def redelivery_by_topic(records: DataFrame) -> DataFrame:
    """Per topic: rows, distinct records, distinct payloads and payloads seen at several offsets.

    Payloads are compared byte for byte. The per-payload step groups by
    (topic, payload), so a hot topic is spread over many tasks by payload.
    """
    volume = records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("partition", "offset").alias("records"),
    )
    per_payload = (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(F.count_distinct("partition", "offset").alias("_offsets"))
    )
    payloads = per_payload.groupBy("topic").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("_offsets") >= 2, 1)).alias("repeated_payloads"),
    )
    joined = volume.join(payloads, "topic", "left")
    return joined.select(
        "topic",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("records").cast("bigint").alias("records"),
        F.coalesce(F.col("payloads"), F.lit(0)).cast("bigint").alias("payloads"),
        F.coalesce(F.col("repeated_payloads"), F.lit(0)).cast("bigint").alias("repeated_payloads"),
    )


def alert_rate(alerts: DataFrame, source: str, time: str, size: str = "5 minutes") -> DataFrame:
    """Alerts per source and tumbling window: count and strongest score."""
    rows = in_windows(alerts, time, size)
    return rows.groupBy(source, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("score").alias("max_score"),
    )


def alert_summary(alerts: DataFrame, source: str, time: str, metric: str) -> DataFrame:
    """Per source: alert count, strongest score, first and last event, and spikes above the median."""
    return alerts.groupBy(source).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("score").alias("max_score"),
        F.min(time).alias("first_event"),
        F.max(time).alias("last_event"),
        F.count(F.when(F.col(metric) > F.col("median"), 1)).alias("spikes"),
    )


def reconcile_alerts(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per record that alerts in a stream's or a batch run's alerts, with a ``verdict``.

    ``confirmed`` records alert in both, ``withdrawn`` ones in the stream only and
    ``missed`` ones in the batch run only. Both sides have the record's coordinates,
    its columns and a ``score``; exact copies of a record are one.
    """
    record = ["topic", "partition", "offset"]
    sides = [
        alerts.dropDuplicates(record).select(*record, F.struct(*[c for c in alerts.columns if c not in record]).alias(name))
        for alerts, name in ((stream, "stream"), (batch, "batch"))
    ]
    both = sides[0].join(sides[1], record, "full")
    verdict = F.when(F.col("batch").isNull(), "withdrawn").when(F.col("stream").isNull(), "missed").otherwise("confirmed")
    either = F.coalesce("stream", "batch")
    return both.select(
        *record,
        *[either[c].alias(c) for c in ("batch_day", "event_time", "pkts", "interface")],
        verdict.alias("verdict"),
        F.col("stream.score").alias("stream_score"),
        F.col("batch.score").alias("batch_score"),
    )
