"""Batch detectors: typed samples in, scored alerts with JSON messages out.

A detector computes the median and MAD of a metric (pooled, or per group
when ``keys`` are given), scores every sample with a non-NULL metric and
keeps those at or above the threshold. Repeated records are scored and
alert once per copy: the detector sees the stream as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.alerts import alert_message
from metricwatch.operators.medians import as_double, median_and_mad
from metricwatch.operators.scoring import attach_stats, filter_score, with_deviation, with_score
from metricwatch.settings import CPU_THRESHOLD, GENERIC_THRESHOLD, histogram_store
from metricwatch.sinks.files import write_once


@dataclass(frozen=True)
class SampleShape:
    """Where a sample keeps its time, metric and source, and the alert's key names."""

    time: str
    metric: str
    source: str
    metric_key: str | None = None
    time_key: str | None = None

    def message(self):
        return alert_message(self.time, self.metric, self.source,
                             metric_key=self.metric_key, time_key=self.time_key)


PACKETS = SampleShape(time="event_time", metric="pkts", source="interface", time_key="timestamp")
BYTES = SampleShape(time="event_time", metric="rx_bytes", source="interface",
                    metric_key="rx-bytes", time_key="timestamp")
CPU = SampleShape(time="created_at", metric="usage", source="source_computer")


def scored_samples(samples: DataFrame, metric: str, keys: Sequence[str] = ()) -> DataFrame:
    """Samples with a non-NULL metric (and keys), plus ``median``, ``deviation``, ``mad``, ``score``.

    With a checkpoint root the typed samples are written there once and both
    the statistics and the scoring read that table: each payload is decoded
    once, and a lost executor re-reads the stored samples instead of
    decoding again. Without one the plan stays lazy.
    """
    keys = list(keys)
    valid = samples.where(F.col(metric).isNotNull())
    for key in keys:
        valid = valid.where(F.col(key).isNotNull())
    store = histogram_store(samples.sparkSession)
    if store is not None:
        write_once(valid, f"{store}/samples")
        valid = samples.sparkSession.read.schema(valid.schema).parquet(f"{store}/samples")
    stats = median_and_mad(valid, metric, keys, store=None if store is None else f"{store}/histogram", exact=True)
    joined = attach_stats(valid, stats.select(*keys, "median", "mad"), keys)
    return as_double(with_score(with_deviation(joined, metric), metric), ["median", "mad"])


def detect_outliers(samples: DataFrame, shape: SampleShape,
                    threshold: float = GENERIC_THRESHOLD,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Scored samples at or above ``threshold``, with their alert message as ``value``."""
    scored = scored_samples(samples, shape.metric, keys)
    alerts = filter_score(scored, threshold)
    return alerts.withColumn("value", shape.message())


def packet_alerts(samples: DataFrame, threshold: float = GENERIC_THRESHOLD,
                  keys: Sequence[str] = ()) -> DataFrame:
    """The packet-count detector on parsed packet samples."""
    return detect_outliers(samples, PACKETS, threshold, keys)


def cpu_alerts(samples: DataFrame, threshold: float = CPU_THRESHOLD,
               keys: Sequence[str] = ()) -> DataFrame:
    """The CPU-usage detector on parsed CPU samples."""
    return detect_outliers(samples, CPU, threshold, keys)
