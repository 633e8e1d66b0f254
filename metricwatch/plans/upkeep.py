"""Jobs that keep derived tables current: hourly history, renewed baselines, context of alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.baselines import renewed_levels
from metricwatch.operators.incidents import plain_name
from metricwatch.operators.latest import attach_latest
from metricwatch.operators.rollups import read_rollups, update_rollups
from metricwatch.plans.jobs import (
    byte_samples,
    cpu_samples,
    cpu_source_outlier_alerts,
    current_interface_baselines,
    packet_samples,
    plugin_samples,
)
from metricwatch.settings import fresh_folder
from metricwatch.sources.baselines import read_baseline_csv, write_baseline_csv


def all_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of every metric as ``metric, source, time, value``, names in lower case without outer space."""
    packets, received = packet_samples(spark, data_dir), byte_samples(spark, data_dir)
    usage, plugins = cpu_samples(spark, data_dir), plugin_samples(spark, data_dir)
    parts = [
        (packets, F.lit("pkts"), "interface", "event_time", "pkts"),
        (received, F.lit("rx-bytes"), "interface", "event_time", "rx_bytes"),
        (usage, F.lit("usage"), "source_computer", "created_at", "usage"),
        (plugins, plain_name("plugin"), "interface", "event_time", "values"),
    ]
    frames = [
        frame.select(
            metric.alias("metric"), plain_name(source).alias("source"), F.col(time).alias("time"),
            F.col(value).cast("long").alias("value"),
        )
        for frame, metric, source, time, value in parts
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary of every metric and source, written to a table that keeps hours without raw records."""
    table = fresh_folder(spark, "rollups")
    update_rollups(all_samples(spark, data_dir), table)
    return read_rollups(spark, table)


def baseline_renewal(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 8)) -> DataFrame:
    """Expected levels renewed from the samples of ``day`` and published as the file that lookups read."""
    current = current_interface_baselines(spark, data_dir).select("name", "base")
    folder = fresh_folder(spark, "baseline-file")
    write_baseline_csv(renewed_levels(packet_samples(spark, data_dir), current, day), folder)
    previous = current.withColumnRenamed("base", "previous_base")
    return read_baseline_csv(spark, folder).join(previous, "name", "left")


def cpu_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's CPU alerts with the CPU, memory and disk levels last reported for the host."""
    alerts = cpu_source_outlier_alerts(spark, data_dir).select(
        "topic", "partition", "offset", "created_at", "usage", "source_computer", "score"
    )
    readings = plugin_samples(spark, data_dir)
    return attach_latest(alerts, readings, "source_computer", "created_at", ["cpu", "ram", "disk"],
                         fresh_folder(spark, "alert-context"))
