"""Reports across detectors and sources: incidents, and interfaces that fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.baselines import trim_space

# Alerts of a source that are less than this far apart belong to one incident.
INCIDENT_GAP_SECONDS = 300


def plain_name(column: str) -> Column:
    """A name without surrounding white space, in lower case, so that its variants meet."""
    return F.lower(trim_space(F.col(column)))


def incidents(alerts: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Join alerts of a source, of whatever metric, that follow each other closely.

    ``alerts`` has ``source, metric, time, value, score``; rows without a time
    are left out, and alerts equal but for their score are one. An alert
    ``gap_seconds`` or more after its source's previous one opens a new incident.

    Alerts are first joined within fixed spans of that length, which no gap fits
    into. So a source counts at most one row per span when its spans are put in order,
    however many alerts it raised.
    """
    timed = alerts.where(F.col("time").isNotNull()).withColumn("source", plain_name("source")).withColumn("metric", plain_name("metric"))
    once = timed.groupBy("source", "metric", "time", "value").agg(F.max("score").alias("score"))
    gap = gap_seconds * 1_000_000
    spans = once.groupBy("source", F.floor(F.unix_micros("time") / F.lit(gap)).alias("span")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("alerts"),
        F.collect_set("metric").alias("metrics"), F.max("score").alias("max_score"),
    )
    in_order = Window.partitionBy("source").orderBy("span")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = spans.withColumn("opens", (since >= gap).cast("int"))
    numbered = opened.withColumn("incident", F.sum("opens").over(in_order))
    return numbered.groupBy("source", F.coalesce("incident", F.lit(0)).alias("incident")).agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("alerts").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("metrics")))).alias("metrics"),
        F.max("max_score").alias("max_score"),
    ).drop("incident")


def sample_spans(samples: DataFrame) -> DataFrame:
    """``interface, samples, first_event, last_event`` per interface that sent samples."""
    named = samples.withColumn("interface", plain_name("interface")).where("interface != ''")
    return named.groupBy("interface").agg(
        F.count(F.lit(1)).alias("samples"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )


def coverage(spans: DataFrame, baselines: DataFrame) -> DataFrame:
    """Reconcile interfaces that send samples with those that have a configured level.

    ``spans`` comes from :func:`sample_spans`. Silent and retired interfaces have a
    long ``silent_seconds`` (since the last event of all) or no samples,
    unconfigured ones are not ``configured``.
    """
    configured = baselines.select(plain_name("name").alias("interface")).where("interface != ''").distinct()
    both = spans.join(configured.withColumn("configured", F.lit(True)), "interface", "full")
    latest = spans.agg(F.max("last_event").alias("_latest"))
    return both.crossJoin(F.broadcast(latest)).select(
        "interface",
        F.coalesce("configured", F.lit(False)).alias("configured"),
        F.coalesce("samples", F.lit(0).cast("long")).alias("samples"),
        "first_event",
        "last_event",
        ((F.unix_micros("_latest") - F.unix_micros("last_event")) / F.lit(1e6)).alias("silent_seconds"),
    )
