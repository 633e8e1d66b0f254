"""The latest readings of a source at the time of an event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.incidents import plain_name

# Rows of a source are put in order within spans of this length only.
SPAN_SECONDS = 3600


def attach_latest(events: DataFrame, readings: DataFrame, source: str, time: str,
                  kinds: Sequence[str], store: str) -> DataFrame:
    """Every event with its source's latest reading of each kind at or before it.

    ``readings`` has ``interface, plugin, event_time, values``; for each of
    ``kinds`` (plugin names) the event gets the value and, as ``<kind>_at``, its
    time, however old it is. Of several readings at one time the greatest counts.
    Names match without surrounding white space, whatever their case. Events
    without a time are left out.

    Events and readings meet within one-hour spans of a source; older readings
    come from the latest one of each earlier span. So a busy source is split over
    its hours. ``store`` is an unused folder for the rows that both steps read.
    """
    spark = events.sparkSession
    values = [
        F.when(plain_name("plugin") == kind, F.struct(F.col("event_time").alias("at"), F.col("values").alias("value"))).alias(kind)
        for kind in kinds
    ]
    usable = readings.where(plain_name("plugin").isin(*kinds) & F.col("event_time").isNotNull() & F.col("values").isNotNull())
    known = usable.select(plain_name("interface").alias("_source"), F.col("event_time").alias("_time"), *values)
    asking = events.where(F.col(time).isNotNull()).select(
        plain_name(source).alias("_source"), F.col(time).alias("_time"), F.struct(*events.columns).alias("_event")
    )
    rows = known.unionByName(asking, allowMissingColumns=True).where("_source is not null")
    rows = rows.withColumn("_span", F.floor(F.unix_micros("_time") / F.lit(SPAN_SECONDS * 1_000_000)))
    rows.write.parquet(store)
    rows = spark.read.schema(rows.schema).parquet(store)

    # The greatest (time, value) up to a row, rows of the same time included, is the latest reading.
    so_far = Window.partitionBy("_source", "_span").orderBy("_time")
    within = rows.select("_source", "_span", "_event", *[F.max(kind).over(so_far).alias(kind) for kind in kinds])
    earlier = Window.partitionBy("_source").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("_source", "_span").agg(*[F.max(kind).alias(kind) for kind in kinds])
    before = spans.select("_source", "_span", *[F.max(kind).over(earlier).alias(f"_{kind}") for kind in kinds])
    joined = within.where("_event is not null").join(before, ["_source", "_span"])
    latest = joined.select("_event", *[F.coalesce(kind, f"_{kind}").alias(kind) for kind in kinds])
    shown = [F.col(f"{kind}.{part}").alias(name) for kind in kinds for part, name in (("value", kind), ("at", f"{kind}_at"))]
    return latest.select("_event.*", *shown)
