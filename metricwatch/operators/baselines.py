"""Configured expected levels: unpivot, merge edits, attach to samples.

Baseline tables are hand-edited, so their size is bounded by the number of
sources; the joins below are plain equi-joins that the planner broadcasts
when the table's measured size is under the broadcast threshold, and that
fall back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_date
from metricwatch.operators.medians import exact_median
from metricwatch.settings import histogram_store

PLUGINS = ["cpu", "ram", "disk"]

# Samples that a day must have of an interface before its level is renewed from them.
LEAST_SAMPLES = 10


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); case is kept."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def host_levels(hosts: DataFrame) -> DataFrame:
    """One row per host row and plugin: ``name, plugin, base`` (NULL cells stay NULL)."""
    return hosts.select("name", *PLUGINS).unpivot(
        "name", PLUGINS, "plugin", "base"
    ).select("name", "plugin", F.col("base").cast("int").alias("base"))


def current_levels(edits: DataFrame) -> DataFrame:
    """The current level per trimmed name: the latest edit wins.

    Among edits with the same ``edited_at`` the greatest base wins (NULL
    lowest). ``versions`` counts the distinct ``(base, edited_at)`` rows. A
    single aggregate with map-side partial aggregation: no window, no sort.
    """
    named = edits.withColumn("name", trim_space(F.col("name"))).where(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    latest = named.groupBy("name").agg(
        F.max(F.struct("edited_at", "base")).alias("_latest"),
        F.count_distinct(F.struct("base", "edited_at")).alias("versions"),
    )
    return latest.select(
        "name",
        F.col("_latest.base").alias("base"),
        F.col("_latest.edited_at").alias("edited_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def merge_current_levels(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert newer current levels into a current-level table keyed by name.

    For each name the row with the greater ``(edited_at, base)`` wins, by
    the same rule as :func:`current_levels`; names only in one side are kept.
    ``versions`` of a merged name counts the versions of both sides, so
    updates should hold only edits the table has not seen.
    """
    both = current.select("name", "base", "edited_at", "versions").unionByName(
        updates.select("name", "base", "edited_at", "versions")
    )
    merged = both.groupBy("name").agg(
        F.max(F.struct("edited_at", "base")).alias("_latest"),
        F.sum("versions").alias("versions"),
    )
    return merged.select(
        "name",
        F.col("_latest.base").alias("base"),
        F.col("_latest.edited_at").alias("edited_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def agreed_levels(levels: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the level when all rows for the key agree, else NULL."""
    grouped = levels.groupBy(*keys).agg(
        F.min("base").alias("_lo"),
        F.max("base").alias("_hi"),
        F.count("base").alias("_filled"),
        F.count(F.lit(1)).alias("_rows"),
    )
    agreed = (F.col("_filled") == F.col("_rows")) & (F.col("_lo") == F.col("_hi"))
    return grouped.select(*keys, F.when(agreed, F.col("_lo")).alias("base"))


def attach_current_level(samples: DataFrame, current: DataFrame, source: str,
                         metric: str) -> DataFrame:
    """Each sample with ``base`` (current level of its trimmed source) and ``excess``.

    A left join on a table with one row per name: it never adds or removes rows.
    An excess beyond 64 bits is NULL.
    """
    levels = current.select(F.col("name").alias("_name"), F.col("base"))
    joined = samples.join(levels, trim_space(F.col(source)) == F.col("_name"), "left").drop("_name")
    return joined.withColumn("excess", F.try_subtract(F.col(metric).cast("bigint"), F.col("base").cast("bigint")))


def attach_host_level(samples: DataFrame, levels: DataFrame) -> DataFrame:
    """Each plugin sample with the level of its exact (host, plugin), and ``excess``."""
    agreed = agreed_levels(levels, ["name", "plugin"]).select(
        F.col("name").alias("_name"), F.col("plugin").alias("_plugin"), "base"
    )
    on = (F.col("interface") == F.col("_name")) & (F.col("plugin") == F.col("_plugin"))
    joined = samples.join(agreed, on, "left").drop("_name", "_plugin")
    return joined.withColumn("excess", F.try_subtract(F.col("values").cast("bigint"), F.col("base").cast("bigint")))


def renewed_levels(samples: DataFrame, current: DataFrame, day: dt.date, least: int = LEAST_SAMPLES) -> DataFrame:
    """``name, base``: the median packet count of the UTC ``day``, or the current level.

    The median is rounded to a whole number, halves up. Interfaces with fewer than
    ``least`` samples, or a median beyond 32 bits, keep the level that ``current``
    (``name, base``, one row per name) has for them.
    """
    recent = samples.where(F.col("pkts").isNotNull() & (utc_date(F.col("event_time")) == F.lit(day)))
    named = recent.withColumn("name", trim_space(F.col("interface"))).where("name != ''")
    medians = exact_median(named, "pkts", ["name"], histogram_store(samples.sparkSession), exact=True)
    level = F.floor(F.col("median") + F.expr("0.5BD")).try_cast("int")
    new = medians.where(F.col("samples") >= least).select("name", level.alias("new")).where("new is not null")
    return current.join(new, "name", "full").select("name", F.coalesce("new", "base").alias("base"))
