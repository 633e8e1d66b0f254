"""Hourly summaries of samples, kept in a table that outlives the raw records.

The table has two folders, which are only ever added to. ``samples`` holds each
distinct sample once, because the median of an hour cannot be brought up to date
from its summary. ``hours`` holds the summaries; where an hour was summed up
again after late samples, its latest version counts.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_date
from metricwatch.operators.medians import exact_median
from metricwatch.settings import fresh_folder, histogram_store

SAMPLE = "metric STRING, source STRING, time TIMESTAMP, value BIGINT"
HOUR_KEYS = ["metric", "source", "hour"]
SUMMARY = (
    "metric STRING, source STRING, hour TIMESTAMP, samples BIGINT, lowest BIGINT, highest BIGINT, mean DOUBLE, median DOUBLE"
)


def utc_hour(moment: Column) -> Column:
    """Start of the UTC hour of an instant."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def summarise_hours(samples: DataFrame) -> DataFrame:
    """One row per metric, source and UTC hour of distinct ``samples``.

    Sums are decimals and medians are ranked exactly, so 64-bit values keep their digits.
    """
    hourly = samples.withColumn("hour", utc_hour(F.col("time")))
    totals = hourly.groupBy(*HOUR_KEYS).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        (F.sum(F.col("value").cast("decimal(19,0)")).cast("double") / F.count("value")).alias("mean"),
    )
    medians = exact_median(hourly, "value", HOUR_KEYS, histogram_store(samples.sparkSession))
    return medians.join(totals, HOUR_KEYS).select(*HOUR_KEYS, "samples", "lowest", "highest", "mean", "median")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored rows, none if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def update_rollups(samples: DataFrame, table: str) -> None:
    """Add ``metric, source, time, value`` samples to the rollup table at ``table``.

    Samples that the table has already, or that lack a field, change nothing. Hours with
    new samples are summed up again from all their samples, others stay as they are.
    Summaries are written first: after a failure in between, the next update finds
    the samples still missing and repeats both. One update may run at a time.
    """
    spark = samples.sparkSession
    arriving = samples.dropna().distinct().withColumn("day", utc_date(F.col("time")))
    staged = fresh_folder(spark, "rollup-samples")
    arriving.write.parquet(staged)
    arriving = spark.read.schema(arriving.schema).parquet(staged)
    first, last = arriving.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    stored = _read(spark, f"{table}/samples", f"{SAMPLE}, version BIGINT, day DATE")
    stored = stored.where(F.col("day").between(F.lit(first), F.lit(last))).drop("version")
    added = fresh_folder(spark, "rollup-added")
    arriving.join(stored, ["metric", "source", "time", "value"], "left_anti").write.parquet(added)
    new = spark.read.schema(arriving.schema).parquet(added)
    if new.isEmpty():
        return
    touched = new.select("metric", "source", utc_hour(F.col("time")).alias("hour")).distinct()
    kept = stored.withColumn("hour", utc_hour(F.col("time"))).join(touched, HOUR_KEYS, "left_semi").drop("hour")
    version = time.time_ns() // 1000
    summarise_hours(kept.unionByName(new)).write.parquet(f"{table}/hours/version={version}")
    new.repartition("day", F.pmod(F.xxhash64("source", "time"), F.lit(8))).write.partitionBy("day").parquet(
        f"{table}/samples/version={version}"
    )


def read_rollups(spark: SparkSession, table: str) -> DataFrame:
    """The latest summary of every metric, source and hour."""
    versions = _read(spark, f"{table}/hours", f"{SUMMARY}, version BIGINT")
    columns = [c for c in versions.columns if c != "version"]
    latest = versions.groupBy(*HOUR_KEYS).agg(F.max_by(F.struct(*columns), "version").alias("latest"))
    return latest.select("latest.*")
