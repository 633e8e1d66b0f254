"""Replay a table of records as a stream, one micro-batch per UTC day of append time.

The records are written once into a staging folder, the same number of
Parquet files for every day, in day order. A file stream with
``maxFilesPerTrigger`` set to that number then takes one day per
micro-batch: the file source orders files by the time they were written.
This turns an archived table into the same sequence of batches a live queue
would have delivered day by day, so the streaming detectors can be run,
stopped and resumed over history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_date
from metricwatch.sources.records import RECORD_COLUMNS, RECORD_SCHEMA, file_stream

# Files, and so tasks, that a replayed day is dealt over unless the caller says otherwise.
FILES_PER_DAY = 4


def record_days(records: DataFrame) -> list[dt.date]:
    """The distinct UTC append days of a record table (one small aggregate)."""
    rows = records.select(utc_date(F.col("timestamp")).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def _file_count(spark: SparkSession, folder: str) -> int:
    try:
        return len(spark.read.schema(RECORD_SCHEMA).parquet(folder).inputFiles())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def stage_days(records: DataFrame, folder: str, days: list[dt.date] | None = None,
               files_per_day: int = FILES_PER_DAY) -> list[dt.date]:
    """Write ``files_per_day`` Parquet files per UTC append day into ``folder``, oldest day first.

    The records are first copied once into a day-partitioned folder next to
    ``folder``; each day's files are then written from its own partition, so
    the table is scanned once, not once per day. Both writes deal a day's
    records over ``files_per_day`` tasks. Each day's write starts after the
    previous one finished, so the files' modification times follow the day
    order; a day of few records is filled up with empty files, which keeps
    the next day out of its batch. Returns the staged days.
    """
    spark = records.sparkSession
    by_day = f"{folder.rstrip('/')}-by-day-{uuid.uuid4().hex[:8]}"
    dated = records.select(*RECORD_COLUMNS).withColumn("day", utc_date(F.col("timestamp")))
    share = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(files_per_day))
    dated.repartition("day", share).write.partitionBy("day").parquet(by_day)
    partitioned = spark.read.schema(dated.schema).parquet(by_day)
    if days is None:
        days = sorted(r["day"] for r in partitioned.select("day").distinct().collect() if r["day"] is not None)
    expected = _file_count(spark, folder)
    if not days and not expected:
        # One empty batch, so that a replay of no records still has all its outputs.
        spark.createDataFrame([], RECORD_SCHEMA).coalesce(1).write.parquet(folder)
    for day in days:
        one_day = partitioned.where(F.col("day") == F.lit(day)).select(*RECORD_COLUMNS)
        one_day.repartition(files_per_day).write.mode("append").parquet(folder)
        expected += files_per_day
        for _ in range(expected - _file_count(spark, folder)):
            spark.createDataFrame([], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return days


def daily_stream(spark: SparkSession, folder: str, prefix: str | None = None,
                 files_per_day: int = FILES_PER_DAY) -> DataFrame:
    """The staged records as a stream of one-day micro-batches."""
    return file_stream(spark, folder, prefix=prefix, max_files_per_trigger=files_per_day)
