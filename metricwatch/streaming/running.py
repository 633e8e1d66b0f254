"""Streaming detector with a running median and MAD (one query, ``foreachBatch``).

Within each micro-batch the baseline is updated first, then the MAD, then
the batch is scored, so no row meets a stale baseline and the first batch is
scored against itself.

State is two histograms stored as Parquet next to the query's checkpoint:

* ``values``: ``(keys..., value, n)``, every value seen so far;
* ``deviations``: ``(keys..., deviation, n)``, in ``accumulated`` mode the
  deviation of each row from the median current at its own batch, fixed for
  good (the behaviour of a detector whose MAD query runs behind its median
  query). In ``exact`` mode deviations are recomputed from ``values`` against
  the current median, so the final baseline equals the batch baseline
  however the input was split.

Batch ``b`` reads version ``b - 1`` and writes version ``b`` once: a batch
retried after a failure, or replayed after a restart from the checkpoint,
finds the versions it already committed and is counted exactly once. Histograms hold one
row per distinct value, not per sample, and the medians are located with the
bucketed rank search of :mod:`metricwatch.operators.medians`, so neither
state nor any task grows with the number of samples of a hot source.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricwatch.functions.times import utc_date
from metricwatch.operators.medians import (
    DEVIATION_TYPE,
    MAD_TYPE,
    MEDIAN_TYPE,
    deviation_histogram,
    fits_single_task,
    histogram_median,
    merge_histograms,
    middle_values,
    value_histogram,
)
from metricwatch.operators.scoring import attach_stats, filter_score, with_deviation, with_score
from metricwatch.plans.detectors import SampleShape
from metricwatch.sinks.files import write_once


@dataclass
class RunningDetector:
    """A running-baseline detector, applied to each micro-batch of raw records.

    ``parse`` turns raw records into typed samples; ``shape`` names their
    time, metric and source columns. ``sink`` receives each batch's alerts
    (``write(df, batch_id)``). When ``snapshot`` is set, the latest
    statistics are published as the global temporary view of that name.
    ``after_state`` is called once a batch's state is durable, before its
    alerts are written.
    """

    parse: Callable[[DataFrame], DataFrame]
    shape: SampleShape
    threshold: float
    state_dir: str
    sink: object | None = None
    keys: Sequence[str] = ()
    mad_mode: str = "accumulated"
    snapshot: str | None = None
    after_state: Callable[[int, dt.date | None], None] | None = None
    console: bool = False
    alert_columns: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.mad_mode not in ("accumulated", "exact"):
            raise ValueError(f"unknown MAD mode {self.mad_mode!r}")
        self.keys = list(self.keys)

    # State layout ---------------------------------------------------------

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.state_dir}/{part}/batch_id={batch_id}"

    def stats_path(self) -> str:
        """Folder of the per-batch statistics snapshots (``batch_id=<n>`` partitions)."""
        return f"{self.state_dir}/stats"

    def _read(self, spark: SparkSession, part: str, batch_id: int,
              schema: T.StructType) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._path(part, batch_id))

    def _write(self, frame: DataFrame, part: str, batch_id: int) -> DataFrame:
        path = self._path(part, batch_id)
        write_once(frame, path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    # One micro-batch ------------------------------------------------------

    def process(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        metric = self.shape.metric
        samples = self.parse(records).where(F.col(metric).isNotNull())
        for key in self.keys:
            samples = samples.where(F.col(key).isNotNull())
        samples = samples.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached = [samples]
        try:
            self._process(spark, records, samples, batch_id)
        finally:
            for frame in self._cached:
                frame.unpersist()

    def _process(self, spark: SparkSession, records: DataFrame, samples: DataFrame,
                 batch_id: int) -> None:
        metric, keys = self.shape.metric, self.keys
        day_row = records.agg(F.max(utc_date(F.col("timestamp"))).alias("d")).first()
        batch_day = day_row["d"] if day_row else None

        key_fields = [samples.schema[k] for k in keys]
        value_schema = T.StructType(
            [*key_fields, T.StructField(metric, T.LongType()), T.StructField("n", T.LongType())]
        )
        dev_schema = T.StructType(
            [*key_fields, T.StructField("deviation", T.DecimalType(22, 1)), T.StructField("n", T.LongType())]
        )

        previous = self._read(spark, "values", batch_id - 1, value_schema)
        batch_values = value_histogram(samples, metric, keys).select(
            *keys, F.col(metric).cast("bigint").alias(metric), "n"
        )
        values = self._write(merge_histograms([previous, batch_values], metric, keys), "values", batch_id)
        # The stored histogram's size decides how ranks are found; a group has
        # no more distinct deviations than distinct values, so one check serves both.
        walk = fits_single_task(values, keys)
        # One row per group, used by the deviations and by the statistics:
        # kept for the rest of the batch instead of being located twice.
        medians = histogram_median(values, metric, keys, walk).persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(medians)

        if self.mad_mode == "accumulated":
            fixed = self._read(spark, "deviations", batch_id - 1, dev_schema)
            batch_devs = _batch_deviations(samples, medians, metric, keys)
            devs = self._write(merge_histograms([fixed, batch_devs], "deviation", keys),
                               "deviations", batch_id)
        else:
            devs = deviation_histogram(values, medians, metric, keys)

        mads = middle_values(devs, "deviation", keys, walk).select(
            *keys,
            ((F.col("low").cast("decimal(37,2)") + F.col("high").cast("decimal(37,2)")) / 2)
            .cast(MAD_TYPE).alias("mad"),
        )
        stats = (medians.join(mads, keys, "left") if keys else medians.crossJoin(mads))
        stats = stats.select(
            F.lit(batch_id).cast("bigint").alias("batch"),
            F.lit(batch_day).cast("date").alias("batch_day"),
            *keys,
            F.col("samples").cast("bigint").alias("samples"),
            F.col("median").alias("exact_median"),
            F.col("median").cast("double").alias("median"),
            F.col("mad").cast("double").alias("mad"),
        )
        if not keys:
            stats = stats.withColumn("samples", F.coalesce("samples", F.lit(0).cast("bigint")))
        stats = self._write(stats, "stats", batch_id)
        if self.snapshot:
            stats.createOrReplaceGlobalTempView(self.snapshot)
        if self.after_state is not None:
            self.after_state(batch_id, batch_day)

        scored = attach_stats(samples, stats.select(*keys, "exact_median", "median", "mad"), keys)
        scored = with_score(with_deviation(scored, metric, "exact_median"), metric, "exact_median").drop("exact_median")
        alerts = (
            filter_score(scored, self.threshold)
            .withColumn("value", self.shape.message())
            .withColumn("batch_day", F.lit(batch_day).cast("date"))
        )
        if self.console:
            alerts.foreachPartition(print_alerts)
        if self.sink is not None:
            columns = self.alert_columns or alerts.columns
            self.sink.write(alerts.select(*columns), batch_id)


def print_alerts(alerts: Iterable[Row]) -> None:
    """Print alerts on the console of the process that scored them.

    In a local session that is the session's own console, on a cluster the
    executors' output; no alert has to travel to the driver.
    """
    for alert in alerts:
        print(alert)
    sys.stdout.flush()


def _batch_deviations(samples: DataFrame, medians: DataFrame, metric: str,
                      keys: Sequence[str]) -> DataFrame:
    """Histogram of this batch's deviations from the median current at this batch."""
    keys = list(keys)
    with_median = attach_stats(samples, medians.select(*keys, "median"), keys)
    deviation = F.abs(F.col(metric).cast(MEDIAN_TYPE) - F.col("median")).cast(DEVIATION_TYPE)
    return with_median.groupBy(*keys, deviation.alias("deviation")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def start_detector(stream: DataFrame, detector, checkpoint: str,
                   trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the detector on a stream of raw records.

    The checkpoint records the source offsets; the detector's state lives in
    ``detector.state_dir`` (keep it below the checkpoint folder). Without a
    ``trigger`` the query processes what is available and stops.
    """
    writer = (
        stream.writeStream.foreachBatch(detector.process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """The latest statistics a detector published under ``name``, as a static table."""
    return spark.table(f"global_temp.{name}")


def with_lateness(stream: DataFrame, time: str, delay: str) -> DataFrame:
    """Declare how late event times may arrive. The running detector drops nothing:
    its baseline has no time key, so late rows still count; windowed jobs use the
    watermark to close windows and drop rows for windows already closed."""
    return stream.withWatermark(time, delay)
