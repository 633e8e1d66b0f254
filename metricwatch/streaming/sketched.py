"""Streaming detector whose state stays small however many different values arrive.

The values seen so far are kept as one quantile sketch (KLL), which merges with that
of each new batch. The median is read from the sketch, and the MAD from
quantiles of it at an even spacing: their deviations from the current median stand
for those of all values, earlier batches included. Both are within half a percent
of the middle rank.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_date
from metricwatch.operators.scoring import attach_stats, filter_score, with_score
from metricwatch.plans.detectors import SampleShape
from metricwatch.sinks.files import write_once

# Size parameter of the sketch: its ranks are off by about 0.1% then, in some 200 kB.
SKETCH_SIZE = 8192

# Quantiles that stand for all values when deviations are ranked (an odd number has a middle one).
QUANTILES = 4001

STATE = "samples BIGINT, sketch BINARY"


@dataclass
class SketchedDetector:
    """A detector on an approximate running baseline, applied to each micro-batch of raw records.

    ``parse`` and ``shape`` are those of a :class:`~metricwatch.streaming.running.RunningDetector`,
    and so is the state's rule: batch ``b`` reads version ``b - 1`` and writes version ``b`` once.
    """

    parse: Callable[[DataFrame], DataFrame]
    shape: SampleShape
    threshold: float
    state_dir: str
    sink: object
    alert_columns: list[str]

    def _path(self, batch_id: int) -> str:
        return f"{self.state_dir}/sketch/batch_id={batch_id}"

    def _merged(self, spark: SparkSession, samples: DataFrame, batch_id: int) -> DataFrame:
        """State after this batch: one row, with a NULL sketch as long as there are no values."""
        metric = F.col(self.shape.metric).cast("long")
        batch = samples.agg(F.count(metric).alias("_n"), F.kll_sketch_agg_bigint(metric, SKETCH_SIZE).alias("_new"))
        if batch_id == 0:
            before = spark.range(1).select(F.lit(0).cast("long").alias("samples"), F.lit(None).cast("binary").alias("sketch"))
        else:
            before = spark.read.schema(STATE).parquet(self._path(batch_id - 1))
        both = before.crossJoin(F.broadcast(batch))
        sketch = (
            F.when(F.col("_n") == 0, F.col("sketch"))
            .when(F.col("samples") == 0, F.col("_new"))
            .otherwise(F.kll_sketch_merge_bigint("sketch", "_new"))
        )
        return both.select((F.col("samples") + F.col("_n")).alias("samples"), sketch.alias("sketch"))

    def _stats(self, state: DataFrame) -> DataFrame:
        """``median_used, mad_used`` of all values so far, no row if there are none."""
        ranks = F.lit((np.arange(QUANTILES) + 0.5) / QUANTILES)
        values = state.where("samples > 0").select(F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("values"))

        def middle(items: Column) -> Column:
            return F.element_at(items, QUANTILES // 2 + 1).cast("double")

        # The outer transform names the quantiles, so that they are not taken again for each deviation.
        deviations = F.transform(
            F.array("values"), lambda v: F.array_sort(F.transform(v, lambda x: F.abs(x.cast("double") - middle(v))))
        )
        return values.select(middle(F.col("values")).alias("median_used"), middle(deviations[0]).alias("mad_used"))

    def process(self, records: DataFrame, batch_id: int) -> None:
        spark, metric = records.sparkSession, self.shape.metric
        day = records.agg(F.max(utc_date(F.col("timestamp")))).first()[0]
        samples = self.parse(records).where(F.col(metric).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(self._merged(spark, samples, batch_id), self._path(batch_id))
            stats = self._stats(spark.read.schema(STATE).parquet(self._path(batch_id)))
            scored = with_score(attach_stats(samples, stats), metric, "median_used", "mad_used")
            alerts = filter_score(scored, self.threshold).withColumn("value", self.shape.message())
            alerts = alerts.withColumn("batch_day", F.lit(day).cast("date"))
            self.sink.write(alerts.select(*self.alert_columns), batch_id)
        finally:
            samples.unpersist()
