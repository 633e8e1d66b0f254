"""Windowed streaming jobs with a watermark, in append mode.

A window is emitted once, with its final result, when the watermark passes
its end; rows that arrive for a window already closed are dropped. The
watermark in force for a micro-batch is the greatest event time of all
earlier batches minus the allowed lateness, and it is applied to late rows
in the same batch it is computed for: the session setting
``spark.sql.streaming.statefulOperator.allowMultiple=false`` selects that
rule (a single stateful operator per query), and it is captured when the
query starts and kept in its checkpoint.

State is bounded by the open windows: a count per window, or one count per
distinct value for the medians. The window-outlier detector, which needs
the rows of a window, keeps them as stored state instead (see
:mod:`metricwatch.streaming.window_state`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.settings import WINDOW_LATENESS

_SINGLE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


@contextmanager
def single_watermark(spark: SparkSession):
    """Start queries under the same-batch watermark rule, then restore the session."""
    before = spark.conf.get(_SINGLE_WATERMARK, None)
    spark.conf.set(_SINGLE_WATERMARK, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SINGLE_WATERMARK)
        else:
            spark.conf.set(_SINGLE_WATERMARK, before)


def _window(time: str, size: str, slide: str | None):
    return F.window(time, size) if slide is None else F.window(time, size, slide)


def windowed_counts(samples: DataFrame, time: str, size: str = "5 minutes",
                    lateness: str = WINDOW_LATENESS) -> DataFrame:
    """Streaming samples per tumbling window of event time."""
    timed = samples.where(F.col(time).isNotNull()).withWatermark(time, lateness)
    counts = timed.groupBy(_window(time, size, None).alias("w")).agg(
        F.count(F.lit(1)).alias("samples")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "samples"
    )


def _windowed_values(samples: DataFrame, time: str, value: str, keys: Sequence[str], size: str,
                     slide: str | None, lateness: str, name: str, summary: Callable[[Column], Column]) -> DataFrame:
    """Streaming ``summary`` of the values per source and sliding window, with their number.

    Every row with an event time moves the watermark, also one without a
    value or source. Such rows are left out inside the aggregates: a filter
    would be pushed below the watermark by the optimizer.
    """
    timed = samples.where(F.col(time).isNotNull()).withWatermark(time, lateness)
    usable = F.when(reduce(and_, [F.col(key).isNotNull() for key in keys], F.lit(True)), F.col(value))
    found = timed.groupBy(*keys, _window(time, size, slide).alias("w")).agg(
        F.count(usable).alias("samples"),
        summary(usable).cast("double").alias(name),
    ).where("samples > 0")
    return found.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "samples", name)


def windowed_medians(samples: DataFrame, time: str, value: str, keys: Sequence[str],
                     size: str = "2 minutes", slide: str | None = "1 minute",
                     lateness: str = WINDOW_LATENESS) -> DataFrame:
    """Streaming exact median per source and sliding window."""
    return _windowed_values(samples, time, value, keys, size, slide, lateness, "median", F.median)


def windowed_stddevs(samples: DataFrame, time: str, value: str, keys: Sequence[str],
                     size: str = "2 minutes", slide: str | None = "1 minute",
                     lateness: str = WINDOW_LATENESS) -> DataFrame:
    """Streaming sample standard deviation per source and sliding window, NULL for one sample.

    State is three numbers for each open window. How much the closed windows of
    a source differ is then a plain aggregate over what this appended.
    """
    return _windowed_values(samples, time, value, keys, size, slide, lateness, "stddev", F.stddev_samp)


def start_append(result: DataFrame, target: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append a windowed result to a Parquet folder, checkpointed, under the same-batch watermark rule."""
    spark = result.sparkSession
    with single_watermark(spark):
        return (
            result.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start(target)
        )
