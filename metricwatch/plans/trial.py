"""Compare detectors on samples in which some rows are known to be spikes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.windows import window_outliers
from metricwatch.plans.detectors import scored_samples
from metricwatch.plans.jobs import CPU_WINDOW
from metricwatch.settings import GENERIC_THRESHOLD, fresh_folder, histogram_store


def compare_detectors(samples: DataFrame, threshold: float = GENERIC_THRESHOLD) -> DataFrame:
    """How many known spikes the pooled, per-interface and window detectors catch.

    ``samples`` has ``event_time, pkts, interface``, none of them null, and
    ``planted``, true for a known spike. One row per detector: ``samples``,
    ``planted`` (known spikes), ``caught`` (those that alert), ``other_alerts``
    and ``recall``, null without known spikes. A row that alerts in several
    windows is one alert.
    """
    spark = samples.sparkSession
    folder = fresh_folder(spark, "trial")
    # Copies of a record are rows of their own, so rows get a number that stays.
    samples.select("event_time", "pkts", "interface", "planted", F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    in_windows = window_outliers(rows, "event_time", "pkts", ["interface"], *CPU_WINDOW, store=histogram_store(spark))
    alerts = {
        "pooled": scored_samples(rows, "pkts").where(F.col("score") >= threshold),
        "interface": scored_samples(rows, "pkts", ["interface"]).where(F.col("score") >= threshold),
        "window": in_windows.select("row", "planted").distinct(),
    }
    totals = rows.agg(F.count(F.lit(1)).alias("samples"), F.count_if("planted").alias("planted"))
    counts = [
        found.agg(F.count_if("planted").alias("caught"), F.count_if(~F.col("planted")).alias("other_alerts"))
        .withColumn("detector", F.lit(name))
        for name, found in alerts.items()
    ]
    return reduce(DataFrame.unionByName, counts).crossJoin(F.broadcast(totals)).select(
        "detector", "samples", "planted", "caught", "other_alerts", F.try_divide("caught", "planted").alias("recall")
    )
