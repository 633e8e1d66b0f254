"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from metricwatch.settings import fresh_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so each row is computed once
    and a lost executor takes nothing with it.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
