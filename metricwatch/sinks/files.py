"""Write-once Parquet outputs for retried and replayed work.

A micro-batch that is retried, or replayed after a restart, recomputes the
same rows for the same output folder. ``write_once`` therefore leaves a
committed output (one with Spark's ``_SUCCESS`` marker) as it is, and
writes only when no committed output exists; the only thing it ever
replaces is an uncommitted attempt at that same output. Nothing else in an
output tree is touched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_once(frame: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``frame`` as Parquet to ``path`` unless a committed output is already there.

    Returns whether it wrote. An uncommitted attempt at the same path (a job
    that failed before committing) is replaced.
    """
    if committed(frame.sparkSession, path):
        return False
    writer = frame.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
