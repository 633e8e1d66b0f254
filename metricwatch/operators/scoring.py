"""Attach baselines to samples, score them and keep the outliers.

The score is the modified z-score ``|x - median| / (1.4826 * mad)``. With a
MAD of 0 the score is NULL, so a flat series raises no alert even for a huge
spike: a scale of 0 says nothing about how unusual a value is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.medians import MEDIAN_TYPE
from metricwatch.settings import MAD_SCALE


def attach_stats(samples: DataFrame, stats: DataFrame, keys: Sequence[str] = (),
                 how: str = "inner") -> DataFrame:
    """Join per-group statistics to their samples.

    A pooled baseline is a single row and is broadcast. Keyed statistics use
    an ordinary equi-join: adaptive execution broadcasts them when their
    measured size is small and otherwise runs a sort-merge join whose skewed
    partitions (a hot source) it splits.
    """
    keys = list(keys)
    if not keys:
        return samples.crossJoin(F.broadcast(stats))
    return samples.join(stats, keys, how)


def difference(x: Column, m: Column) -> Column:
    """``x - m`` as a double, subtracted exactly: 64-bit values close to their median keep it apart."""
    return (x.cast(MEDIAN_TYPE) - m.cast(MEDIAN_TYPE)).cast("double")


def deviation(x: Column, m: Column) -> Column:
    """Absolute deviation ``|x - m|`` as a double."""
    return F.abs(difference(x, m))


def modified_z(x: Column, m: Column, d: Column, scale: float = MAD_SCALE) -> Column:
    """``|x - m| / (scale * d)``; NULL when ``d`` is 0 or NULL."""
    return F.try_divide(deviation(x, m), F.lit(scale) * d.cast("double"))


def with_deviation(df: DataFrame, x: str, m: str = "median",
                   out: str = "deviation") -> DataFrame:
    """Add ``|x - m|``."""
    return df.withColumn(out, deviation(F.col(x), F.col(m)))


def with_score(df: DataFrame, x: str, m: str = "median", d: str = "mad",
               scale: float = MAD_SCALE, out: str = "score") -> DataFrame:
    """Add the modified z-score."""
    return df.withColumn(out, modified_z(F.col(x), F.col(m), F.col(d), scale))


def filter_score(df: DataFrame, threshold: float, score: str = "score") -> DataFrame:
    """Keep rows scoring at or above the threshold; catches dips and spikes alike."""
    return df.where(F.col(score) >= F.lit(threshold))


def filter_k_mad(df: DataFrame, k: float = 3.0, dev: str = "deviation",
                 mad: str = "mad") -> DataFrame:
    """Keep rows at least ``k`` unscaled MADs from the median, with a positive MAD."""
    return df.where((F.col(dev) >= F.lit(k) * F.col(mad)) & (F.col(mad) > 0))


def filter_excess(df: DataFrame, x: str, margin: float, m: str = "median",
                  out: str = "excess") -> DataFrame:
    """Keep rows at least ``margin`` raw units above the median (one-sided)."""
    scored = df.withColumn(out, difference(F.col(x), F.col(m)))
    return scored.where(F.col(out) >= F.lit(margin))
