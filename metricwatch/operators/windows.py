"""Event-time windows: counts, spreads, medians and window-local outliers.

Windows are epoch-aligned UTC intervals ``[start, start + size)``; with a
slide shorter than the size every row falls in several windows and is
counted in each. Per-window medians and MADs use the exact histogram
machinery of :mod:`metricwatch.operators.medians` with the window bounds as
extra group keys, so a busy source in a busy window is split like any other
hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.medians import as_double, exact_median, median_and_mad
from metricwatch.operators.scoring import filter_k_mad, with_deviation
from metricwatch.sinks.files import write_once

WINDOW_KEYS = ["window_start", "window_end"]


def _stored_rows(df: DataFrame, store: str | None) -> tuple[DataFrame, str | None]:
    """Write the input rows below ``store`` once and read them back; the histogram goes next to them.

    The rows feed both the statistics and the final join, so storing them
    means each record is decoded once. Without a store nothing changes.
    """
    if store is None:
        return df, None
    write_once(df, f"{store}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{store}/rows"), f"{store}/histogram"


def in_windows(df: DataFrame, time: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per (row, window) for rows with a time: adds ``window_start, window_end``."""
    window = F.window(time, size) if slide is None else F.window(time, size, slide)
    return (
        df.where(F.col(time).isNotNull())
        .withColumn("_w", window)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def window_counts(df: DataFrame, time: str, size: str, keys: Sequence[str] = (),
                  slide: str | None = None) -> DataFrame:
    """``(keys..., window_start, window_end, samples)`` for windows holding a row."""
    rows = in_windows(df, time, size, slide)
    return rows.groupBy(*keys, *WINDOW_KEYS).agg(F.count(F.lit(1)).alias("samples"))


def window_stddev(df: DataFrame, time: str, value: str, keys: Sequence[str],
                  size: str, slide: str | None = None) -> DataFrame:
    """Sample standard deviation of ``value`` per group and window (NULL for one sample)."""
    rows = in_windows(df.where(F.col(value).isNotNull()), time, size, slide)
    return rows.groupBy(*keys, *WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("samples"),
        F.stddev_samp(F.col(value).cast("double")).alias("stddev"),
    )


def volatile_sources(stddevs: DataFrame, keys: Sequence[str], threshold: float = 3.1) -> DataFrame:
    """Sources whose window standard deviations themselves vary by more than ``threshold``."""
    valid = stddevs.where(F.col("stddev").isNotNull())
    spread = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("windows"),
        F.stddev_samp("stddev").alias("volatility"),
    )
    return spread.where(F.col("volatility") > F.lit(threshold))


def window_median(df: DataFrame, time: str, value: str, keys: Sequence[str],
                  size: str, slide: str | None = None, store: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group and window, with the sample count."""
    rows = in_windows(df.where(F.col(value).isNotNull()), time, size, slide)
    return exact_median(rows, value, [*keys, *WINDOW_KEYS], store)


def with_window_median(df: DataFrame, time: str, value: str, size: str,
                       slide: str | None = None, keys: Sequence[str] = (),
                       store: str | None = None) -> DataFrame:
    """Every (row, window) with the window's median (``window_median``) and ``deviation``."""
    stored, hist_store = _stored_rows(df.where(F.col(value).isNotNull()), store)
    rows = in_windows(stored, time, size, slide)
    group = [*keys, *WINDOW_KEYS]
    medians = exact_median(rows, value, group, hist_store, exact=True).select(
        *group, F.col("median").alias("window_median")
    )
    return as_double(with_deviation(rows.join(medians, group), value, "window_median"), ["window_median"])


def window_outliers(df: DataFrame, time: str, value: str, keys: Sequence[str],
                    size: str, slide: str | None = None, k: float = 3.0,
                    store: str | None = None) -> DataFrame:
    """(row, window) pairs at least ``k`` MADs from their group's window median, MAD > 0.

    Adds ``median`` and ``mad`` of the (keys, window) group.
    """
    valid = df.where(F.col(value).isNotNull())
    for key in keys:
        valid = valid.where(F.col(key).isNotNull())
    stored, hist_store = _stored_rows(valid, store)
    rows = in_windows(stored, time, size, slide)
    return outliers_in_windows(rows, value, keys, k, hist_store)


def outliers_in_windows(pairs: DataFrame, value: str, keys: Sequence[str], k: float = 3.0,
                        store: str | None = None) -> DataFrame:
    """k-MAD outliers among (row, window) pairs that already carry their window bounds."""
    group = [*keys, *WINDOW_KEYS]
    stats = median_and_mad(pairs, value, group, store, exact=True).select(*group, "median", "mad")
    joined = with_deviation(pairs.join(stats, group), value, out="_deviation")
    return filter_k_mad(as_double(joined, ["median", "mad"]), k, "_deviation").drop("_deviation")


def level_shifts(df: DataFrame, time: str, value: str, keys: Sequence[str],
                 period: str = "1 day", k: float = 3.0,
                 stores: tuple[str | None, str | None] = (None, None)) -> DataFrame:
    """Per source and period: the period's median against the source's overall median and MAD.

    ``stores`` are optional folders for the two stored histograms (overall,
    per period). ``shift`` is the period median minus the overall median; ``shifted`` is
    true when the shift is at least ``k`` overall MADs (and the MAD is
    positive). A source whose level moved part-way through the data shows a
    run of shifted periods after the move.
    """
    rows = df.where(F.col(value).isNotNull())
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    overall = median_and_mad(rows, value, keys, stores[0]).select(
        *keys, F.col("median").alias("overall_median"), F.col("mad").alias("overall_mad")
    )
    periods = in_windows(rows, time, period)
    per_period = exact_median(periods, value, [*keys, *WINDOW_KEYS], stores[1]).select(
        *keys, *WINDOW_KEYS, "samples", F.col("median").alias("period_median")
    )
    joined = per_period.join(overall, list(keys))
    shift = F.col("period_median") - F.col("overall_median")
    return joined.withColumn("shift", shift).withColumn(
        "shifted", (F.abs(shift) >= F.lit(k) * F.col("overall_mad")) & (F.col("overall_mad") > 0)
    )
