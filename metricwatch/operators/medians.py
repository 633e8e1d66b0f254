"""Exact and approximate medians and median absolute deviations (MAD).

Exact statistics are computed from a value histogram ``(keys..., value, n)``
instead of the raw rows: the histogram is built with a map-side partial
aggregate, so the shuffle carries one row per distinct value and partition,
not one per sample.

The middle ranks are then located without putting a whole group into one
task: the histogram rows are grouped into order-preserving log-scale
buckets of their value, the bucket totals locate the one or two buckets
holding the middle ranks, and only those buckets' rows are ranked. A hot
group (one interface holding a third of all samples) is thus spread over
its buckets, and every step is deterministic, so a recomputed task after a
lost executor gives the same answer. When the histogram is stored (below
the checkpoint root) and a size check shows that no group has more than
100,000 distinct values, each group's sorted histogram is instead walked
inside a single aggregate, which needs far fewer stages.

The median is the middle value, or the mean of the two middle values for an
even count; the MAD is the median of ``|x - median|`` over the same values,
unscaled. Deviations are computed in exact decimal arithmetic so 64-bit
metrics keep every digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Exact decimal types for 64-bit values: medians are in half units, so are
# deviations from them, and a MAD (the mean of two deviations) in quarter units.
MEDIAN_TYPE = "decimal(21,1)"
DEVIATION_TYPE = "decimal(22,1)"
MAD_TYPE = "decimal(23,2)"


def value_histogram(df: DataFrame, value: str, keys: Sequence[str] = (),
                    weight: str | None = None) -> DataFrame:
    """``(keys..., value, n)``: how many non-NULL samples hold each value."""
    counted = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(counted.cast("bigint").alias("n"))
    )


def merge_histograms(frames: Sequence[DataFrame], value: str,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Sum several histograms with the same columns into one."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged.groupBy(*keys, value).agg(F.sum("n").cast("bigint").alias("n"))


# Sub-buckets per doubling of a value's magnitude.
BUCKETS_PER_OCTAVE = 16


def value_bucket(c: Column) -> Column:
    """Order-preserving bucket of a value: sign times its log-scale magnitude class.

    Monotone in the value, deterministic, and at most a few thousand
    distinct buckets per group; a bucket of integers around ``v`` spans
    about ``v / 23`` distinct values.
    """
    x = c.cast("double")
    magnitude = F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(BUCKETS_PER_OCTAVE)) + F.lit(1)
    return (F.signum(x) * magnitude).cast("long")


# Groups with at most this many distinct values may be ranked inside one
# aggregate: their sorted (value, count) pairs, a few MB at most, are walked
# in a single task. Larger groups take the bucketed search.
SINGLE_TASK_DISTINCT_LIMIT = 100_000


def fits_single_task(hist: DataFrame, keys: Sequence[str] = (),
                     limit: int = SINGLE_TASK_DISTINCT_LIMIT) -> bool:
    """Whether every group of a (materialized) histogram has at most ``limit`` distinct values.

    The check runs a small job; call it on histograms that are already
    stored, such as streaming state, where it reads no raw data.
    """
    keys = list(keys)
    if not keys:
        return hist.count() <= limit
    widest = hist.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return widest is None or widest <= limit


def middle_values(hist: DataFrame, value: str, keys: Sequence[str] = (),
                  single_task: bool = False) -> DataFrame:
    """``(keys..., samples, low, high)``: the values at the two middle ranks.

    For an odd count both are the middle value. ``hist`` holds
    ``(keys..., value, n)`` with positive ``n``. With ``single_task`` (only
    after :func:`fits_single_task` said so) each group's sorted histogram is
    walked inside one aggregate; otherwise :func:`bucketed_middle_values`
    ranks groups of any size without holding a group in one task.
    """
    if single_task:
        return _walked_middle_values(hist, value, list(keys))
    return bucketed_middle_values(hist, value, keys)


def _walked_middle_values(hist: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Middle values of small groups: sort each group's (value, n) pairs and walk the ranks."""
    value_type = hist.schema[value].dataType
    pairs = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n").alias("n"))))
    grouped = hist.groupBy(*keys).agg(F.sum("n").alias("samples"), pairs.alias("_pairs"))
    low_rank = F.floor((F.col("samples") + 1) / 2)
    high_rank = F.floor(F.col("samples") / 2) + 1

    def value_at(rank):
        start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(None).cast(value_type).alias("v"))
        return F.aggregate(
            "_pairs",
            start,
            lambda acc, e: F.struct(
                (acc["upto"] + e["n"]).alias("upto"),
                F.when(acc["v"].isNull() & (acc["upto"] + e["n"] >= rank), e["v"])
                .otherwise(acc["v"]).alias("v"),
            ),
            lambda acc: acc["v"],
        )

    return grouped.select(
        *keys,
        F.col("samples").cast("bigint").alias("samples"),
        value_at(low_rank).alias("low"),
        value_at(high_rank).alias("high"),
    )


def bucketed_middle_values(hist: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Middle values for groups of any size, never holding a group in one task.

    Ranks are found in two steps, both deterministic. Bucket totals
    (a bounded number per group) give each bucket its first rank and show
    which one or two buckets hold the middle ranks; only the histogram rows
    of those buckets are then ranked one by one. A hot group is spread over
    its buckets, and most of its rows never reach the ranking step.
    """
    keys = list(keys)
    bucketed = hist.withColumn("_bucket", value_bucket(F.col(value)))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("n").alias("_in_bucket"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys,
        "_bucket",
        "_in_bucket",
        F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in_bucket").over(group).alias("samples"),
    )
    low_rank = F.floor((F.col("samples") + 1) / 2)
    high_rank = F.floor(F.col("samples") / 2) + 1
    bucket_first = F.col("_before") + 1
    bucket_last = F.col("_before") + F.col("_in_bucket")
    targets = totals.where(
        ((bucket_first <= low_rank) & (low_rank <= bucket_last))
        | ((bucket_first <= high_rank) & (high_rank <= bucket_last))
    )

    candidates = bucketed.join(targets, [*keys, "_bucket"])
    in_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = candidates.withColumn("_upto", F.sum("n").over(in_bucket))
    last = F.col("_before") + F.col("_upto")
    first = last - F.col("n") + 1
    holds_low = (first <= low_rank) & (low_rank <= last)
    holds_high = (first <= high_rank) & (high_rank <= last)
    return (
        ranked.where(holds_low | holds_high)
        .groupBy(*keys)
        .agg(
            F.max("samples").cast("bigint").alias("samples"),
            F.max(F.when(holds_low, F.col(value))).alias("low"),
            F.max(F.when(holds_high, F.col(value))).alias("high"),
        )
    )


def _mean_of_middle(low: Column, high: Column, dtype: str) -> Column:
    return ((low.cast("decimal(37,2)") + high.cast("decimal(37,2)")) / 2).cast(dtype)


def histogram_median(hist: DataFrame, value: str, keys: Sequence[str] = (),
                     single_task: bool = False) -> DataFrame:
    """``(keys..., samples, median)`` from a value histogram; median is exact decimal."""
    mids = middle_values(hist, value, keys, single_task)
    return mids.select(
        *keys, "samples", _mean_of_middle(F.col("low"), F.col("high"), MEDIAN_TYPE).alias("median")
    )


def deviation_histogram(hist: DataFrame, medians: DataFrame, value: str,
                        keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., deviation, n)``: histogram of ``|value - median|`` per group."""
    keys = list(keys)
    if keys:
        joined = hist.join(medians.select(*keys, "median"), keys)
    else:
        # One row of statistics: a broadcast of proven size.
        joined = hist.crossJoin(F.broadcast(medians.select("median")))
    deviation = F.abs(F.col(value).cast(MEDIAN_TYPE) - F.col("median")).cast(DEVIATION_TYPE)
    return joined.groupBy(*keys, deviation.alias("deviation")).agg(
        F.sum("n").cast("bigint").alias("n")
    )


def histogram_median_and_mad(hist: DataFrame, value: str,
                             keys: Sequence[str] = (), single_task: bool = False) -> DataFrame:
    """``(keys..., samples, median, mad)`` from a value histogram, exact decimals."""
    keys = list(keys)
    medians = histogram_median(hist, value, keys, single_task)
    devs = deviation_histogram(hist, medians, value, keys)
    mads = middle_values(devs, "deviation", keys, single_task).select(
        *keys, _mean_of_middle(F.col("low"), F.col("high"), MAD_TYPE).alias("mad")
    )
    if keys:
        return medians.join(mads, keys)
    return medians.crossJoin(mads)


def as_double(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    return frame.select(
        *[F.col(c).cast("double").alias(c) if c in names else F.col(c) for c in frame.columns]
    )


def _global_fill(result: DataFrame) -> DataFrame:
    """A global aggregate is one row even on empty input; count it as 0 samples."""
    return result.withColumn("samples", F.coalesce(F.col("samples"), F.lit(0).cast("bigint")))


def _histogram(df: DataFrame, value: str, keys: list[str], store: str | None) -> tuple[DataFrame, bool]:
    """The value histogram, and whether its groups may be ranked in one task.

    With ``store`` (a fresh folder below the checkpoint root) the histogram
    is written there first: the lineage is cut, the size check reads the
    stored rows, and the ranking reads them back instead of recomputing the
    histogram. Without it the plan stays lazy and uses the bucketed search.
    """
    hist = value_histogram(df, value, keys)
    if store is None:
        return hist, False
    hist.write.parquet(store)
    stored = df.sparkSession.read.schema(hist.schema).parquet(store)
    return stored, fits_single_task(stored, keys)


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = (),
                 store: str | None = None, exact: bool = False) -> DataFrame:
    """``(keys..., samples, median)`` over non-NULL values, a double or with ``exact`` a decimal.

    Without keys the result is one row; with no values, samples is 0 and the
    median NULL.
    """
    keys = list(keys)
    hist, walk = _histogram(df, value, keys, store)
    medians = histogram_median(hist, value, keys, walk)
    result = medians if exact else as_double(medians, ["median"])
    return result if keys else _global_fill(result)


def median_and_mad(df: DataFrame, value: str, keys: Sequence[str] = (),
                   store: str | None = None, exact: bool = False) -> DataFrame:
    """``(keys..., samples, median, mad)`` over non-NULL values, as doubles.

    With ``exact`` both stay decimals, for subtracting them from 64-bit values.
    """
    keys = list(keys)
    hist, walk = _histogram(df, value, keys, store)
    stats = histogram_median_and_mad(hist, value, keys, walk)
    result = stats if exact else as_double(stats, ["median", "mad"])
    return result if keys else _global_fill(result)


def approx_median(df: DataFrame, value: str, keys: Sequence[str] = (),
                  rank_error: float = 0.01) -> DataFrame:
    """``(keys..., samples, approx_median)`` with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group and partition,
    so memory does not grow with the data; its relative rank error is
    ``1 / accuracy``.
    """
    # Twice the accuracy the bound needs, as a margin over the sketch's own
    # rounding of ranks.
    accuracy = 2 * max(1, int(-(-1 // rank_error)))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
        )
    )
