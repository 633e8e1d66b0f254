"""Mixing sources of documents to target weights by weighted random sampling.

Every source gets a budget of words. It is met by whole passes over the source
first; the rest is drawn without replacement by the method of Efraimidis and
Spirakis: each document gets an exponential key, scaled by its weight, and the
documents with the smallest keys are taken until their sizes reach the rest.
The place of that cut is searched in ever finer ranges of keys, so that no
source, however large, is sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored

# Times that a document can stand in a mix.
MAX_REPEATS = 3

# The logarithm of a key is cut into ranges of this width, and those twice more
# into this many parts.
RANGE = 1 / 16
PARTS = 1024

_WORD = r"[^\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text, _WORD, "w"), _SPACES, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words wanted of each source, to ``source, source_size, share``.

    The targets sum up to all sizes and are in proportion to ``share``, but
    none is above ``max_repeats`` times its source's size; what is cut off there
    goes to the other sources by their shares. The table has one row per source.
    """
    # In the order in which sources reach their limit as targets grow, all before
    # a source are at theirs when the question comes to it.
    by_limit = Window.orderBy(F.col("source_size") / F.col("share"), F.col("source").asc_nulls_last())
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    level = F.col("_left") / F.col("_shares")
    free = F.min(F.when(limit > F.col("share") * level, F.struct("_at", level.alias("level")))).over(everything)
    return (
        sizes.withColumn("_left", left)
        .withColumn("_shares", F.sum("share").over(onward))
        .withColumn("_at", F.row_number().over(by_limit))
        .withColumn("_free", free)
        .withColumn("target", F.when(F.col("_at") >= F.col("_free._at"), F.col("share") * F.col("_free.level")).otherwise(limit.cast("double")))
        .select(*sizes.columns, "target")
    )


def _same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def _cuts(rows: DataFrame, rests: DataFrame) -> DataFrame:
    """Add the last ``(key, doc_id)`` drawn, as ``last``, to each source of ``rests``.

    ``rests`` has the words to draw as ``rest``. Each level sums the sizes in
    ranges of keys, a bounded number for each source, and goes on in the range
    in which the rest is reached; only the documents of the last, narrow range
    are put in order.
    """
    levels = ["at0", "at1", "at2"]
    found = rests.select("source", "rest", F.lit(0).cast("long").alias("before"))
    for depth, level in enumerate(levels):
        known = levels[:depth]
        within = reduce(Column.__and__, [F.col(f"r.{c}") == F.col(f"f.{c}") for c in known], _same_source("r", "f"))
        totals = (
            rows.alias("r").join(found.alias("f"), within)
            .groupBy("f.source", "f.rest", "f.before", *[f"f.{c}" for c in known], f"r.{level}")
            .agg(F.sum("size").alias("_size"))
        )
        upto = F.sum("_size").over(Window.partitionBy("source").orderBy(level))
        totals = totals.withColumn("_upto", F.col("before") + upto).where(F.col("_upto") >= F.col("rest"))
        first = totals.withColumn("_n", F.row_number().over(Window.partitionBy("source").orderBy(level))).where("_n = 1")
        found = stored(first.select("source", "rest", (F.col("_upto") - F.col("_size")).alias("before"), *known, level), "mix-cut")

    within = reduce(Column.__and__, [F.col(f"r.{c}") == F.col(f"f.{c}") for c in levels], _same_source("r", "f"))
    near = rows.alias("r").join(found.alias("f"), within).select("f.source", "rest", "before", "size", "key", "doc_id")
    order = Window.partitionBy("source").orderBy("key", "doc_id")
    upto = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The document at the cut is drawn if that comes nearer to the rest than stopping before it.
    drawn = near.withColumn("_upto", upto).where(2 * F.col("rest") > 2 * F.col("_upto") - F.col("size"))
    last = drawn.groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("last"))
    # Where the narrow range gives nothing, all that comes before it is drawn.
    return found.alias("f").join(last.alias("l"), _same_source("f", "l"), "left").select("f.source", *levels, "l.last")


def mix_sources(
    docs: DataFrame, shares: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """How many words of each document a mix of as many words as ``docs`` takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``shares`` gives each
    source's relative ``share``, a positive number, once; a null source counts as one.
    Documents of a source without a share are left out. ``weights`` may give some
    documents, by ``doc_id``, a ``weight`` other than 1: one of weight 2 is twice as
    likely to be drawn next. A weight that is null, not positive or not finite counts as 1.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted
    of the source) and ``taken`` (words taken, repeats counted). A source gives
    whole documents, each as often as every other or once more, and misses its
    target by half a document at most. Null and empty texts have size 0. The same
    documents, shares, weights and seed give the same mix.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Logarithms keep keys apart whatever the weights are.
    key = F.log2(-F.log(chance))
    if weights is not None:
        likelier = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double"))
        rows = rows.join(weights.select("doc_id", likelier.alias("_weight")), "doc_id", "left")
        key = key - F.log2(F.coalesce("_weight", F.lit(1.0)))
    rows = rows.select("doc_id", "source", "size", key.alias("key"))
    ranges = F.col("key") / RANGE
    rows = rows.withColumn("at0", F.floor(ranges)).withColumn("_part", (ranges - F.floor(ranges)) * PARTS)
    rows = rows.withColumn("at1", F.floor("_part")).withColumn("at2", F.floor((F.col("_part") - F.floor("_part")) * PARTS))
    rows = stored(rows.drop("_part"), "mix-sizes")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).alias("z")
    sizes = sizes.join(shares.alias("s"), _same_source("z", "s")).select("z.source", "source_size", F.col("s.share").cast("double"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, max_repeats).withColumn("passes", passes)
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")

    cuts = _cuts(rows, targets.where("rest > 0"))
    plan = targets.alias("t").join(cuts.alias("c"), _same_source("t", "c"), "left").select("t.*", "at0", "at1", "at2", "last")
    plan = stored(plan, "mix-plan")
    place, cut = F.struct("r.at0", "r.at1", "r.at2"), F.struct("p.at0", "p.at1", "p.at2")
    drawn = (place < cut) | ((place == cut) & (F.struct("r.key", "r.doc_id") <= F.col("p.last")))
    drawn = F.coalesce(drawn & F.col("p.at0").isNotNull(), F.lit(False)).cast("long")
    return rows.alias("r").join(plan.alias("p"), _same_source("r", "p")).select(
        "r.doc_id", "r.size", "p.source_size", "p.target", (F.col("r.size") * (F.col("p.passes") + drawn)).alias("taken")
    )
