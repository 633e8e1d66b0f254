"""Near-duplicate documents by b-bit MinHash.

Each document becomes a set of word shingles and each set a row of minima
under many hash functions. Runs of minima (bands) that agree propose
candidates. Of those documents, two low bits of many more minima are kept as a
packed signature, whose differing bits give the similarity of a pair, corrected
for bits that agree by chance. Pairs that pass are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.components import connected_components
from metricwatch.llm.hash_table import hash_table, listed
from metricwatch.llm.storage import stored
from metricwatch.llm.words import hash_words, scramble, text_slices, texts_of, windows

# 32 bands of 6 minima: of pairs with similarity 0.8, one in 16,000 shares no band.
BANDS, ROWS = 32, 6

# Minima in a signature, of which two bits each are kept.
SIGNED = 1024
PLANES = SIGNED // 64

# How far an estimate may lie below the threshold: over four standard errors.
MARGIN = 0.065

# Most rounds in which each bucket picks a member by chance to compare the others with.
CHANCE_ROUNDS = 2

# Pairs apart for each row of the buckets up to which all are compared without such a round.
FEW_APART = 16

# Bytes of text whose words are hashed at once; some ten times as much memory is needed for them.
SLICE = 2 << 20

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 31, SIGNED, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, SIGNED, np.uint32)

_BANDS = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"
_BITS = [f"bit{b}_{p}" for b in range(2) for p in range(PLANES)]


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A shingle is ``size`` consecutive words, in lower case for A-Z; a text of
    fewer words has its whole word sequence as its one shingle.
    """
    words = hash_words(texts, lower=True)
    hashes, first = windows(words, size)
    bounds = np.searchsorted(first, words.offsets)
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < size:
            own = words._replace(hashes=words.hashes[words.offsets[i] : words.offsets[i + 1]], offsets=np.array([0, count]))
            sets.append(scramble(windows(own, int(count))[0] + np.uint64(count)))
        else:
            sets.append(np.unique(hashes[bounds[i] : bounds[i + 1]]))
    return sets


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """Smallest value of a set under each of the first ``count`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(count, 0xFFFFFFFF, np.uint32)
    step = (1 << 18) // count
    for start in range(0, len(short), step):
        block = _FACTORS[:count, None] * short[None, start : start + step]
        block += _SHIFTS[:count, None]
        np.minimum(lowest, block.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima (rows: documents)."""
    parts = lowest.reshape(len(lowest), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        keys = scramble(keys ^ parts[:, :, row])
    return keys


def bit_planes(lowest: np.ndarray) -> list[np.ndarray]:
    """The two low bits of all minima, packed into 64-bit words (rows: documents).

    Minima are small numbers of one multiplicative family, so they are
    scrambled before their low bits are taken.
    """
    mixed = scramble(lowest.astype(np.uint64))
    return [
        np.packbits((mixed >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)[:, plane]
        for bit in range(2)
        for plane in range(PLANES)
    ]


def _band_lists(lowest: np.ndarray) -> pa.ListArray:
    keys = band_keys(lowest[:, : BANDS * ROWS]).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())


def _band_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1, SLICE):
                sets = shingle_sets(texts_of(batch.column(1)), size)
                columns = [
                    batch.column(0),
                    pa.array(np.array([len(s) for s in sets], np.int64)),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([scramble(s).sum() for s in sets], np.uint64).view(np.int64)),
                    _band_lists(np.stack([minima(s, BANDS * ROWS) for s in sets])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_low", "set_high", "bands"])

    return run


def _bit_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1, SLICE):
                sets = shingle_sets(texts_of(batch.column(1)), size)
                lowest = np.stack([minima(s, SIGNED) for s in sets])
                columns = [
                    batch.column(0),
                    pa.array(np.array([len(s) for s in sets], np.int64)),
                    _band_lists(lowest),
                    *map(pa.array, bit_planes(lowest)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "bands", *_BITS])

    return run


def _picked_batches(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(listed(wanted, batch.column(2).to_numpy().view(np.uint64))))

    return run


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from the differing signature bits of two aliased signature rows."""
    differing = sum(
        F.bit_count(
            F.col(f"{left}.bit0_{p}").bitwiseXOR(F.col(f"{right}.bit0_{p}")).bitwiseOR(
                F.col(f"{left}.bit1_{p}").bitwiseXOR(F.col(f"{right}.bit1_{p}"))
            )
        )
        for p in range(PLANES)
    )
    # Two unequal minima agree in both bits one time in four.
    return 1 - differing / F.lit(SIGNED * 0.75)


def _confirm_batches(size: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sides = []
                for side in range(2):
                    # Many pairs share a text, whose set is made once.
                    texts = batch.column(side + 2).dictionary_encode(null_encoding="encode")
                    sets = shingle_sets(texts_of(texts.dictionary), size)
                    sides.append([sets[i] for i in texts.indices.to_pylist()])
                linked = []
                for one, other in zip(*sides):
                    shared = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * shared >= threshold * (len(one) + len(other) - shared))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked)], ["a", "b", "linked"])

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, threshold: int) -> DataFrame:
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(_confirm_batches(size, threshold), "a long, b long, linked boolean"), "pairs")


def _compared(pairs: DataFrame, sketch: DataFrame, likely: Column) -> DataFrame:
    """Distinct pairs of ``a`` and ``b`` whose signatures are alike; ``b`` may be in very many."""
    return (
        pairs.repartition("a")
        .distinct()
        .join(sketch.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(sketch.alias("y"), (F.col("b") == F.col("y.doc_id")) & likely)
        .select("a", "b")
    )


def _pairs_apart(placed: DataFrame) -> tuple[int, int]:
    """Rows of all buckets, and pairs within a bucket whose members are in different components."""
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
    sums = sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    row = sums.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
    return row[0] or 0, row[1] or 0


def near_duplicate_groups(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``threshold`` percent or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles
    of ``size`` words), ``component_id`` (smallest document id reachable over
    links) and ``kept`` (whether that is the document itself). Null, empty and
    blank texts have no shingles and are linked with nothing.

    Documents with equal sets are folded into one class first. Within a band
    bucket, every class is compared with the bucket's smallest and largest id,
    which joins large groups of copies by a number of pairs in proportion to
    their size. Where very many pairs still lie in different groups, classes
    are compared with one that each bucket picks by chance, as long as that
    finds links. What remains apart is compared with all likely partners.
    """
    whole = docs.select(F.col("doc_id").cast("long"), "text")
    marks = stored(whole.mapInArrow(_band_batches(size), _BANDS), "bands")
    classes = marks.where("n_shingles > 0").groupBy("set_low", "set_high").agg(F.min("doc_id").alias("class_id"))
    classes = stored(
        marks.where("n_shingles > 0")
        .select("doc_id", "n_shingles", "set_low", "set_high")
        .join(classes, ["set_low", "set_high"])
        .select("doc_id", "class_id"),
        "classes",
    )
    heads = marks.join(classes.where("doc_id = class_id"), "doc_id")
    members = heads.select(F.explode("bands").alias("bucket"), "doc_id").repartition("bucket")
    spans = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    members = stored(members.join(spans, "bucket"), "buckets")
    # Texts are picked where they are read, not shuffled; a few without a partner may come along.
    wanted = hash_table(members, F.xxhash64("doc_id"))
    texts = stored(
        whole.withColumn("mark", F.xxhash64("doc_id")).mapInArrow(_picked_batches(wanted), "doc_id long, text string"), "texts"
    )
    columns = "doc_id long, n_shingles long, bands array<long>, " + ", ".join(f"{name} long" for name in _BITS)
    sketch = stored(texts.mapInArrow(_bit_batches(size), columns), "signatures")

    likely = (
        (estimated_similarity("x", "y") >= threshold / 100 - MARGIN)
        & (100 * F.least("x.n_shingles", "y.n_shingles") >= threshold * F.greatest("x.n_shingles", "y.n_shingles"))
    )
    stars = members.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b"), "low")
    # The smallest and the largest id make one pair, not two.
    stars = stars.where("a != b and a != low").select("a", "b")
    checked = _confirmed(_compared(stars, sketch, likely), texts, size, threshold)
    groups = connected_components(checked.where("linked"))
    useful = True
    for seed in (*range(CHANCE_ROUNDS), None):
        if seed is not None and not useful:
            continue
        placed = (
            members.select("bucket", "doc_id")
            .join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        )
        if seed is not None:
            rows, apart = _pairs_apart(placed)
            useful = apart > FEW_APART * rows
            if not useful:
                continue
            picks = placed.groupBy("bucket").agg(
                F.min_by(F.struct("doc_id", "component"), F.xxhash64("bucket", "doc_id", F.lit(seed))).alias("pick")
            )
            picked = placed.join(picks, "bucket").where("component != pick.component")
            pairs = _compared(picked.select(F.col("doc_id").alias("a"), F.col("pick.doc_id").alias("b")), sketch, likely)
        else:
            placed = placed.repartition("bucket")
            mixed = placed.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c != d")
            placed = placed.join(mixed.select("bucket"), "bucket").join(sketch, "doc_id")
            pairs = placed.alias("x").join(
                placed.alias("y"),
                (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component")) & likely
                # Each pair once, from the first bucket it shares.
                & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket")),
            )
            pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        links = _confirmed(pairs, texts, size, threshold).where("linked").select("a", "b")
        useful = not links.isEmpty()
        if useful:
            # The groups found so far stand for all earlier links.
            groups = connected_components(links.union(groups.select("id", "component")))

    placed = classes.join(groups, F.col("class_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        marks.select("doc_id", "n_shingles")
        .join(placed, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    dropped = near_duplicate_groups(docs, size, threshold).where("not kept").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
