"""Phrases whose words stand together more often than chance, counted by hash first.

Words and pairs are counted by their hashes, then longer phrases, which can only
be frequent where all their pairs are. What is frequent is counted again by its
words. Each task adds up what it finds over many slices of text and hands it on
packed by ranges of hashes: rare phrases never become rows of their own, and
frequent ones are not handed on again with every slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.hash_table import hash_table, listed
from metricwatch.llm.storage import stored
from metricwatch.llm.words import Words, byte_kinds, hash_words, scramble, text_slices, texts_of, windows

# Ranges of hashes that are added up apart, a power of two.
RANGES = 1024

# Bits of a hash that its range tells already.
_KNOWN_BITS = RANGES.bit_length() - 1

# Words in a phrase at most.
LONGEST = 5

# Bytes of text that a task mines at once.
SLICE = 4 << 20

# Bytes of counts that a task adds up before it hands them on.
HELD = 32 << 20

# Texts are split here into pieces, which no phrase crosses; spaces and tabs part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_IN_WORDS = byte_kinds(bytes(b for b in range(256) if b not in BREAKS + b" \t"))
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))


class Phrases(NamedTuple):
    """Words of a batch of texts, and all phrases of one word, two words and so on.

    Each length has the phrases' hashes and first words. ``language`` has, for
    each word, the place in ``languages``; equal phrases of different languages
    have different hashes.
    """

    words: Words
    language: np.ndarray
    languages: pa.Array
    found: list[tuple[np.ndarray, np.ndarray]]


def find_phrases(batch: pa.RecordBatch, longest: int = LONGEST) -> Phrases:
    """All phrases of up to ``longest`` words of a batch of ``lang`` and ``text``, in lower case for A-Z."""
    words = hash_words(texts_of(batch.column(1)), _IN_WORDS, lower=True)
    named = batch.column(0).dictionary_encode()
    language = named.indices.to_numpy()[words.owners()]
    marks = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in named.dictionary.to_pylist()]
    mark = np.array(marks, np.uint64)[language]
    # Pieces take the place of texts, so that no phrase crosses them.
    broken = np.cumsum(_IS_BREAK[np.frombuffer(words.data, np.uint8)], dtype=np.int32)[words.starts]
    words = words._replace(offsets=np.concatenate([[0], np.flatnonzero(np.diff(broken)) + 1, [len(broken)]]))
    found = []
    for length in range(1, longest + 1):
        hashes, first = windows(words, length)
        found.append((scramble(hashes ^ mark[first]), first))
    return Phrases(words, language, named.dictionary, found)


def _with_listed_pairs(phrases: Phrases, table: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of three words or more whose pairs are all listed."""
    hashes, first = phrases.found[1]
    gaps = np.ones(len(phrases.words.hashes) + 1, np.int64)
    gaps[first[listed(table, hashes)]] = 0
    before = np.concatenate([[0], np.cumsum(gaps)])
    return np.concatenate([h[before[at + length - 1] == before[at]] for length, (h, at) in enumerate(phrases.found[2:], 3)])


def _packed(hashes: np.ndarray, counts: np.ndarray, short: bool = False) -> pa.RecordBatch:
    """Sorted hashes and their counts, with one row for each range of hashes that has any.

    ``short`` keeps only the 32 bits of a hash that follow those its range tells, and
    counts of 32 bits, which is half the size. Hashes that differ only in later bits are
    then added up together: that may list a rare phrase, but never misses a frequent one.
    """
    begins = np.arange(RANGES, dtype=np.uint64) * np.uint64((1 << 64) // RANGES)
    ends = np.append(np.searchsorted(hashes, begins), len(hashes))
    if short:
        hashes, counts = (hashes >> np.uint64(32 - _KNOWN_BITS)).astype(np.uint32), np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)
    columns = [
        pa.Array.from_buffers(pa.binary(), RANGES, [None, pa.py_buffer((x.itemsize * ends).astype(np.int32)), pa.py_buffer(x)])
        for x in (hashes, counts)
    ]
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES, dtype=np.int32)), *columns], ["range", "hashes", "counts"])
    return rows.filter(pc.greater(pc.binary_length(columns[0]), 0))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part for batch in batches for part in text_slices(batch, 1, SLICE))


def _sums(counted: pa.Table) -> pa.Table:
    """One row for all rows that differ only in ``n``, the last column, with its sum."""
    *keys, _ = names = counted.column_names
    return counted.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns(names)


def _added_up(parts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Sums over as many parts as fit in ``HELD`` bytes."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.nbytes
        if size >= HELD:
            held = [_sums(pa.concat_tables(held))]
            size = held[0].nbytes
            # Where much was equal there is room for more parts.
            if size > HELD // 2:
                yield held.pop()
                size = 0
    if held:
        yield _sums(pa.concat_tables(held))


def _hashes(batches: Iterator[pa.RecordBatch], table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Packed hashes of all words and pairs or, with a table of those, of the longer phrases made of listed pairs."""

    def count(batch: pa.RecordBatch) -> pa.Table:
        phrases = find_phrases(batch, 2 if table is None else LONGEST)
        hashes = np.concatenate([h for h, _ in phrases.found]) if table is None else _with_listed_pairs(phrases, table)
        return pa.table(dict(zip(("hash", "n"), np.unique(hashes, return_counts=True))))

    for sums in _added_up(map(count, _slices(batches))):
        hashes, counts = (column.to_numpy() for column in sums.columns)
        order = np.argsort(hashes)
        yield _packed(hashes[order], counts[order], short=True)


def _frequent(texts: DataFrame, support: int, table: np.ndarray | None = None) -> DataFrame:
    """First bits of the hashes with ``support`` occurrences: words and pairs or, with a table of those, longer phrases."""

    def add_up(rows: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), np.uint32) for name in ("hashes", "counts"))
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        frequent = hashes[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= support].astype(np.uint64)
        begin = np.uint64(rows.column("range")[0].as_py() << (64 - _KNOWN_BITS))
        return pa.table({"hash": (begin | frequent << np.uint64(32 - _KNOWN_BITS)).view(np.int64)})

    packed = texts.mapInArrow(lambda batches: _hashes(batches, table), "range int, hashes binary, counts binary")
    return packed.groupBy("range").applyInArrow(add_up, "hash long")


def _spelled(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Listed phrases and their counts, a row for each range of hashes and language.

    Line breaks, which no phrase has, part the phrases of a row. An empty phrase
    counts all words of its language.
    """

    def count(batch: pa.RecordBatch) -> pa.Table:
        words, language, languages, found = find_phrases(batch)
        spelled, places = [b""] * len(languages), [np.arange(len(languages))]
        counts = [np.bincount(language, minlength=len(languages))]
        ranges = [np.zeros(len(languages), np.int32)]
        known = np.ones(len(words.hashes) + 1, bool)
        for length, (hashes, first) in enumerate(found, 1):
            # Only phrases whose shorter ones are all listed can be frequent.
            likely = np.flatnonzero(known[first] & known[first + 1])
            likely = likely[listed(table, hashes[likely])]
            hashes, first = hashes[likely], first[likely]
            known = np.zeros(len(known), bool)
            known[first] = True
            distinct, at, n = np.unique(hashes, return_index=True, return_counts=True)
            at = first[at]
            spans = zip(words.starts[at].tolist(), words.ends[at + length - 1].tolist())
            spelled += [b" ".join(words.data[low:high].lower().split()) for low, high in spans]
            places.append(language[at])
            counts.append(n)
            ranges.append((distinct // np.uint64((1 << 64) // RANGES)).astype(np.int32))
        return pa.table({
            "range": np.concatenate(ranges),
            "lang": languages.take(pa.array(np.concatenate(places))),
            "phrase": pa.array(spelled, pa.binary()).cast(pa.string()),
            "n": np.concatenate(counts),
        })

    for sums in _added_up(map(count, _slices(batches))):
        rows = sums.group_by(["range", "lang"], use_threads=False).aggregate([("phrase", "list"), ("n", "list")])
        joined = pc.binary_join(rows.column("phrase_list"), "\n")
        columns = [rows.column("range"), rows.column("lang"), joined, rows.column("n_list")]
        yield from pa.table(columns, ["range", "lang", "phrases", "counts"]).to_batches()


def _counted(texts: DataFrame, table: np.ndarray, support: int) -> DataFrame:
    """Counts of frequent phrases among those listed, and of all words of a language under a null phrase."""

    def add_up(rows: pa.Table) -> pa.Table:
        phrases, counts = pc.split_pattern(rows.column("phrases"), "\n"), rows.column("counts")
        lang = rows.column("lang").take(pa.array(np.repeat(np.arange(len(rows)), pc.list_value_length(counts).to_numpy())))
        sums = _sums(pa.table({"lang": lang, "phrase": pc.list_flatten(phrases), "n": pc.list_flatten(counts)}))
        total = pc.equal(sums.column("phrase"), "")
        named = pc.if_else(total, pa.scalar(None, pa.string()), sums.column("phrase"))
        return sums.set_column(1, "phrase", named).filter(pc.or_(total, pc.greater_equal(sums.column("n"), support)))

    packed = texts.mapInArrow(lambda batches: _spelled(batches, table), "range int, lang string, phrases string, counts array<long>")
    return packed.groupBy("range").applyInArrow(add_up, "lang string, phrase string, n long")


def _part(phrase: str, words: Column) -> Column:
    """The first words of a phrase, or with a negative number the last."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words.cast("int"))


def frequent_phrases(docs: DataFrame, support: int = 100) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: phrases of one to five words with ``support`` occurrences or more.

    A row with a null phrase gives the number of all words of the language. Texts
    without a language count as ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = hash_table(_frequent(texts, support), F.col("hash"))
    table = short | hash_table(_frequent(texts, support, short), F.col("hash"))
    return _counted(texts, table, support)


def collocations(docs: DataFrame, support: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that are most surprising for what they are made of.

    ``docs`` has ``text`` and ``lang``; null and empty texts have no words. A phrase
    has two to five words and occurs ``a`` times, ``support`` at least. It is cut in
    two where that explains it best, into parts that occur ``l`` and ``r`` times;
    ``score`` is a thousand times how much more often it occurs than if its parts
    met by chance among the ``n`` words of the language. Phrases that always stand in the
    same longer one are left out. Equal scores are ranked by ``a``, then by the phrase.
    """
    known = stored(frequent_phrases(docs, support), "phrases")
    totals = known.where("phrase is null").select("lang", F.col("n").alias("total"))
    phrases = known.where("phrase is not null")
    longer = phrases.withColumn("words", F.size(F.split("phrase", " "))).where("words > 1")

    edges = F.explode(F.array(_part("phrase", F.col("words") - 1), _part("phrase", 1 - F.col("words")))).alias("phrase")
    inner = longer.where("words > 2").select("lang", edges, "n")
    free = longer.join(inner, ["lang", "phrase", "n"], "left_anti")

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("_first", _part("phrase", F.col("cut"))).withColumn("_rest", _part("phrase", F.col("cut") - F.col("words")))
    first = phrases.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("_rest"), F.col("n").alias("r"))
    cuts = cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).join(totals, "lang")
    # Products of two counts can pass 64 bits.
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("a", "total", "l", "r")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["total"], exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"
    )
