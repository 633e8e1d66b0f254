"""Removal of benchmark passages from training text.

The items of a benchmark go into one generalised suffix automaton over
normalised words. Reading a document word by word, the automaton always
knows the longest run ending here that some item has, so every run of at
least a window's length is found in one pass over the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored
from metricwatch.llm.words import ALPHANUMERIC, Words, hash_words, text_slices, texts_of

# Bytes of item text in one automaton; a larger benchmark is searched part by part.
PART_BYTES = 1 << 20


class ItemAutomaton:
    """Suffix automaton of word sequences, with the items that hold each matched window.

    An item of fewer words than ``window`` counts as one window.
    """

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.window = window
        self.following: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        self.shortest = min((min(len(words), window) for _, words in items), default=window)
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items: list[set[str]] = [set() for _ in self.link]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for name, words in items:
            state = 0
            for word in words:
                state = self.following[state][word]
                above = state
                while above > 0 and name not in self.items[above]:
                    self.items[above].add(name)
                    above = self.link[above]
            if len(words) < window:
                self.whole[state].append((len(words), name))

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, source: int, word: int) -> int:
        """State for exactly the strings of ``source`` followed by ``word``."""
        target = self.following[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._add(self.length[source] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.following[source].get(word) == target:
            self.following[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.following[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.following[last]:
            self.following[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def search(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Word ranges of all occurring windows, each with the items that have it."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.following[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.following[state]:
                matched = 0
                continue
            state, matched = self.following[state][word], matched + 1
            above = state
            if matched >= self.window:
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                yield at - self.window, at, self.items[above]
            while above > 0:
                for length, name in self.whole[above]:
                    if length <= matched:
                        yield at - length, at, {name}
                above = self.link[above]


def _without(words: Words, texts: list[bytes], ranges: list[list[int]]) -> list[bytes]:
    """Each text without its hit words and what stands between them."""
    rest, begin = [], 0
    for row, (text, spans) in enumerate(zip(texts, ranges)):
        at, kept = begin, []
        for low, high in zip(spans[::2], spans[1::2]):
            kept.append(words.data[at : words.starts[words.offsets[row] + low]])
            at = words.ends[words.offsets[row] + high - 1]
        kept.append(words.data[at : begin + len(text)])
        rest.append(b"".join(kept))
        begin += len(text) + 1
    return rest


def _search_batches(automaton: ItemAutomaton, first: bool, text_out: str):
    coarse = np.zeros(1 << 16, bool)
    coarse[automaton.vocabulary & np.uint64(0xFFFF)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                texts = texts_of(batch.column(1))
                words = hash_words(texts, ALPHANUMERIC, lower=True)
                hit = np.zeros(len(words.hashes) + 1, bool)
                found: list[set[str]] = [set() for _ in texts]
                if not first:
                    for row, (ranges, names) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                        found[row].update(names)
                        for low, high in zip(ranges[::2], ranges[1::2]):
                            hit[words.offsets[row] + low : words.offsets[row] + high] = True
                # Only runs of benchmark words that are long enough can hold a window.
                maybe = np.flatnonzero(coarse[words.hashes & np.uint64(0xFFFF)])
                maybe = maybe[np.isin(words.hashes[maybe], automaton.vocabulary)]
                owner = words.owners()[maybe]
                breaks = np.flatnonzero((np.diff(maybe) != 1) | (np.diff(owner) != 0)) + 1
                edges = np.concatenate([[0], breaks, [len(maybe)]])
                for run_at in np.flatnonzero(np.diff(edges) >= max(automaton.shortest, 1)):
                    low, high = maybe[edges[run_at]], maybe[edges[run_at + 1] - 1] + 1
                    for start, stop, names in automaton.search(words.hashes[low:high].tolist()):
                        hit[low + start : low + stop] = True
                        found[owner[edges[run_at]]].update(names)
                ranges = []
                for row in range(len(texts)):
                    own = np.concatenate([[False], hit[words.offsets[row] : words.offsets[row + 1]], [False]])
                    ranges.append(np.flatnonzero(own[1:] != own[:-1]).tolist())
                columns = [
                    batch.column(0),
                    {"none": pa.nulls(len(texts), pa.string()), "whole": batch.column(1)}.get(text_out),
                    pa.array(ranges, pa.list_(pa.int32())),
                    pa.array([sorted(names) for names in found], pa.list_(pa.string())),
                    pa.array(words.counts),
                ]
                if text_out == "cut":
                    columns[1] = pa.array(_without(words, texts, ranges), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "hit_ranges", "item_ids", "n_words"])

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """Find the words of each document that stand in a window of some benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters,
    digits and characters beyond ASCII, in lower case for A-Z. A window is
    ``window`` consecutive words of an item; an item of fewer words is one
    window, and one without words is never found. Returns one row per
    document: ``doc_id``, ``text`` (null, or with ``cut`` the text without the
    hit words), ``hit_ranges`` (word ranges as start, end, start, end, ...),
    ``item_ids`` (as sorted strings) and ``n_words``. Null texts have no words.

    Only benchmark text of at most about ``PART_BYTES`` is sent to the tasks
    at once; a larger benchmark is searched in as many passes as it has parts.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    found = docs.select(F.col("doc_id").cast("long"), "text")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        words = hash_words([row["text"].encode() for row in rows], ALPHANUMERIC, lower=True)
        automaton = ItemAutomaton(
            [(row["item_id"], words.hashes[words.offsets[i] : words.offsets[i + 1]].tolist()) for i, row in enumerate(rows)],
            window,
        )
        last = part == parts - 1
        found = found.mapInArrow(
            _search_batches(automaton, part == 0, ("cut" if cut else "none") if last else "whole"),
            "doc_id long, text string, hit_ranges array<int>, item_ids array<string>, n_words long",
        )
        if not last:
            found = stored(found, "overlap")
    return found


def hit_words(ranges: str = "hit_ranges") -> Column:
    """Number of words in a column of word ranges."""
    return F.aggregate(F.transform(ranges, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, x: a + x)


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of ``docs`` and drop documents that mostly consist of them.

    Windows of ``window`` words or more that an item has are removed from
    ``text``. A document goes if they cover more than ``max_share`` of its
    words. All columns of ``docs`` come back unchanged but for ``text``;
    documents without a hit keep theirs as it is, null included.
    """
    found = benchmark_overlap(docs, items, window, cut=True).where(F.size("hit_ranges") > 0)
    found = found.select(
        F.col("doc_id").alias("_hit_id"), F.col("text").alias("_rest"), (hit_words() > max_share * F.col("n_words")).alias("_drop")
    )
    joined = docs.join(found, docs["doc_id"] == found["_hit_id"], "left").where(found["_drop"].isNull() | ~found["_drop"])
    text = F.when(found["_hit_id"].isNull(), docs["text"]).otherwise(found["_rest"]).alias("text")
    return joined.select(*(text if c == "text" else docs[c] for c in docs.columns))
