"""Removal of passages that an earlier document already has.

A passage counts as repeated if a whole window of consecutive words stands
in a document with a smaller id too. Windows are compared level by level:
runs of about half the window's length are compared first, and only windows
around runs that more than one document has are extended to twice that
length and compared in full. Longer windows are not needed: each of their
words lies in a repeated window of the full length as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored
from metricwatch.llm.words import Words, hash_words, text_slices, texts_of, windows

_PACKED = "part int, run binary, owner binary, shared binary, known_run binary, known_owner binary"
_FOUND = "doc_id long, run long"


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as byte planes, which compress well where high bytes repeat."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(blobs: list[bytes], kind: type) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(kind).ravel() for b in blobs]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _questions(runs: np.ndarray, owners: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pack a batch's runs by hash range, one entry for each distinct run.

    The entry names the smallest document of the batch that has the run, so a
    run that a third of all documents share costs one entry for each batch.
    The batch's other documents are known to follow a smaller one; they
    travel beside the entries, dealt out by document.
    """
    order = np.lexsort((owners, runs))
    runs, owners = runs[order], owners[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    runs, owners = runs[new], owners[new]
    head = np.ones(len(runs), bool)
    head[1:] = runs[1:] != runs[:-1]
    shared = np.zeros(len(runs), bool)
    shared[:-1] = ~head[1:]
    asked, asking, shared = runs[head], owners[head], shared[head]
    bounds = np.searchsorted(asked, np.array([(i << 64) // parts for i in range(parts)], np.uint64))
    bounds = np.append(bounds, len(asked))
    known, knowing = runs[~head], owners[~head]
    place = knowing.astype(np.uint64) % np.uint64(parts)
    order = np.argsort(place, kind="stable")
    known, knowing = known[order], knowing[order]
    known_bounds = np.searchsorted(place[order], np.arange(parts + 1))
    rows = []
    for part in range(parts):
        mine, also = slice(*bounds[part : part + 2]), slice(*known_bounds[part : part + 2])
        if mine.stop > mine.start or also.stop > also.start:
            rows.append(
                (part, _pack(asked[mine]), _pack(asking[mine]), shared[mine].tobytes(), _pack(known[also]), _pack(knowing[also]))
            )
    columns = list(zip(*rows)) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        ["part", "run", "owner", "shared", "known_run", "known_owner"],
    )


def _answers(followers_only: bool):
    """For one hash range: which documents have a run that another (or a smaller) document has."""

    def run(table: pa.Table) -> pa.Table:
        runs = _unpack(table.column("run").to_pylist(), np.uint64)
        owners = _unpack(table.column("owner").to_pylist(), np.int64)
        shared = np.frombuffer(b"".join(table.column("shared").to_pylist()), bool)
        order = np.lexsort((owners, runs))
        runs, owners, shared = runs[order], owners[order], shared[order]
        head = np.ones(len(runs), bool)
        head[1:] = runs[1:] != runs[:-1]
        follows = ~head
        if not followers_only:
            follows[:-1] |= ~head[1:]
            follows |= shared
        known = _unpack(table.column("known_run").to_pylist(), np.uint64)
        knowing = _unpack(table.column("known_owner").to_pylist(), np.int64)
        return pa.table(
            {
                "doc_id": np.concatenate([owners[follows], knowing]),
                "run": np.concatenate([runs[follows], known]).view(np.int64),
            }
        )

    return run


def _half_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest hash of its runs of half length, and its first word.

    Equal windows have equal smallest runs, so comparing these alone finds
    every repeated window at a fraction of the rows.
    """
    half = (window + 1) // 2
    runs, _ = windows(words, half)
    _, first = windows(words, window)
    if not len(first):
        return np.empty(0, np.uint64), first
    # Position of each word's run among the runs: a text of n words has n - half + 1.
    owners = words.owners()[first]
    run_counts = np.maximum(words.counts - half + 1, 0)
    at = first - words.offsets[owners] + (np.cumsum(run_counts) - run_counts)[owners]
    smallest = runs[at]
    for shift in range(1, window - half + 1):
        np.minimum(smallest, runs[at + shift], out=smallest)
    return smallest, first


def _short_level(window: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                words = hash_words(texts_of(batch.column(1)))
                smallest, first = _half_runs(words, window)
                yield _questions(smallest, batch.column(0).to_numpy()[words.owners()[first]], parts)

    return run


def _chosen(values: np.ndarray, owners: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value is in the list of its row."""
    chosen = np.zeros(len(values), bool)
    bounds = np.searchsorted(owners, np.arange(len(lists) + 1))
    for row in np.flatnonzero(np.diff(bounds)):
        if lists[row].is_valid:
            own = slice(bounds[row], bounds[row + 1])
            chosen[own] = np.isin(values[own], lists[row].values.to_numpy().view(np.uint64))
    return chosen


def _full_level(window: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                words = hash_words(texts_of(batch.column(1)))
                smallest, first = _half_runs(words, window)
                owners = words.owners()[first]
                alive = _chosen(smallest, owners, batch.column(2))
                yield _questions(windows(words, window)[0][alive], batch.column(0).to_numpy()[owners[alive]], parts)

    return run


def _cut(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                texts = texts_of(batch.column(1))
                words = hash_words(texts)
                full, first = windows(words, window)
                hit = first[_chosen(full, words.owners()[first], batch.column(2))]
                change = np.zeros(len(words.hashes) + window + 1, np.int64)
                change[hit] += 1
                change[hit + window] -= 1
                keep = np.cumsum(change)[: len(words.hashes)] == 0
                kept_before = np.concatenate([[0], np.cumsum(keep)])
                removed = words.counts - (kept_before[words.offsets[1:]] - kept_before[words.offsets[:-1]])
                kept = []
                for i, text in enumerate(texts):
                    own = text.split()
                    if removed[i]:
                        own = compress(own, keep[words.offsets[i] : words.offsets[i + 1]].tolist())
                    kept.append(b" ".join(own))
                columns = [batch.column(0), pa.array(words.counts), pa.array(removed)]
                columns.append(pa.array([hashlib.sha256(text).hexdigest() for text in kept]))
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if with_text:
                    columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
                    names.append("kept_text")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def without_repeated_passages(docs: DataFrame, window: int = 13, with_text: bool = True) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space, in UTF-8) and, with
    ``with_text``, that ``kept_text``. Words are runs of anything but white
    space. Null and empty texts have no words, texts shorter than a window
    keep all theirs, and of exact copies the one with the smallest id stays.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    asked = texts.where("text is not null").mapInArrow(_short_level(window, parts), _PACKED)
    short = asked.groupBy("part").applyInArrow(_answers(followers_only=False), _FOUND)
    alive = texts.join(short.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "doc_id")
    asked = alive.select("doc_id", "text", "runs").mapInArrow(_full_level(window, parts), _PACKED)
    full = stored(asked.groupBy("part").applyInArrow(_answers(followers_only=True), _FOUND), "repeats")
    cut = texts.join(full.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "doc_id", "left")
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return cut.select("doc_id", "text", "runs").mapInArrow(_cut(window, with_text), columns)
