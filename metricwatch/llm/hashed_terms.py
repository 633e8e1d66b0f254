"""Sparse rows of hashed terms, and bounded samples of labelled documents to learn from."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.words import scramble, text_slices, texts_of

# Hashes of ids are compared with a share of this range; it is wide enough for any number of labels.
SAMPLE_RANGE = 1 << 62


class SparseRows(NamedTuple):
    """Row ``i`` has the values at ``terms[offsets[i]:offsets[i + 1]]``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.offsets[i], self.offsets[i + 1])
        return self.terms[own], self.values[own]

    def sums(self, per_term: np.ndarray) -> np.ndarray:
        """Sum of ``per_term`` (one entry or row for each stored value) over each sparse row."""
        before = np.zeros((len(per_term) + 1, *per_term.shape[1:]))
        np.cumsum(per_term, axis=0, out=before[1:])
        return before[self.offsets[1:]] - before[self.offsets[:-1]]


def count_terms(hashes: np.ndarray, owners: np.ndarray, rows: int, bits: int) -> SparseRows:
    """Fold term hashes into ``2 ** bits`` slots and count them for each row."""
    keys = (owners.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits))
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << np.uint64(bits))
    return SparseRows((keys & np.uint64((1 << bits) - 1)).astype(np.int32), counts.astype(np.float32), offsets)


def terms_of_sample(sample: pa.Table, terms: Callable[[list[bytes]], SparseRows]) -> SparseRows:
    """Terms of the ``text`` column, computed in slices of bounded size."""
    parts = [
        terms(texts_of(piece.column(0)))
        for batch in sample.select(["text"]).to_batches()
        for piece in text_slices(batch, 0, 4 << 20)
    ]
    if not parts:
        return terms([])
    ends = np.cumsum([0, *(part.offsets[-1] for part in parts)])
    offsets = np.concatenate([[0], *(part.offsets[1:] + end for part, end in zip(parts, ends))])
    return SparseRows(np.concatenate([p.terms for p in parts]), np.concatenate([p.values for p in parts]), offsets)


def label_shares(negative: int, positive: int, most: int) -> tuple[float, float]:
    """Shares of the rows of label 0 and 1 to take for ``most`` in all: a rare label gets up to half of them."""
    fewer = min(negative, positive, most // 2)
    rows = (fewer, most - fewer) if negative <= positive else (most - fewer, fewer)
    return tuple(min(1.0, taken / count) if count else 1.0 for taken, count in zip(rows, (negative, positive)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[DataFrame, float]:
    """``labelled_id``, ``text`` and ``label`` of about ``max_rows`` labelled documents at most.

    ``labels`` has a unique ``doc_id`` and the 0/1 column ``label``; rows
    without a label are left out. Which documents are taken depends on their
    ids alone. The bound keeps the broadcast list of ids small.

    In a large table a rare label is taken more often than the other. The second
    value is how much that raises the log-odds of label 1; a model learned from the
    sample has it subtracted from its constant. It is 0 where all rows are taken.
    """
    known = labels.where(F.col(label).isNotNull()).select(
        F.col("doc_id").cast("long").alias("labelled_id"), F.col(label).cast("double").alias("label")
    )
    positive = F.col("label") > 0
    counts = known.agg(F.count(F.when(~positive, 1)), F.count(F.when(positive, 1))).first()
    shares = label_shares(*counts, max_rows)
    bounds = [F.lit(int(share * SAMPLE_RANGE)) for share in shares]
    taken = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(SAMPLE_RANGE)) < F.when(positive, bounds[1]).otherwise(bounds[0]))
    sample = docs.join(F.broadcast(taken), F.col("doc_id") == F.col("labelled_id")).select(
        taken["labelled_id"], docs["text"], taken["label"]
    )
    return sample, math.log(shares[1] / shares[0])


def learn_in_one_task(sample: DataFrame, learn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> bytes:
    """The model that ``learn`` makes of all batches of a bounded sample, of none if it is empty."""
    row = sample.repartition(1).mapInArrow(learn, "model binary").first()
    return row[0] if row else next(learn(iter(()))).column(0)[0].as_py()


def read_sample(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """A whole sample in an order that depends on the ids alone, with its labels mixed."""
    schema = pa.schema([("labelled_id", pa.int64()), ("text", pa.string()), ("label", pa.float64())])
    table = pa.Table.from_batches(list(batches), schema)
    return table.take(np.argsort(scramble(table.column("labelled_id").to_numpy().view(np.uint64))))
