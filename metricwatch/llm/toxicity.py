"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and the products of these
vectors weigh pairs of terms. So an insult can count for more next to the
mention of a group, which no sum of single weights can express.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.hashed_terms import SparseRows, count_terms, labelled_sample, learn_in_one_task, read_sample, terms_of_sample
from metricwatch.llm.words import ALPHANUMERIC, hash_words, scramble, text_slices, texts_of

BITS = 20
FACTORS = 4

# Documents to learn from, at most; they are read by one task.
MAX_TRAINING_ROWS = 10_000

# Bytes of text that a task scores at once. Their terms take some thirty times as much memory.
SLICE = 1 << 20

# A term is weighed if it goes with the label more than chance would have it in one of a
# thousand cases (chi-squared statistic), and stands in a few rows at least.
LEAST_CHI_SQUARED = 10.8
LEAST_ROWS = 3

# Bytes of a word's beginning that serve as a term of their own, for inflected forms.
STEM = 4


class Machine(NamedTuple):
    """A weight and a vector for each chosen term slot, and a constant."""

    slots: np.ndarray
    constant: float
    weights: np.ndarray
    vectors: np.ndarray


def terms(texts: list[bytes]) -> SparseRows:
    """Distinct words and word beginnings of each text, in lower case."""
    words = hash_words(texts, ALPHANUMERIC, lower=True)
    stems = hash_words(texts, ALPHANUMERIC, lower=True, prefix=STEM)
    owners = words.owners()
    hashes = np.concatenate([words.hashes, scramble(stems.hashes + np.uint64(1))])
    return count_terms(hashes, np.concatenate([owners, owners]), len(texts), BITS)


def associations(rows: SparseRows, labels: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How surely each term slot goes with the label ``among`` some rows (chi-squared), and whether with label 1."""
    count, positive = max(among.sum(), 1), labels[among].sum()
    lengths = np.diff(rows.offsets)
    seen = np.bincount(rows.terms, np.repeat(among, lengths), minlength=1 << BITS)
    seen_positive = np.bincount(rows.terms, np.repeat(labels * among, lengths), minlength=1 << BITS)
    expected = seen * positive / count
    spread = np.maximum(expected * (1 - positive / count) * (1 - seen / count), 1e-9)
    return np.where(seen >= LEAST_ROWS, (seen_positive - expected) ** 2 / spread, 0), seen_positive > expected


def telling_slots(rows: SparseRows, labels: np.ndarray) -> np.ndarray:
    """The term slots that tell the labels apart, by themselves or beside another term.

    A group's name may be no commoner in toxic texts than in others, and still make
    the difference beside an insult. So terms are also judged among only those rows
    that hold a term of label 1.
    """
    alone, toxic = associations(rows, labels, np.ones(len(labels), bool))
    telling = alone >= LEAST_CHI_SQUARED
    suspect = rows.sums((telling & toxic)[rows.terms].astype(float)) > 0
    beside, _ = associations(rows, labels, suspect)
    return np.flatnonzero(telling | (beside >= LEAST_CHI_SQUARED))


def only(rows: SparseRows, slots: np.ndarray) -> SparseRows:
    """The rows reduced to ``slots``, numbered by their place in it."""
    place = np.full(1 << BITS, -1)
    place[slots] = np.arange(len(slots))
    places = place[rows.terms]
    chosen = places >= 0
    before = np.concatenate([[0], np.cumsum(chosen)])
    return SparseRows(places[chosen], rows.values[chosen], before[rows.offsets])


def learn(rows: SparseRows, labels: np.ndarray, rate: float = 0.1, decay: float = 1e-5, steps: int = 60_000) -> Machine:
    """Fit weights and vectors by stochastic gradient steps, smaller for terms seen often.

    The rows are passed 4 to 20 times, about ``steps`` steps in all.
    """
    slots = telling_slots(rows, labels)
    rows = only(rows, slots)
    weights, vectors = np.zeros(len(slots)), np.random.default_rng(7).normal(0, 0.01, (len(slots), FACTORS))
    weight_sizes, vector_sizes = np.full(len(slots), 1e-2), np.full((len(slots), FACTORS), 1e-2)
    constant, constant_size = 0.0, 1.0
    for _ in range(int(np.clip(steps / max(len(labels), 1), 4, 20))):
        for i, label in enumerate(labels):
            at, _ = rows.row(i)
            own = vectors[at]
            total = own.sum(axis=0)
            guess = constant + weights[at].sum() + 0.5 * (total @ total - (own * own).sum())
            error = 1 / (1 + np.exp(-np.clip(guess, -30, 30))) - label
            slope = error + decay * weights[at]
            weight_sizes[at] += slope * slope
            weights[at] -= rate * slope / np.sqrt(weight_sizes[at])
            slopes = error * (total - own) + decay * own
            vector_sizes[at] += slopes * slopes
            vectors[at] -= rate * 0.2 * slopes / np.sqrt(vector_sizes[at])
            constant_size += error * error
            constant -= rate * error / np.sqrt(constant_size)
    return Machine(slots, float(constant), weights, vectors)


def scores(rows: SparseRows, machine: Machine) -> np.ndarray:
    """Probability of label 1 for each row."""
    rows = only(rows, machine.slots)
    own = machine.vectors[rows.terms]
    total = rows.sums(own)
    pairs = 0.5 * ((total * total).sum(axis=1) - rows.sums((own * own).sum(axis=1)))
    guess = machine.constant + rows.sums(machine.weights[rows.terms]) + pairs
    return 1 / (1 + np.exp(-np.clip(guess, -30, 30)))


def _learn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = read_sample(batches)
    yield pa.RecordBatch.from_arrays(
        [pa.array([pickle.dumps(learn(terms_of_sample(table, terms), table.column("label").to_numpy()))])], ["model"]
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> Machine:
    """Learn ``label`` from a bounded sample of the labelled documents.

    One task reads the sample in a fixed order, so equal tables give equal
    machines. Without any labelled document every score is one half.
    """
    sample, surplus = labelled_sample(docs, labels, label, max_rows)
    machine = pickle.loads(learn_in_one_task(sample, _learn_batches))
    return machine._replace(constant=machine.constant - surplus)


def with_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every document.

    Null and empty texts have no terms and get the score of the constant.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1, SLICE):
                found = scores(terms(texts_of(batch.column(1))), machine)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, machine: Machine, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text, SLICE):
                yield batch.filter(pa.array(scores(terms(texts_of(batch.column(text))), machine) < threshold))

    return docs.mapInArrow(run, docs.schema)
