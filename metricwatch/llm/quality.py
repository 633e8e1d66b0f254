"""Quality scores from a logistic regression on hashed word n-grams.

The weights are learned online with follow-the-regularised-leader updates,
which set those of uninformative terms to exactly zero. A document's score
is the dot product of its sparse terms with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.hashed_terms import SparseRows, count_terms, labelled_sample, learn_in_one_task, read_sample, terms_of_sample
from metricwatch.llm.words import WORDS_AND_SYMBOLS, hash_words, scramble, text_slices, texts_of, windows

BITS = 18

# Documents to learn from, at most; they are read by one task.
MAX_TRAINING_ROWS = 10_000

_REPEAT = np.uint64(0x5EED)


def word_ngrams(texts: list[bytes]) -> SparseRows:
    """Words, symbols and pairs of them, as the square root of their share of the text.

    Runs of symbols are terms of their own. A word that follows itself gives
    one common term, whatever the word, so that stuttering text is known by it.
    """
    words = hash_words(texts, WORDS_AND_SYMBOLS)
    owners = words.owners()
    pairs, first = windows(words, 2)
    again = first[words.hashes[first] == words.hashes[first + 1]]
    repeats = np.full(len(again), scramble(np.array([_REPEAT]))[0])
    hashes = np.concatenate([words.hashes, pairs, repeats])
    rows = count_terms(hashes, np.concatenate([owners, owners[first], owners[again]]), len(texts), BITS)
    totals = np.maximum(rows.sums(rows.values), 1)
    return rows._replace(values=np.sqrt(rows.values / np.repeat(totals, np.diff(rows.offsets))))


def learn(
    rows: SparseRows, labels: np.ndarray, rate: float = 2.0, l1: float = 0.02, l2: float = 0.001, steps: int = 60_000
) -> np.ndarray:
    """Weights of all term slots, then the constant term.

    The rows are passed 3 to 20 times, about ``steps`` steps in all.
    """
    gradients, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(terms: np.ndarray | slice) -> np.ndarray:
        z = gradients[terms]
        pulled = np.maximum(np.abs(z) - l1, 0) * -np.sign(z)
        return pulled / ((1 + np.sqrt(squares[terms])) / rate + l2)

    for _ in range(int(np.clip(steps / max(len(labels), 1), 3, 20))):
        for i, label in enumerate(labels):
            terms, values = rows.row(i)
            terms, values = np.append(terms, 1 << BITS), np.append(values, 1.0)
            now = weights(terms)
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            before = squares[terms]
            squares[terms] = before + slope * slope
            gradients[terms] += slope - (np.sqrt(squares[terms]) - np.sqrt(before)) / rate * now
    return weights(slice(None))


def scores(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    total = rows.sums(weights[rows.terms] * rows.values) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _learn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = read_sample(batches)
    weights = learn(terms_of_sample(table, word_ngrams), table.column("label").to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()])], ["model"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Learn weights for ``label`` from a bounded sample of the labelled documents.

    One task reads the sample in a fixed order, so equal tables give equal
    weights. Without any labelled document all weights are 0.
    """
    sample, surplus = labelled_sample(docs, labels, label, max_rows)
    weights = np.frombuffer(learn_in_one_task(sample, _learn_batches), np.float32).copy()
    weights[-1] -= surplus
    return weights


def with_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every document.

    Null and empty texts have no terms and get the score of the constant term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                found = scores(word_ngrams(texts_of(batch.column(1))), weights)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
