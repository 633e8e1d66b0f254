"""Language of texts, word by word.

A word's script leaves only the languages written in it. Among those, each
word gets a score per language from its letters, and the best path through
the words, where changing the language costs a penalty, labels every word.
So a quotation in another language becomes a span of its own, while single
look-alike words do not.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.hashed_terms import learn_in_one_task
from metricwatch.llm.words import Words, byte_kinds, hash_words, text_slices, texts_of

# Documents to learn from, at most; they are read by one task. Each language has an
# equal part of them, and what it cannot fill goes to the others.
MAX_TRAINING_ROWS = 10_000

# Hashes of ids are compared within this range, fine enough for a few rows out of billions.
SAMPLE_RANGE = 10**12

# Slots for hashed letter triples and whole words.
BITS = 16

# Cost of a change of language, in natural log units of likelihood.
PENALTY = 12.0

# Score of a language that is not written in a word's script.
IMPOSSIBLE = -50.0

# Share of a language's words that a script needs to count as one of its own.
OWN_SCRIPT = 0.01

# Scripts by the first code point after their range, from U+0000 on.
SCRIPTS = [
    (0x0370, "Latin"), (0x0400, "Greek"), (0x0530, "Cyrillic"), (0x0590, "Armenian"), (0x0600, "Hebrew"),
    (0x0780, "Arabic"), (0x0900, "other"), (0x0980, "Devanagari"), (0x0E00, "Indic"), (0x0E80, "Thai"),
    (0x10A0, "other"), (0x1100, "Georgian"), (0x1200, "Hangul"), (0x1E00, "other"), (0x1F00, "Latin"),
    (0x2000, "Greek"), (0x3040, "other"), (0x3100, "Kana"), (0x3400, "other"), (0xA000, "Han"),
    (0xAC00, "other"), (0xD7B0, "Hangul"), (0x110000, "other"),
]

_NAMES = sorted({name for _, name in SCRIPTS})
_LETTERS = byte_kinds(bytes(b for b in range(256) if b >= 128 or chr(b).isalpha()))


class LanguageModel(NamedTuple):
    """``table`` holds a log likelihood per slot and language, ``scripts`` a score per script and language."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray


def word_scripts(words: Words) -> np.ndarray:
    """Number in the sorted script names for the first letter of each word."""
    data = np.frombuffer(words.data + b"\0\0\0", np.uint8)
    one, two, three = (data[words.starts + i].astype(np.int64) for i in range(3))
    points = np.where(one < 0xC0, one, ((one & 0x1F) << 6) | (two & 0x3F))
    points = np.where(one >= 0xE0, ((one & 0x0F) << 12) | ((two & 0x3F) << 6) | (three & 0x3F), points)
    points = np.where(one >= 0xF0, 0x10FFFF, points)
    bounds = np.array([bound for bound, _ in SCRIPTS])
    return np.array([_NAMES.index(name) for _, name in SCRIPTS])[np.searchsorted(bounds, points, "right")]


def word_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the letter triples of all words, one around each byte, and where each word's begin."""
    data = np.frombuffer(words.data, np.uint8).astype(np.uint32)
    inside = _LETTERS[data] != 0
    data[~inside] = 0
    codes = data * np.uint32(65599)
    codes[1:] += data[:-1] * np.uint32(40503 * 257)
    codes[:-1] += data[1:] * np.uint32(2654435769)
    codes = (codes * np.uint32(2246822519)) >> np.uint32(32 - BITS)
    lengths = words.ends - words.starts
    return codes[inside].astype(np.int64), np.cumsum(lengths) - lengths


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log likelihood of each word (rows) in each language (columns), up to a constant."""
    if not len(words.hashes):
        return np.zeros((0, len(model.languages)), np.float32)
    slots, begins = word_slots(words)
    scores = np.add.reduceat(model.table[slots], begins, axis=0)
    scores += model.table[(words.hashes >> np.uint64(64 - BITS)).astype(np.int64)]
    return scores + model.scripts[word_scripts(words)]


def best_paths(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on each text's best path; all texts advance together."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    begins, lengths = offsets[:-1][order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    stayed, came = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    for step, count in enumerate(active):
        at, now = begins[:count] + step, best[:count]
        leader = now.argmax(axis=1)
        switched = now[np.arange(count), leader][:, None] - np.float32(penalty)
        stayed[at], came[at] = now >= switched, leader
        best[:count] = np.maximum(now, switched) + scores[at]
    state, path = best.argmax(axis=1), np.zeros(len(scores), np.int16)
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        at = begins[:count] + step
        path[at] = state[:count]
        state[:count] = np.where(stayed[at, state[:count]], state[:count], came[at])
    return path


def learn(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Count letter triples, words and scripts for each language."""
    names = sorted(set(languages))
    size = len(names) << BITS
    counts, scripts = np.zeros(size), np.zeros(len(_NAMES) * len(names))
    for start in range(0, len(texts), 500):
        words = hash_words(texts[start : start + 500], _LETTERS)
        which = np.array([names.index(name) for name in languages[start : start + 500]], np.int64)[words.owners()]
        slots, _ = word_slots(words)
        counts += np.bincount(slots * len(names) + np.repeat(which, words.ends - words.starts), minlength=size)
        whole = (words.hashes >> np.uint64(64 - BITS)).astype(np.int64)
        counts += np.bincount(whole * len(names) + which, minlength=size)
        scripts += np.bincount(word_scripts(words) * len(names) + which, minlength=len(scripts))
    counts, scripts = counts.reshape(1 << BITS, -1) + 0.5, scripts.reshape(len(_NAMES), -1)
    table = np.log(counts / counts.sum(axis=0))
    # Only differences between languages matter; centred, unseen slots say little.
    table -= table.mean(axis=1, keepdims=True) if names else 0
    shares = scripts / np.maximum(scripts.sum(axis=0), 1)
    own = shares >= OWN_SCRIPT
    # A script that no language calls its own rules nothing out.
    allowed = own | ~own.any(axis=1, keepdims=True)
    return LanguageModel(names, table.astype(np.float32), np.where(allowed, 0, IMPOSSIBLE).astype(np.float32))


def _learn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("lang", pa.string())]))
    model = learn(texts_of(table.column("text")), table.column("lang").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])


def rows_for_each(counts: list[int], max_rows: int) -> int:
    """The most rows that each language may have so that all together have ``max_rows``; one at least."""
    left = max_rows
    for i, count in enumerate(sorted(counts)):
        if count * (len(counts) - i) > left:
            return max(1, left // (len(counts) - i))
        left -= count
    return max_rows


def fit_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``max_rows`` documents at most.

    With ``n`` languages, one of up to ``max_rows / n`` documents is learned
    from all of them, however many the others have. Of larger ones, documents
    are taken by a hash of their ids; those without a language or a text are
    left out.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", F.lower("text").alias("text"), "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    most = rows_for_each(list(counts.values()), max_rows)
    bounds = [F.lit(x) for lang, count in counts.items() for x in (lang, min(SAMPLE_RANGE, SAMPLE_RANGE * most // count))]
    bound = F.create_map(*bounds)[F.col("lang")] if bounds else F.lit(0)
    taken = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_RANGE)) < bound)
    return pickle.loads(learn_in_one_task(taken.select("text", "lang"), _learn_batches))


def _label_batches(model: LanguageModel, penalty: float, with_spans: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], dtype=object)
        for whole in batches:
            for batch in text_slices(whole, 1, 2 << 20):
                words = hash_words(texts_of(batch.column(1)), _LETTERS)
                rows, count = batch.num_rows, len(model.languages)
                path = best_paths(word_scores(words, model), words.offsets, penalty) if count else np.zeros(0, np.int64)
                held = np.bincount(words.owners()[: len(path)] * count + path, minlength=rows * count).reshape(rows, count)
                letters = batch.column(2).to_numpy(zero_copy_only=False) & (count > 0)
                chosen = np.where(letters, held.argmax(axis=1) if count else 0, count)
                most = held.max(axis=1) if count else np.zeros(rows)
                share = np.where(letters, most / np.maximum(words.counts, 1), 0.0)
                columns = [batch.column(0), pa.array(names[chosen], pa.string()), pa.array(share)]
                if with_spans:
                    spans = []
                    for row in range(rows):
                        own = path[words.offsets[row] : words.offsets[row + 1]] if letters[row] else path[:0]
                        ends = np.append(np.flatnonzero(own[1:] != own[:-1]) + 1, len(own)) if len(own) else []
                        spans.append([{"lang": names[own[end - 1]], "end": int(end)} for end in ends])
                    columns.append(pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("end", pa.int32())]))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"][: len(columns)])

    return run


def with_language(docs: DataFrame, model: LanguageModel, penalty: float = PENALTY, with_spans: bool = True) -> DataFrame:
    """Label every document and the spans of one language in it.

    Returns ``doc_id``, ``lang_pred`` (the language of most words), ``score``
    (their share of all words) and, with ``with_spans``, ``spans``: the
    language of each run of words and the number of words up to its end.
    Null texts and those without a letter are ``und`` with score 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.lower("text").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    )
    columns = "doc_id long, lang_pred string, score double" + ", spans array<struct<lang: string, end: int>>" * with_spans
    return texts.mapInArrow(_label_batches(model, penalty, with_spans), columns)
