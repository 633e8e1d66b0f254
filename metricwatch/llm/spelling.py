"""Spelling variants: words of a vocabulary that differ by one character.

The vocabulary is searched with full-text indexes of its words, each between
delimiters. A word that differs by one character from another still has one of
its halves unchanged, at the beginning or at the end. So each half is matched
exactly, and the match is extended across the other half with one error allowed.
A match is a range of ranks among the sorted suffixes, and one more character
narrows it; this is done for all searched words at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored
from metricwatch.llm.words import text_slices, texts_of

# A word is a run of Latin letters, those of Latin-1 included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

# Distinct words that a task counts before it passes the counts on.
MAX_COUNTED = 500_000

# Words in one index; a group of more is divided over several.
INDEX_WORDS = 20_000


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return found

    for whole in batches:
        for batch in text_slices(whole, 0):
            for text in texts_of(batch.column(0)):
                # Bytes have lower case for A-Z only.
                counts.update(LETTERS.findall(text.lower().decode()))
            if len(counts) > MAX_COUNTED:
                yield counted()
    yield counted()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: occurrences of each word in all texts, in lower case for A-Z only."""
    return docs.select("text").mapInArrow(_count_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# Symbols of an index besides the characters: the end of the text, and the gap between words.
END, GAP, FIRST_LETTER = 0, 1, 2


class SuffixRanks(NamedTuple):
    """Index of a text of words, each between gaps.

    ``steps`` holds, for each suffix, the symbol before it times ``size`` plus
    its rank, sorted. The place of ``symbol * size + rank`` in it is the rank
    that a bound gets when the symbol is put before it.
    """

    steps: np.ndarray
    size: int
    symbols: int
    before: np.ndarray
    next_word: np.ndarray

    def put_before(self, symbol: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that are ``symbol`` and one of those ranked ``low`` to ``high``."""
        return np.searchsorted(self.steps, symbol * self.size + low), np.searchsorted(self.steps, symbol * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters that may stand before the suffixes of each range: places of ranges, and a letter for each."""
        width = high - low
        few = width <= self.symbols
        at = np.repeat(np.flatnonzero(few), width[few])
        rank = np.arange(len(at)) - np.repeat(np.cumsum(width[few]) - width[few], width[few]) + low[at]
        # Wide ranges take every letter, so that the number does not grow with their width.
        wide = np.repeat(np.flatnonzero(~few), self.symbols)
        every = np.tile(np.arange(self.symbols), int((~few).sum()))
        both = np.unique(np.concatenate([at * self.symbols + self.before[rank], wide * self.symbols + every]))
        both = both[both % self.symbols >= FIRST_LETTER]
        return both // self.symbols, both % self.symbols


def index_words(letters: np.ndarray, lengths: np.ndarray, symbols: int) -> SuffixRanks:
    """Index distinct words, given as the joined symbols of all and the length of each."""
    gaps = np.concatenate([[0], np.cumsum(lengths + 1)])
    size = int(gaps[-1]) + 2
    text = np.full(size, -1, np.int64)
    text[gaps], text[-1] = GAP, END
    text[text < 0] = letters
    ranks, span, distinct = text, 1, False
    while not distinct:
        # From the order by ``span`` symbols to that by twice as many.
        later = np.zeros(size, np.int64)
        later[: size - span] = ranks[span:] + 1
        order = np.lexsort((later, ranks))
        new = (np.diff(ranks[order]) != 0) | (np.diff(later[order]) != 0)
        distinct = bool(new.all())
        ranks = np.empty(size, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(new)])
        span *= 2
    before = text[order - 1]
    return SuffixRanks(np.sort(before * size + np.arange(size)), size, symbols, before, np.searchsorted(gaps, order, "left"))


class _Search(NamedTuple):
    """Searched words, the range that each has reached, and how many of its letters are left."""

    word: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray

    def where(self, keep: np.ndarray) -> _Search:
        return _Search(*(part[keep] for part in self))


def _joined(parts: list[_Search]) -> _Search:
    return _Search(*(np.concatenate(columns) for columns in zip(*parts)))


def one_error_apart(index: SuffixRanks, letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched word and an indexed one that differ before the last ``exact`` letters.

    They differ by one inserted, deleted or replaced letter. The searched words
    are given like those of the index. A pair can come more than once.
    """
    starts = np.cumsum(lengths) - lengths

    def go_on(found: _Search) -> _Search:
        own = letters[starts[found.word] + found.left - 1]
        low, high = index.put_before(own, found.low, found.high)
        return _Search(found.word, low, high, found.left - 1).where(low < high)

    def go_on_until(found: _Search, left: np.ndarray) -> _Search:
        there = []
        while len(found.word):
            going = found.left > left[found.word]
            there.append(found.where(~going))
            found = go_on(found.where(going))
        return _joined([*there, found])

    everyone = np.arange(len(lengths))
    low, high = index.put_before(GAP, np.zeros_like(everyone), np.full_like(everyone, index.size))
    found = go_on_until(_Search(everyone, low, high, lengths), lengths - exact)
    changed = [found.where(everyone[:0])]
    while len(found.word):
        at, letter = index.letters_before(found.low, found.high)
        inserted = _Search(found.word[at], *index.put_before(letter, found.low[at], found.high[at]), found.left[at])
        own = letters[starts[inserted.word] + np.maximum(inserted.left, 1) - 1]
        replaced = inserted._replace(left=inserted.left - 1).where((inserted.left > 0) & (own != letter))
        found = found.where(found.left > 0)
        deleted = found._replace(left=found.left - 1)
        changed += [inserted, replaced, deleted]
        found = go_on(found)
    ends = go_on_until(_joined(changed), np.zeros_like(lengths))
    low, high = index.put_before(GAP, ends.low, ends.high)
    return ends.word[low < high], index.next_word[low[low < high]]


def near_words(words: list[str], searched: np.ndarray, begin: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of words and of those that differ from them by one character in the other half.

    ``words`` are distinct and not empty; the first of a pair is one that
    ``searched`` marks. Its first half is the same in both if ``begin``, else its
    second half, which has the middle letter.
    """
    # Ranges grow towards the beginning, so a common beginning is matched in reversed words.
    joined = "".join(word[::-1] for word in words) if begin else "".join(words)
    lengths = np.array([len(word) for word in words], np.int64)
    alphabet, letters = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
    letters = letters + FIRST_LETTER
    index = index_words(letters, lengths, len(alphabet) + FIRST_LETTER)
    own = lengths[searched]
    exact = own // 2 if begin else own - own // 2
    word, near = one_error_apart(index, letters[np.repeat(searched, lengths)], own, exact)
    found = np.unique(np.flatnonzero(searched)[word] * len(words) + near)
    return found // len(words), found % len(words)


def _near_pairs(shard: pa.Table) -> pa.Table:
    """Near pairs among the words of one shard, of which some are only to be found."""
    begin = shard.column("begin")[0].as_py()
    rows = shard.group_by("word").aggregate([("n", "max"), ("searched", "max")])
    spelled = rows.column("word")
    word, near = near_words(spelled.to_pylist(), rows.column("searched_max").to_numpy(), begin)
    return pa.table({"word": spelled.take(word), "near": spelled.take(near), "near_n": rows.column("n_max").take(near)})


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of a vocabulary that differ by one character, with ``near_n``.

    ``vocabulary`` has distinct words and their counts ``n``. Words meet in a
    group where one has the half of the other, cut by the other's length; many
    small groups share an index, and the parts of a large one are searched in each other.
    """
    length = F.char_length("word")
    sized = vocabulary.select("word", "n", F.explode(F.sequence(F.greatest(length - 1, F.lit(1)), length + 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(True).alias("begin"), F.left("word", half).alias("half")),
        F.struct(F.lit(False).alias("begin"), F.right("word", F.col("size") - half).alias("half")),
    )
    group = ["size", "begin", "half"]
    rows = stored(sized.select("word", "n", "size", F.explode(halves).alias("h")).select("word", "n", "size", "h.*"), "spelling-halves")
    parts = rows.groupBy(*group).agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts"))
    rows = rows.join(parts, group)
    # Each part of a group is searched in each: a word is found in its own column of
    # this square and searched in its own row.
    own, all_parts = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    column = F.transform(all_parts, lambda part: F.struct(part.alias("row"), own.alias("column")))
    row = F.transform(all_parts, lambda part: F.struct(own.alias("row"), part.alias("column")))
    searched = F.col("size") == length
    cell = F.explode(F.when(searched, F.array_union(row, column)).otherwise(column))
    placed = rows.select("word", "n", *group, searched.alias("searched"), cell.alias("cell"))
    shards = max(1, rows.count() // (2 * INDEX_WORDS))
    placed = placed.withColumn("shard", F.pmod(F.xxhash64(*group, "cell"), F.lit(shards)))
    found = placed.groupBy("begin", "shard").applyInArrow(_near_pairs, "word string, near string, near_n long")
    return found.distinct()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of ``docs`` with the more common spellings that they are near to.

    Words are runs of Latin letters, in lower case for A-Z only, of at least
    ``min_length`` characters and ``min_count`` occurrences in the column ``text``.
    Two are near if they differ by one inserted, deleted or replaced character.

    Returns one row per word: ``word``, ``n`` (occurrences), ``n_near`` (near
    words), ``form`` and ``form_n`` (the near word with the most occurrences, of
    equal ones the first by character codes, if it has ``ratio`` times as many as the word;
    else null) and ``root`` (where forms of forms lead to; the word itself without
    one). Null and empty texts have no words.
    """
    known = count_words(docs).where((F.col("n") >= min_count) & (F.char_length("word") >= min_length))
    known = stored(known, "vocabulary")
    best = near_pairs(known).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = known.join(best, "word", "left").select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    common = F.col("near_n") >= ratio * F.col("n")
    near = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"),
    )
    near = stored(near, "spelling-forms")
    # Each step doubles the number of forms followed.
    links = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("_form"), F.col("root").alias("_next"))
        joined = links.join(onward, F.col("root") == F.col("_form"), "left")
        links = stored(joined.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return near.join(links.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
