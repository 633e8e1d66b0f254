"""Word hashing over whole batches of texts.

Texts are handled as one UTF-8 byte buffer, so a batch of documents costs a
few passes of numpy instead of a Python step per word. A word's hash is a
polynomial over its bytes, read off prefix sums and then scrambled; equal
words have equal hashes wherever they stand, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space, and tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SLICE = 1 << 18

# Lower case for A-Z only; every other byte stays as it is.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_kinds(*groups: bytes) -> np.ndarray:
    """Kind of each byte value: 0 for the bytes in no group, else the group's number from 1.

    A word is a run of bytes of one kind other than 0.
    """
    kinds = np.zeros(256, np.uint8)
    for number, group in enumerate(groups, 1):
        kinds[np.frombuffer(group, np.uint8)] = number
    return kinds


# Words are runs of anything but white space.
NOT_SPACE = byte_kinds(bytes(b for b in range(256) if b not in SPACES))

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_kinds(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))

# As ALPHANUMERIC, with runs of other visible characters as words of their own.
WORDS_AND_SYMBOLS = byte_kinds(
    bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()),
    bytes(b for b in range(128) if not chr(b).isalnum() and b not in SPACES),
)


class Words(NamedTuple):
    """Words of a batch: text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the joined texts.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
        for base in (_BASE, _BASE_INVERSE)
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    values ^= values >> np.uint64(29)
    values *= _BASE
    return values ^ (values >> np.uint64(32))


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def hash_words(
    texts: list[bytes], kinds: np.ndarray = NOT_SPACE, lower: bool = False, prefix: int | None = None
) -> Words:
    """Hash every word of every text; ``prefix`` hashes only the first bytes of each word."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    hashes, starts, ends = [], [], []
    low, step = 0, _SLICE
    while low < len(data):
        part = data[low : low + step]
        kind = kinds[part]
        if low + step < len(data):
            # Cut after the last separator, so that no word spans two slices.
            gaps = np.flatnonzero(kind == 0)
            if not len(gaps):
                step *= 2
                continue
            part, kind = part[: gaps[-1] + 1], kind[: gaps[-1] + 1]
        if lower:
            part = _LOWER[part]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        first = np.concatenate([[0], edges])
        last = np.concatenate([edges, [len(part)]])
        real = kind[first] != 0
        first, last = first[real], last[real]
        power, inverse = _powers(1 << (len(part) - 1).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=sums[1:])
        stop = last if prefix is None else np.minimum(last, first + prefix)
        hashes.append(scramble((sums[stop] - sums[first]) * inverse[first]))
        starts.append(first + low)
        ends.append(last + low)
        low, step = low + len(part), _SLICE
    begin = np.concatenate(starts)
    offsets = np.concatenate([[0], np.searchsorted(begin, text_ends)])
    return Words(np.concatenate(hashes), offsets, begin, np.concatenate(ends), joined)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and their first word's index."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    mixed = words.hashes[:count].copy()
    for shift in range(1, length):
        mixed *= _BASE
        mixed += words.hashes[shift : shift + count]
    owners = words.owners()
    inside = np.flatnonzero(owners[:count] == owners[length - 1 :])
    return scramble(mixed[inside]), inside


def text_slices(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``size`` bytes of text, so that memory stays bounded."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
