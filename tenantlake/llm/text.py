"""Words and fingerprints of whole texts, computed on Arrow batches with numpy.

A batch of texts is one run of UTF-8 bytes. Words are found in it with array
operations, so no Python object is made per word. Texts are taken in blocks of
a few megabytes, which bounds the memory of a task by its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES, BLOCK_TEXTS = 4 << 20, 4096
#: Stands for a missing document id inside a task; it sorts before all others.
NO_ID = -(2 ** 63)

_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TAIL = np.array([0] + [2 ** (8 * n) - 1 for n in range(1, 9)], dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but these bytes belongs to words.
SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


@dataclass
class Block:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``,
    which is row ``row + i`` of its batch."""

    data: np.ndarray
    offsets: np.ndarray
    row: int

    @property
    def rows(self) -> slice:
        return slice(self.row, self.row + len(self.offsets) - 1)


@dataclass
class Words:
    """``start`` and ``length`` (bytes) of every word; text ``i`` holds the
    words ``first[i]`` to ``first[i + 1] - 1``."""

    start: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def left(self) -> np.ndarray:
        """For every word, the words from it to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks of about ``size`` bytes and
    at most ``BLOCK_TEXTS`` texts; a missing text is an empty one. A longer text
    is a block of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    body = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, low + BLOCK_TEXTS, len(column))
        data = np.zeros(offsets[high] - offsets[low] + 8, dtype=np.uint8)
        data[:-8] = body[offsets[low]:offsets[high]]
        yield Block(data, offsets[low:high + 1] - offsets[low], low)
        low = high


def find_words(block: Block, separators: np.ndarray = SPACE) -> Words:
    """The longest runs of bytes outside ``separators`` within each text."""
    size = int(block.offsets[-1])
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = ~separators[block.data[:size]]
    fresh = np.zeros(size + 1, dtype=bool)
    fresh[block.offsets] = True
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (fresh | ~before))
    end = np.flatnonzero(before & (fresh | ~inside))
    return Words(start, end - start, np.searchsorted(start, block.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = values + _STEP
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit fingerprints of the words, eight bytes at a time."""
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    hashes = words.length.astype(np.uint64)
    active, start, left = slice(None), words.start, words.length
    while len(start):
        chunk = eight[start] & _TAIL[np.minimum(left, 8)]
        hashes[active] = mix(hashes[active] ^ chunk)
        longer = np.flatnonzero(left > 8)
        active = longer if isinstance(active, slice) else active[longer]
        start, left = start[longer] + 8, left[longer] - 8
    return hashes


def window_hashes(hashes: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Fingerprints of all runs of ``length`` consecutive words, by their first
    word; runs that go over the end of the array are left out."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    power = lambda n: np.uint64(pow(base, n, 2 ** 64))
    whole, done, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                n = len(hashes) - done - size + 1
                whole = whole[:n] * power(size) + part[done:done + n]
            done += size
        if done == length:
            return mix(whole)
        part = part[:-size] * power(size) + part[size:]
        size *= 2


def sliding(function: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``function`` (minimum or maximum) over every run of ``length`` values."""
    size = 1
    while size * 2 <= length:
        values = function(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = length - size
    return values if not rest else function(values[:-rest], values[rest:]) if len(values) > rest else values[:0]


def ids(batch: pa.RecordBatch, name: str = "doc_id") -> np.ndarray:
    """The integer ids of a batch, ``NO_ID`` where missing."""
    return batch.column(name).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
