"""A count-min sketch that tells which keys of a corpus may occur repeatedly.

Every task counts its keys in its part of the sketch, the parts are added up by
slices, and what remains is one bit per cell: did two or more keys fall here?
Cells are shared between keys, so counts are never too small and a repeated key
is never missed; a single key passes only if it shares all its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.text import mix

ROWS = 2
SLICE_BITS = 20
_SALTS = [np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)]
_PARTS = pa.schema([("slice", pa.int32()), ("cells", pa.binary())])


def cell_bits(text_bytes: int, bytes_per_key: int) -> int:
    """Bits of a cell number so that a row has about two cells for each key,
    between 2**20 and 2**30 cells (128 MB as bits)."""
    keys = max(1, text_bytes // bytes_per_key)
    return min(30, max(SLICE_BITS, int(np.ceil(np.log2(2 * keys)))))


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(keys ^ _SALTS[row]) >> np.uint64(64 - bits)


def repeated_cells(texts: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   bits: int) -> Broadcast:
    """Broadcast, for each row of the sketch, a bit per cell that is set where
    two or more occurrences of ``keys`` fell. ``keys`` yields the key
    fingerprints of a batch, one array after the other."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in keys(batch):
                held.append(found)
                size += len(found)
                if size >= 1 << 21:
                    yield from parts(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from parts(np.concatenate(held))

    def parts(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        numbers, values = [], []
        for row in range(ROWS):
            cells = np.sort(_cells(found, row, bits).astype(np.uint32))
            # A third key in the same cell tells nothing new.
            cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][:len(cells)]]
            edges = np.searchsorted(cells, np.arange(1 + (1 << bits - SLICE_BITS), dtype=np.uint64) << np.uint64(SLICE_BITS))
            for k in np.flatnonzero(np.diff(edges)):
                numbers.append(row << 10 | int(k))
                values.append((cells[edges[k]:edges[k + 1]] & np.uint32((1 << SLICE_BITS) - 1)).tobytes())
        yield pa.record_batch([pa.array(numbers, pa.int32()), pa.array(values, pa.binary())], schema=_PARTS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, once, twice = None, None, None
        packed = lambda: pa.record_batch([pa.array([number], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], schema=_PARTS)
        for batch in batches:
            for own, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != number:
                    if number is not None:
                        yield packed()
                    number, once, twice = own, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
                cells = np.frombuffer(cells.as_buffer(), dtype=np.uint32)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        if number is not None:
            yield packed()

    merged = (texts.mapInArrow(count, "slice int, cells binary")
              .repartition(F.col("slice")).sortWithinPartitions("slice")
              .mapInArrow(add, "slice int, cells binary"))
    table = np.zeros((ROWS, 1 << bits - 3), dtype=np.uint8)
    width = 1 << SLICE_BITS - 3
    for number, cells in merged.toLocalIterator():
        k = number & 1023
        table[number >> 10, k * width:(k + 1) * width] = np.frombuffer(cells, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(table)


def maybe_repeated(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may occur twice or more; never false for one that does."""
    bits = int(table.shape[1]).bit_length() + 2
    result = np.ones(len(keys), dtype=bool)
    for row in range(ROWS):
        cells = _cells(keys, row, bits)
        result &= (table[row][cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return result
