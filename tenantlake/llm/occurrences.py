"""Later occurrences of keys across a corpus, each with its key's first owner.

A task settles what it can by itself: of a key's occurrences in its part, only
the first one travels. So a key held by a third of all documents sends one row
per task through the shuffle, and no key's occurrences are ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys, check values, document ids and positions of occurrences.
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_HELD = 1 << 21
_OPEN = pa.schema([("key", pa.int64()), ("check", pa.int32()), ("doc_id", pa.int64()),
                   ("start", pa.int32()), ("length", pa.int32()), ("first_id", pa.int64())])
_LATER = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                    ("first_id", pa.int64())])


def _runs(doc: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Occurrences at consecutive positions that have one first owner, as runs."""
    order = np.lexsort((start, doc))
    doc, start, first = doc[order], start[order], first[order]
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1]) | (start[1:] - start[:-1] > 1)
    at = np.flatnonzero(fresh)
    last = np.r_[at[1:], len(doc)] - 1 if len(at) else at
    return doc[at], start[at], (start[last] - start[at] + 1).astype(np.int32), first[at]


def _settle(held: list[Found]) -> Iterator[pa.RecordBatch]:
    key, check, doc, start = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((start, doc))
    order = order[np.argsort(key[order], kind="stable")]
    key, check, doc, start = key[order], check[order], doc[order], start[order]
    fresh = np.ones(len(key), dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    owner = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
    later = (doc != doc[owner]) | (start != start[owner])
    runs = _runs(doc[later], start[later], doc[owner][later])
    n, m = int(fresh.sum()), len(runs[0])
    # A settled run needs no partner; its own id spreads it over the tasks.
    yield pa.record_batch([
        pa.array(np.r_[key[fresh].view(np.int64), runs[0] + runs[1]]),
        pa.array(np.r_[check[fresh].view(np.int32), np.zeros(m, np.int32)]),
        pa.array(np.r_[doc[fresh], runs[0]]), pa.array(np.r_[start[fresh], runs[1]].astype(np.int32)),
        pa.array(np.r_[np.zeros(n, np.int32), runs[2]]), pa.array(np.r_[doc[fresh], runs[3]])], schema=_OPEN)


def later_occurrences(texts: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Found]]) -> DataFrame:
    """Every occurrence but the first (by document id, then position) of each
    key that ``find`` yields for the batches of ``texts``.

    Keys are equal when their 64-bit key and 32-bit check value are. Returns
    ``doc_id, start, length, first_id``: positions ``start`` to ``start +
    length - 1`` hold keys that occurred earlier, in document ``first_id``.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in find(batch):
                held.append(found)
                size += len(found[0])
                if size >= _HELD:
                    yield from _settle(held)
                    held, size = [], 0
        if size:
            yield from _settle(held)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, check, doc, start, length, first = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            open_ = length == 0
            at = np.flatnonzero(open_)
            key, check = key[at], check[at]
            own, begin = doc[at], start[at]
            if last is not None:
                key, check, own, begin = (np.r_[x, y] for x, y in zip(last, (key, check, own, begin)))
            if len(key):
                fresh = np.ones(len(key), dtype=bool)
                fresh[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
                owner = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
                later = (own != own[owner]) | (begin != begin[owner])
                k = owner[-1]
                last = tuple(x[k:k + 1] for x in (key, check, own, begin))
                doc = np.r_[doc[~open_], own[later]]
                start = np.r_[start[~open_], begin[later]]
                length = np.r_[length[~open_], np.ones(int(later.sum()), np.int32)]
                first = np.r_[first[~open_], own[owner][later]]
            yield pa.record_batch([pa.array(doc), pa.array(start), pa.array(length), pa.array(first)], schema=_LATER)

    return (texts.mapInArrow(local, "key long, check int, doc_id long, start int, length int, first_id long")
            .repartition(F.col("key")).sortWithinPartitions("key", "check", "doc_id", "start")
            .mapInArrow(across, "doc_id long, start int, length int, first_id long"))
