"""Hard negatives: rows of another label that score nearly as high as a positive.

Components are whole numbers, so scores are exact. They are computed as products of
float32 matrices in a residue number system: the components modulo a few small
primes are multiplied, which stays exact below 2**24, and the signed scores are put
together from their remainders. Rows are kept in blocks that every task reads one
after the other. Anchors come in groups of bounded size, which are broadcast, so a
task never holds more than a group, a block and their leading scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import isqrt, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tenantlake.session import run_folder, share_code

#: Rows of a block, bytes of the anchors that are broadcast at a time, and anchors scored at a time.
BLOCK_ROWS, GROUP_BYTES, SCORED = 8192, 32 << 20, 512
#: Components multiplied before the sums are reduced.
RUN = 1024
#: Squared length from which a row's scores could overflow when they are compared.
LONGEST = 2.0 ** 56
NONE = -(2 ** 62)
_BLOCK_SCHEMA = "size int, width int, square double, ids binary, labels binary, components binary"


@dataclass
class Block:
    """Rows by ascending id."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, row: Row | dict) -> Block:
        return cls(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64),
                   np.frombuffer(row["components"], np.int32).reshape(row["size"], row["width"]))


@dataclass
class Residues:
    """Products of whole-number matrices by their remainders for several primes."""

    width: int
    bound: float  # no product is farther from 0

    @cached_property
    def primes(self) -> list[int]:
        """The largest primes for which sums of ``RUN`` products of remainders stay
        exact in float32, as many as tell all products apart."""
        number, chosen = min(2 * isqrt(2 ** 24 // max(1, min(self.width, RUN))) - 1, 2047), []
        while not chosen or prod(chosen) <= 4 * self.bound + 4 * chosen[0]:
            if all(number % k for k in range(2, isqrt(number) + 1)):
                chosen.append(number)
            number -= 1
        return chosen

    def split(self, components: np.ndarray) -> list[np.ndarray]:
        """The remainders nearest to 0, as float32, for each prime."""
        wide = np.zeros((len(components), self.width), np.int32)
        wide[:, :components.shape[1]] = components
        return [((wide + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    @staticmethod
    def _reduce(values: np.ndarray, prime: int) -> np.ndarray:
        values -= np.rint(values * np.float32(1 / prime)) * np.float32(prime)
        return values

    def multiply(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Exact products of the rows of both sides, as int64."""
        digits: list[np.ndarray] = []
        total = 0
        for k, prime in enumerate(self.primes):
            rest = sum(self._reduce(left[k][:, c:c + RUN] @ right[k][:, c:c + RUN].T, prime) for c in range(0, max(1, self.width), RUN))
            # What the primes so far explain is taken off; the next digit is what is left.
            for i, digit in enumerate(digits):
                weight = prod(self.primes[:i]) % prime
                rest -= self._reduce(digit * np.float32(weight - prime * (weight > prime // 2)), prime)
            inverse = pow(prod(self.primes[:k]), -1, prime)
            rest = self._reduce(self._reduce(rest, prime) * np.float32(inverse - prime * (inverse > prime // 2)), prime)
            digits.append(rest)
            total = total + rest.astype(np.int64) * prod(self.primes[:k])
        return total


class Leaders:
    """The highest scores of each query so far, ties by smaller id."""

    def __init__(self, queries: int, kept: int):
        self.scores = np.full((queries, kept), NONE, np.int64)
        self.ids = np.zeros((queries, kept), np.int64)

    def add(self, queries: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the leaders of ``scores``, whose columns are rows of ascending
        ``ids``. ``scores`` is used up."""
        held, rows = self.scores.shape[1], np.arange(len(scores))
        best = np.empty((len(scores), 2 * held), np.int64)
        own = np.empty_like(best)
        best[:, held:], own[:, held:] = self.scores[queries], self.ids[queries]
        for k in range(held):
            at = scores.argmax(axis=1)
            best[:, k], own[:, k] = scores[rows, at], ids[at]
            scores[rows, at] = NONE
        order = np.lexsort((own, -best), axis=1)[:, :held]
        self.scores[queries], self.ids[queries] = np.take_along_axis(best, order, 1), np.take_along_axis(own, order, 1)


def _blocks(scale: int):
    """Packs rows ``id, label, vector`` into blocks of whole components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(pc.and_(batch.column(0).is_valid(), batch.column(1).is_valid()), batch.column(2).is_valid()))
            for begin in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                sizes = pc.list_value_length(part.column(2)).to_numpy()
                matrix = np.zeros((len(part), sizes.max()))
                with np.errstate(over="ignore", invalid="ignore"):
                    matrix[np.arange(sizes.max()) < sizes[:, None]] = np.floor(scale * part.column(2).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
                    squares = (matrix * matrix).sum(axis=1)
                    good = squares < LONGEST
                ids = part.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                order = order[good[order]]
                if len(order):
                    labels = part.column(1).to_numpy()
                    yield pa.record_batch([
                        pa.array([len(order)], pa.int32()), pa.array([matrix.shape[1]], pa.int32()), pa.array([squares[order].max()]),
                        pa.array([ids[order].tobytes()]), pa.array([labels[order].tobytes()]), pa.array([matrix[order].astype(np.int32).tobytes()])],
                        names=["size", "width", "square", "ids", "labels", "components"])
    return pack


def _groups(blocks: DataFrame) -> Iterator[list[int]]:
    """Numbers of blocks that together hold at most ``GROUP_BYTES`` (or one block)."""
    group, size = [], 0
    for number, own in blocks.select("number", F.octet_length("components") + F.octet_length("ids")).collect():
        if group and size + own > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(number)
        size += own
    if group:
        yield group


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels
    whose score is within ``percent`` of the positive's.

    Takes ``vec_id`` and ``label`` (integers), ``embedding`` (numbers) and
    ``is_anchor``; other columns are ignored. Each component becomes
    ``floor(scale * component)``, and a row's score is its inner product with the
    anchor; of equal scores the smaller id is first. Positives are the ``positives``
    best other rows of the anchor's label.

    Rows with a null id, label, vector or component take no part, nor do those with
    an infinite component or one so large that scores would not fit in 64 bits. Short
    vectors count as if filled up with 0. Rows that repeat an id are rows of their own,
    but never positives or negatives of each other.

    Returns ``anchor_id, positive_id, rank`` (from 1)``, negative_id,
    positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    share_code(spark)
    folder = run_folder(spark, "hard-negatives")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", "is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor").mapInArrow(_blocks(scale), _BLOCK_SCHEMA)
    anchors.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/anchors")
    rows.drop("is_anchor").mapInArrow(_blocks(scale), _BLOCK_SCHEMA).write.parquet(f"{folder}/rows")
    anchors, blocks = (spark.read.parquet(f"{folder}/{name}") for name in ("anchors", "rows"))
    width, square = blocks.agg(F.max("width"), F.max("square")).first()
    residues = Residues(width or 0, square or 0)
    result = f"{folder}/result"
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(result)
    for group in _groups(anchors):
        held = [Block.of(row) for row in anchors.where(F.col("number").isin(group)).collect()]
        found = _hard_negatives(blocks, held, residues, positives, negatives, percent)
        found.write.mode("append").parquet(result)
    return spark.read.schema(columns).parquet(result)


def _hard_negatives(blocks: DataFrame, anchors: list[Block], residues: Residues, positives: int, negatives: int,
                    percent: tuple[int, int]) -> DataFrame:
    """The result for one group of anchors. All rows are read twice: once for the
    positives, whose scores then bound the negatives."""
    context = blocks.sparkSession.sparkContext
    queries = context.broadcast((np.concatenate([a.ids for a in anchors]), np.concatenate([a.labels for a in anchors]),
                                 [np.concatenate(parts) for parts in zip(*(residues.split(a.components) for a in anchors))]))
    count = len(queries.value[0])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of some anchors with the rows of a block, where labels are equal, and the rows' ids."""
        ids, labels, components = queries.value
        for batch in batches:
            for k in range(len(batch)):
                block = Block.of(batch.slice(k, 1).to_pylist()[0])
                parts = residues.split(block.components)
                for begin in range(0, count, SCORED):
                    some = slice(begin, begin + SCORED)
                    scores = residues.multiply([c[some] for c in components], parts)
                    scores[ids[some, None] == block.ids] = NONE
                    yield some, scores, labels[some, None] == block.labels, block.ids

    def leaders(found: Leaders, **columns: np.ndarray) -> pa.RecordBatch:
        query, place = np.nonzero(found.scores > NONE)
        return pa.record_batch([pa.array(query), pa.array(found.ids[query, place]), pa.array(found.scores[query, place])], names=["query", "id", "score"])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Leaders(count, positives)
        for some, scores, same, ids in scored(batches):
            best.add(some, np.where(same, scores, NONE), ids)
        yield leaders(best)

    def first(rows: DataFrame, kept: int) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)

    partial = "query long, id long, score long"
    near = first(blocks.mapInArrow(nearest, partial), positives).toPandas()
    known = Leaders(count, positives)
    known.scores[near["query"], near["rank"] - 1], known.ids[near["query"], near["rank"] - 1] = near["score"], near["id"]
    bounds = context.broadcast(known)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bounds.value.scores
        low, high = -(-known * percent[0] // 100), known * percent[1] // 100
        low[known == NONE], high[known == NONE] = 0, -1
        best = [Leaders(count, negatives) for _ in range(positives)]
        for some, scores, same, ids in scored(batches):
            scores[same] = NONE
            for k, own in enumerate(best):
                allowed = (scores >= low[some, k, None]) & (scores <= high[some, k, None])
                own.add(some, np.where(allowed, scores, NONE), ids)
        for k, own in enumerate(best):
            found = leaders(own)
            yield found.set_column(0, "query", pa.array(found.column(0).to_numpy() * positives + k))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, place = np.divmod(batch.column("query").to_numpy(), positives)
            yield pa.record_batch([
                pa.array(queries.value[0][query]), pa.array(bounds.value.ids[query, place]), batch.column("rank"), batch.column("id"),
                pa.array(bounds.value.scores[query, place]), batch.column("score")],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return first(blocks.mapInArrow(within, partial), negatives).mapInArrow(
        named, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
