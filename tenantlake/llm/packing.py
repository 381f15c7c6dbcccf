"""Packing of documents into training sequences of several permitted lengths.

Pieces are placed by decreasing length, each into the open sequence that it fills
best. When none has room, a sequence is opened of the length that costs least for
each token it can expect to hold. In the end every sequence shrinks to the smallest permitted
length that holds its contents. Pieces are dealt at random into groups of bounded
size that are packed independently; only the last sequences of each group lose
anything by that.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.session import share_code
from tenantlake.sources.tables import read_table

GROUP_PIECES = 1 << 16
#: Permitted lengths. Attention makes each token of a longer sequence dearer.
SEQUENCE_COSTS = {size: size * (1 + size / 65536) for size in (2048, 4096, 8192, 16384)}


def pack(lengths: list[int], costs: dict[int, float]) -> list[tuple[int, list[int]]]:
    """Sequences as their length and the indices of their pieces. ``lengths``
    descend and none is over the longest sequence; ``costs`` has a price for each
    permitted length."""
    sizes = sorted(costs)
    contents: list[list[int]] = []
    filled: list[int] = []
    capacity: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r: a sequence has room r
    ascending, total = lengths[::-1], [0, *accumulate(lengths[::-1])]

    def expected(size: int, k: int) -> int:
        """Tokens in a sequence opened for piece ``k``: its own, and those of
        later pieces that fit beside it."""
        room = size - lengths[k]
        return lengths[k] + min(room, total[min(bisect_right(ascending, room), len(lengths) - k - 1)])

    for k, length in enumerate(lengths):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            size = min((s for s in sizes if s >= length), key=lambda s: (costs[s] / expected(s, k), -s))
            room, chosen = size, len(contents)
            contents.append([])
            filled.append(0)
            capacity.append(size)
        contents[chosen].append(k)
        filled[chosen] += length
        room -= length
        if room:
            by_room.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    return [(min((s for s in sizes if s >= used), key=costs.get), pieces) for used, pieces in zip(filled, contents)]


def pack_sequences(documents: DataFrame, costs: dict[int, float]) -> DataFrame:
    """Training sequences that hold every token of all documents once.

    Takes ``doc_id`` (integer) and ``n_tokens``; other columns are ignored.
    ``costs`` gives the permitted lengths and what a sequence of each costs.
    Documents over the longest length are cut into pieces of it and a rest.
    Documents with no tokens (or null) are in no sequence; repeated rows are
    packed as often as they occur.

    Returns ``sequence_id, capacity, n_tokens, pieces``: structs of ``doc_id,
    start, length`` (tokens of the document) in their order in the sequence.
    """
    share_code(documents.sparkSession)
    longest = max(costs)
    sized = documents.where("n_tokens > 0").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("n_tokens").cast("long").alias("n_tokens"))
    count = sized.agg(F.expr(f"sum((n_tokens - 1) div {longest} + 1)")).first()[0] or 0
    groups = int(count) // GROUP_PIECES + 1
    pieces = (sized.select("doc_id", "n_tokens", F.explode(F.expr(f"sequence(0L, (n_tokens - 1) div {longest})")).alias("k"))
              .select(F.pmod(F.xxhash64("doc_id", "k"), F.lit(groups)).alias("part"), "doc_id", (F.col("k") * longest).alias("start"),
                      F.least(F.lit(longest), F.col("n_tokens") - F.col("k") * longest).alias("length")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def sequences() -> Iterator[pa.RecordBatch]:
            if held:
                found = pack([x[2] for x in held], costs)
                rows = [[dict(zip(("doc_id", "start", "length"), held[k])) for k in own] for _, own in found]
                yield pa.record_batch([
                    pa.array([(part << 32) + k for k in range(len(found))], pa.int64()), pa.array([size for size, _ in found], pa.int64()),
                    pa.array([sum(x["length"] for x in own) for own in rows], pa.int64()),
                    pa.array(rows, pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])))],
                    names=["sequence_id", "capacity", "n_tokens", "pieces"])

        for batch in batches:
            for own, *piece in zip(*(column.to_pylist() for column in batch.columns)):
                if own != part:
                    yield from sequences()
                    part, held = own, []
                held.append(piece)
        yield from sequences()

    return (pieces.repartition(F.col("part")).sortWithinPartitions("part", F.desc("length"), "doc_id", "start")
            .mapInArrow(packed, "sequence_id long, capacity long, n_tokens long, pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 to 16384 tokens of a byte-level
    vocabulary: one for each UTF-8 byte and one for the end of the text."""
    return pack_sequences(with_byte_tokens(read_table(spark, base_dir, "documents")), SEQUENCE_COSTS)


def with_byte_tokens(documents: DataFrame) -> DataFrame:
    """Documents with their length in byte-level tokens; a null text has only its end."""
    return documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("n_tokens"))
