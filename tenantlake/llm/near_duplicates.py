"""Similarity join of documents on their word shingles.

The similarity of two documents is the Jaccard index of their sets of distinct
shingles. The join finds every pair at or above the threshold without comparing
all pairs:

1. Documents with equal sets form a class; one of each class goes on.
2. Each set is cut by shingle fingerprint into more parts than two similar sets
   can differ in, so such sets have about a fifth of their parts in common. Sets
   with fewer parts that occur elsewhere are similar to none. Of the others,
   those that share a part, directly or through others, form a family.
3. Within a family, shingles are hashed into groups, and a document becomes the
   point of its group counts. Points are packed into a tree of bounding boxes.
   The sum of coordinate minima bounds the common shingles of two documents, or
   of a document and all those in a box. What passes is verified exactly. Where
   few of the family share a part with a document, only these are looked at.

A family too large for one task is split into tiles by set size and hash, and
every pair of tiles that can hold similar documents is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm import sketch
from tenantlake.llm.components import connected_components
from tenantlake.llm.occurrences import Found, later_occurrences
from tenantlake.llm.text import LOWER, NO_ID, Block, blocks, find_words, ids, mix, window_hashes, word_hashes
from tenantlake.operators.tables import few_ids, kept_aside
from tenantlake.sources.tables import read_table
from tenantlake.session import run_folder, share_code

#: Shingle fingerprints have 52 bits; the others tell the texts of a block apart.
_BITS = 52
_VALUE = np.uint64(2 ** _BITS - 1)
GROUPS, BOX = 48, 32
#: Most shingles of a family that one task takes at once.
TILE_SHINGLES = 1 << 21


def shingle_sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in ascending order, and where each
    text's begin. A text with fewer words is one shingle."""
    words = find_words(block)
    hashes = word_hashes(LOWER[block.data], words)
    text = words.text
    values = window_hashes(hashes, length)
    inside = words.left[:len(values)] >= length
    owner, values = [text[:len(values)][inside]], [values[inside]]
    for short in range(1, length):
        at = np.flatnonzero(words.counts == short)
        if len(at):
            owner.append(at)
            values.append(mix(window_hashes(hashes, short)[words.first[at]] + np.uint64(short)))
    packed = np.concatenate(owner).astype(np.uint64) << np.uint64(_BITS) | np.concatenate(values) & _VALUE
    packed.sort()
    packed = packed[np.r_[True, packed[1:] != packed[:-1]][:len(packed)]]
    edges = np.searchsorted(packed, np.arange(len(words.first), dtype=np.uint64) << np.uint64(_BITS))
    return packed & _VALUE, edges


def _sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[end] - total[begin]


class Bands:
    """Sizes in bands such that similar sets are in the same or the next one."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 2 ** 40:
            edges.append(100 * edges[-1] // percent + 1)
        self.edges = np.array(edges, dtype=np.int64)
        #: Most shingles in which a set of the band can differ from a similar
        #: one that is no smaller.
        self.apart = (self.edges[1:] - 1) * (100 - percent) // percent
        self.parts = self.apart * 5 // 4 + 1

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1


def _part_keys(values: np.ndarray, edges: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the parts of every set. Each set is cut twice, as its own
    band and as the band below demand. With them come the cut each part belongs
    to (twice the number of its set, plus one for the band below) and, for every
    cut, how many of its parts a similar set must share."""
    sizes = np.diff(edges)
    full = np.flatnonzero(sizes)
    keys, cuts, shared = [], [], np.ones(2 * len(sizes), dtype=np.int64)
    scrambled = mix(values)
    text = np.repeat(np.arange(len(sizes)), sizes)
    for below in (0, 1):
        band = bands.of(np.maximum(sizes, 1)) - below
        parts = np.where((sizes > 0) & (band >= 0), bands.parts[band], 0)
        used = np.flatnonzero(parts[text])
        if not len(used):
            continue
        first = np.r_[0, np.cumsum(parts)]
        part = (values[used] >> np.uint64(_BITS - 32)) * parts[text[used]].astype(np.uint64) >> np.uint64(32)
        slot = first[text[used]] + part.astype(np.int64)
        begin = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
        end = np.r_[begin[1:], len(slot)]
        slot, owner = slot[begin], text[used][begin]
        place = (band[owner].astype(np.uint64) << np.uint64(40)) + (slot - first[owner]).astype(np.uint64)
        keys.append(mix(_sums(scrambled[used], begin, end) ^ mix(place)))
        cuts.append(2 * owner + below)
        # Similar sets might have only empty parts in common if this many are empty.
        empty = parts - np.bincount(owner, minlength=len(parts))
        shared[below::2] = np.maximum(parts - bands.apart[band] - empty, 1)
        at = full[(parts[full] > 0) & (empty[full] > 0) & (empty[full] >= parts[full] - bands.apart[band[full]])]
        if len(at):
            text_of = np.repeat(at, parts[at])
            slots = np.arange(len(text_of)) - np.repeat(np.cumsum(parts[at]) - parts[at], parts[at]) + first[text_of]
            bare = ~np.isin(slots, slot)
            place = (band[text_of].astype(np.uint64) << np.uint64(40)) + (slots - first[text_of]).astype(np.uint64)
            keys.append(mix(~place[bare]))
            cuts.append(2 * text_of[bare] + below)
    return (np.concatenate(keys), np.concatenate(cuts), shared) if keys else (values[:0], text[:0], shared)


class CountTree:
    """Points of group counts in boxes, for sets that may have much in common.
    ``open`` tells which points a search may still return."""

    def __init__(self, sets: list[np.ndarray], bands: Bands):
        self.percent = bands.percent
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
        self.order = np.argsort(self.sizes, kind="stable")
        self.boxes = np.stack([self.points[self.order[k:k + BOX]].max(0) for k in range(0, len(sets), BOX)])
        self.open = np.ones(len(sets), dtype=bool)
        # The holders of each part, part by part, and the parts of each point.
        keys, cuts, _ = _part_keys(np.concatenate(sets), np.r_[0, np.cumsum(self.sizes)], bands)
        order = np.argsort(keys, kind="stable")
        fresh = np.r_[True, keys[order][1:] != keys[order][:-1]]
        self.holders = cuts[order] // 2
        self.begin = np.flatnonzero(fresh)
        self.count = np.diff(np.r_[self.begin, len(keys)])
        part = (np.cumsum(fresh) - 1)[self.count[np.cumsum(fresh) - 1] > 1]
        holder = self.holders[self.count[np.cumsum(fresh) - 1] > 1]
        order = np.argsort(holder, kind="stable")
        self.parts = part[order]
        self.first = np.searchsorted(holder[order], np.arange(len(sets) + 1))

    def _sharing(self, k: int) -> np.ndarray | None:
        """Open points that share a part with ``k``, or None if they are too many
        to be worth listing."""
        parts = self.parts[self.first[k]:self.first[k + 1]]
        count = self.count[parts]
        total = int(count.sum())
        if total > self.open.sum():
            return None
        places = np.repeat(self.begin[parts] - np.cumsum(count) + count, count) + np.arange(total)
        near = np.unique(self.holders[places])
        return near[self.open[near]]

    def search(self, k: int) -> np.ndarray:
        """Open points whose bound on the shingles in common with ``k`` allows
        the similarity."""
        point, size = self.points[k], self.sizes[k]
        at = self._sharing(k)
        if at is None:
            near = np.flatnonzero(np.minimum(self.boxes, point).sum(1) >= -(-self.percent * size // 100))
            at = self.order[(near[:, None] * BOX + np.arange(BOX)).ravel().clip(max=len(self.order) - 1)]
            at = np.unique(at[self.open[at]])
        fits = (100 * self.sizes[at] >= self.percent * size) & (self.percent * self.sizes[at] <= 100 * size)
        at = at[fits]
        bound = np.minimum(self.points[at], point).sum(1)
        return at[100 * bound >= self.percent * (self.sizes[at] + size - bound)]


def _tile_links(owners: np.ndarray, sets: list[np.ndarray], bands: Bands) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of a tile: from each document reached,
    search among those not reached yet."""
    tree, percent = CountTree(sets, bands), bands.percent
    for seed in range(len(sets)):
        if not tree.open[seed]:
            continue
        tree.open[seed] = False
        reached = [seed]
        while reached:
            k = reached.pop()
            near = tree.search(k)
            for part in np.array_split(near, max(1, int(tree.sizes[near].sum()) >> 20)):
                if not len(part):
                    continue
                values = np.concatenate([sets[x] for x in part])
                found = np.searchsorted(sets[k], values).clip(max=len(sets[k]) - 1)
                total = np.r_[0, np.cumsum(sets[k][found] == values)]
                edges = np.r_[0, np.cumsum(tree.sizes[part])]
                common = total[edges[1:]] - total[edges[:-1]]
                linked = part[100 * common >= percent * (tree.sizes[part] + tree.sizes[k] - common)]
                tree.open[linked] = False
                reached.extend(linked.tolist())
                for x in linked:
                    yield int(owners[k]), int(owners[x])


def _tiles(members: DataFrame) -> DataFrame:
    """The tiles each member of a family takes part in. Small families are one
    tile; a large one has a tile for each pair of its pieces that can link."""
    pieces = (members.groupBy("family", "band").agg(F.sum("size").alias("mass"))
              .withColumn("pieces", F.ceil(F.col("mass") / TILE_SHINGLES).cast("int")))
    families = pieces.groupBy("family").agg((F.sum("mass") <= 2 * TILE_SHINGLES).alias("small"))
    large = pieces.join(families.where("not small"), "family").select("family", "band", "pieces")
    beside = lambda step, name: large.select("family", (F.col("band") + step).alias("band"), F.col("pieces").alias(name))
    own = F.expr("int(pmod(xxhash64(node), pieces))")
    within = F.expr("transform(sequence(0, pieces - 1), k -> xxhash64(family, band, band, least(k, own), greatest(k, own)))")
    above = F.expr("if(above is null, array(), transform(sequence(0, above - 1), k -> xxhash64(family, band, band + 1, own, k)))")
    below = F.expr("if(below is null, array(), transform(sequence(0, below - 1), k -> xxhash64(family, band - 1, band, k, own)))")
    return (members.join(large, ["family", "band"], "left")
            .join(beside(-1, "above"), ["family", "band"], "left").join(beside(1, "below"), ["family", "band"], "left")
            .withColumn("own", own)
            .select("node", F.when(F.col("pieces").isNull(), F.array(F.xxhash64("family")))
                    .otherwise(F.concat(within, above, below)).alias("tiles")))


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies each document belongs to.

    Words are separated by ASCII white space, with A-Z in lower case; a text of
    fewer words than a shingle is one shingle. Documents link when their sets of
    distinct shingles have a Jaccard index of at least ``percent`` hundredths.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id``, the smallest id reachable by links.
    Documents without words link with nothing and are their own component.
    Rows that share a ``doc_id`` return once each and count as one document. A
    missing id stays missing and is a component's smallest.
    """
    spark = documents.sparkSession
    share_code(spark)
    bands = Bands(percent)
    texts = documents.select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = ids(batch)
            for block in blocks(batch.column("text")):
                values, edges = shingle_sets(block, shingle_words)
                # Texts without words have no set; their id spreads them over the tasks.
                signs = [_sums(mix(values ^ np.uint64(salt)), edges[:-1], edges[1:]).view(np.int64) for salt in (0, 0x5851F42D4C957F2D)]
                signs[0] = np.where(np.diff(edges) > 0, signs[0], owners[block.rows])
                yield pa.record_batch([pa.array(owners[block.rows]), pa.array(np.diff(edges)), *map(pa.array, signs)],
                                      names=["node", "size", "a", "b"])

    measured = run_folder(spark, "near-duplicates")
    texts.mapInArrow(measure, "node long, size long, a long, b long").write.parquet(measured)
    measured = spark.read.parquet(measured)
    classes = measured.where("size > 0").groupBy("size", "a", "b").agg(F.min("node").alias("head"))

    def part_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column("text")):
            yield _part_keys(*shingle_sets(block, shingle_words), bands)[0]

    total = measured.agg(F.sum("size")).first()[0] or 0
    # A set of n shingles has about 2.5 n (100 - percent) / percent parts.
    bits = sketch.cell_bits(int(total * 2.5 * (100 - percent) / percent), 1)
    repeated = sketch.repeated_cells(texts, part_keys, bits)

    def shared_parts(batch: pa.RecordBatch) -> Iterator[Found]:
        owners = ids(batch)
        for block in blocks(batch.column("text")):
            keys, cuts, shared = _part_keys(*shingle_sets(block, shingle_words), bands)
            again = sketch.maybe_repeated(repeated.value, keys)
            enough = np.bincount(cuts[again], minlength=len(shared)) >= shared
            at = np.flatnonzero(again & enough[cuts])
            yield keys[at], np.zeros(len(at), np.uint32), owners[block.rows][cuts[at] // 2], np.zeros(len(at), np.int32)

    families = connected_components(later_occurrences(texts, shared_parts).select("doc_id", "first_id"))
    heads = classes.join(families, F.col("head") == F.col("node"), "left").select(
        F.col("head").alias("node"), F.coalesce("component", "head").alias("family"), "size")
    several = heads.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("family")
    edges = F.array(*map(F.lit, bands.edges.tolist()))
    members = heads.join(several, "family").withColumn("band", F.size(F.filter(edges, lambda x: x <= F.col("size"))))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch.column("tiles")
            for block in blocks(batch.column("text")):
                values, edges = shingle_sets(block, shingle_words)
                own = tiles.slice(block.row, len(edges) - 1)
                copies = np.repeat(np.arange(len(own)), pa.compute.list_value_length(own).to_numpy(zero_copy_only=False))
                sets = pa.array([values[edges[k]:edges[k + 1]].tobytes() for k in range(len(own))], pa.binary())
                yield pa.record_batch([own.flatten(), batch.column("node").slice(block.row, len(own)).take(pa.array(copies)),
                                       sets.take(pa.array(copies))], names=["tile", "node", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, owners, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                pairs = np.array(list(_tile_links(np.array(owners), sets, bands)), dtype=np.int64).reshape(-1, 2)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            for own, node, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if own != tile:
                    yield from links()
                    tile, owners, sets = own, [], []
                owners.append(node)
                sets.append(np.frombuffer(values.as_py(), dtype=np.uint64))
        yield from links()

    tiles = kept_aside(_tiles(members))
    searched = few_ids(tiles.select(F.col("node").alias("searched")))
    similar = (texts.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
               .join(searched, F.col("doc_id") == F.col("searched"), "left_semi")
               .join(tiles, F.col("doc_id") == F.col("node")).select("node", "text", "tiles")
               .mapInArrow(spread, "tile long, node long, shingles binary")
               .repartition(F.col("tile")).sortWithinPartitions("tile").mapInArrow(link, "a long, b long"))
    groups = connected_components(similar).withColumnRenamed("node", "member")
    heads = classes.join(groups, F.col("head") == F.col("member"), "left").select("size", "a", "b", F.coalesce("component", "head").alias("component"))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return (measured.join(heads, ["size", "a", "b"], "left")
            .select(known("node").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("component").isNull(), known("node")).otherwise(known("component")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the group of documents it links with, where shingles
    have three words and at least nine tenths of them are shared."""
    return similar_documents(read_table(spark, base_dir, "documents"), shingle_words=3, percent=90)
