"""The tree of shared beginnings of conversations.

Each turn is hashed together with all turns before it, so that equal digests mean
equal beginnings. A count-min sketch of these digests proves most beginnings to
belong to one conversation only. Everything below such a node belongs to that
conversation too and is returned without a shuffle; only beginnings that may be
shared are grouped exactly.

A node belongs to the conversation of smallest id that passes through it. Totals
over a subtree are then plain sums over the conversations that pass through its
top: each adds what it owns from there on. No node is sent to all its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.llm import sketch
from tenantlake.session import run_folder, share_code

#: Conversation ids that are joined into one text before they are hashed.
_ID_BLOCK = 1024
_PREFIXES = "conv_id long, depth int, parent binary, prefix binary, n_words long, is_last boolean"
_NO_ID = hashlib.sha256().hexdigest()


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the empty beginning of each conversation and one for each turn,
    from turns sorted by conversation and order. A row is held back until the next
    one is known, as only then it is clear whether it was the last."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent", pa.binary()),
                        ("prefix", pa.binary()), ("n_words", pa.int64()), ("is_last", pa.bool_())])
    rows = lambda found: pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
    held = None
    for batch in batches:
        found = []
        for conv_id, turn, n_words in zip(*(column.to_pylist() for column in batch.columns)):
            if held is None or held[0] != conv_id:
                if held:
                    found.append((*held, True))
                held = (conv_id, 0, None, bytes(16), 0)
            if turn is not None:
                found.append((*held, False))
                held = (conv_id, held[1] + 1, held[3], hashlib.blake2b(held[3] + turn, digest_size=16).digest(), n_words)
        if found:
            yield rows(found)
    if held:
        yield rows([(*held, True)])


def _keys(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8")[::2]


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each prefix's ids, from blocks of ids in ascending order."""
    prefix = digest = None
    for batch in batches:
        found = []
        for own, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
            if own == prefix:
                digest.update(b"," + ids.encode())
            else:
                if prefix:
                    found.append((prefix, digest.hexdigest()))
                prefix, digest = own, hashlib.sha256(ids.encode())
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["prefix", "ends_sha256"])
    if prefix:
        yield pa.record_batch([pa.array([prefix]), pa.array([digest.hexdigest()])], names=["prefix", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, as a node of a tree.

    ``turns`` has ``conv_id`` (integer), ``turn`` (their order, null first), ``role``
    and ``text``; other columns are ignored. A null role or text is an empty one.
    Turns of equal order are taken in a fixed one, and repeated rows are turns of
    their own. Rows without ``conv_id`` are in no conversation. ``conversations``
    names further ``conv_id``s, to count those without turns; repeats do no harm.

    Returns, for the textless root and each beginning: ``conv_id`` (the smallest of
    its members, which are the conversations that start with it), ``depth``
    (turns), ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (words of last turns that
    need no second pass at or below it when members share their work) and
    ``ends_sha256`` (digest of the ids of the members that end here). No
    conversations make no nodes.
    """
    spark = turns.sparkSession
    share_code(spark)
    folder = run_folder(spark, "prefix-tree")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The length tells where the role ends.
    digest = F.expr("substring(unhex(sha2(said, 256)), 1, 16)")
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.concat(F.length(role), F.lit(":"), role, text).alias("said"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"))
            .select("conv_id", F.lit(True).alias("is_turn"), "turn", digest.alias("digest"), "n_words"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    ordered = rows.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "digest")
    ordered.select("conv_id", "digest", "n_words").mapInArrow(_prefixes, _PREFIXES).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    repeated = sketch.repeated_cells(prefixes.select("prefix"), lambda batch: iter([_keys(batch.column(0))]), sketch.cell_bits(prefixes.count(), 1))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch.column("parent")
            single = ~sketch.maybe_repeated(repeated.value, _keys(parents.fill_null(bytes(16)))) & ~np.asarray(parents.is_null())
            yield batch.append_column("is_tail", pa.array(single))

    # Below a beginning of one conversation, everything is that conversation's own.
    judged_rows = prefixes.mapInArrow(judged, _PREFIXES + ", is_tail boolean")
    only = lambda value: F.lit(value).cast("long")
    tails = judged_rows.where("is_tail").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), only(1).alias("n_convs"),
        F.when(F.col("is_last"), only(0)).otherwise(only(1)).alias("n_children"), only(1).alias("n_leaves"), only(0).alias("saved_tokens"),
        F.when(F.col("is_last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_ID).alias("ends_sha256"))

    judged_rows.where("not is_tail").drop("parent", "is_tail").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # Written first, so that a beginning with very many members can be split in the join.
    (shared.groupBy("prefix").agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("members"), F.count_if("is_last").alias("ends"))
     .write.parquet(f"{folder}/nodes"))
    joined = shared.join(spark.read.parquet(f"{folder}/nodes"), "prefix")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    from_end = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = F.col("owner") == F.col("conv_id")
    # A conversation that goes on below its last row here owns what follows.
    steps = joined.select(
        "prefix", "conv_id", "depth", F.lead("owner").over(upwards).alias("parent"),
        F.coalesce(F.lag(owned).over(upwards), ~F.col("is_last")).cast("long").alias("children"),
        F.first(~F.col("is_last") | owned & (F.col("ends") == F.col("members"))).over(from_end).cast("long").alias("leaves"),
        F.sum(F.when(owned, (F.col("members") - 1) * F.col("n_words")).otherwise(0)).over(from_end).alias("saved"))
    nodes = steps.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = (shared.where("is_last").groupBy("prefix", F.floor(F.col("conv_id") / _ID_BLOCK).alias("block")).agg(ids.alias("ids"))
            .repartition(F.col("prefix")).sortWithinPartitions("prefix", "block").select("prefix", "ids")
            .mapInArrow(_id_digests, "prefix binary, ends_sha256 string"))
    return (nodes.join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ID)))
            .select(*tails.columns).union(tails))
