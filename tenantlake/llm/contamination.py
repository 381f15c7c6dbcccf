"""Benchmark passages in training documents, found by winnowing.

Of every ten consecutive words, the four-word run with the least hash is kept as
a fingerprint, for documents and benchmark items alike. Any ten words that both
share therefore have a fingerprint in common, at the same place in them. Equal
fingerprints are joined and extended word by word; what reaches ten words is a
hit. Items under ten words have too few fingerprints for that and are looked up
whole, at every place of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators.tables import few_ids, kept_aside
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

WINDOW, GRAM = 10, 4
#: Up to so many fingerprints of the benchmark (about 100 MB) go to every task.
BROADCAST_ROWS = 500_000
_BREAKS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_CAPITALS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = f"array_remove(split(translate(coalesce(text, ''), {_CAPITALS}), '{_BREAKS}'), '')"
#: As above, but other capitals become small too. Faster, and good enough to find
#: candidates: words that are equal above are equal here. The small form of a Greek
#: capital sigma depends on what follows the word, so both forms are taken as one.
_LOOSE_WORDS = f"array_remove(split(translate(lower(coalesce(text, '')), 'ς', 'σ'), '{_BREAKS}'), '')"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` in which ``name`` stands for ``value``, evaluated once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _grams(length: int) -> str:
    """All runs of ``length`` words of ``w``: 33 bits of hash over 31 of position."""
    words = ", ".join(f"w[i + {k}]" for k in range(length))
    return (f"if(size(w) >= {length}, transform(sequence(0, size(w) - {length}), "
            f"i -> shiftleft(shiftright(xxhash64({length}, {words}), 31), 31) | bigint(i)), array())")


def _fingerprints(short: list[int]) -> Column:
    """The fingerprints of ``text``, with all runs of the lengths in ``short``."""
    least = f"transform(sequence(1, size(g) - {WINDOW - GRAM}), i -> array_min(slice(g, i, {WINDOW - GRAM + 1})))"
    kept = _let("g", _grams(GRAM), f"if(size(g) > {WINDOW - GRAM}, array_distinct({least}), array())")
    return F.expr(_let("w", _LOOSE_WORDS, f"concat({', '.join([kept, *map(_grams, short)])})"))


def _split(packed: Column) -> list[Column]:
    return [F.shiftright(packed, 31).alias("hash"), packed.bitwiseAND(2 ** 31 - 1).cast("int").alias("at")]


def _anchors(items: DataFrame) -> DataFrame:
    """Each fingerprint of the benchmark with the words around it, as far as a
    window that holds it can reach, and the items in which it stands so."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), F.expr(_WORDS).alias("words"), "text").where("size(words) > 0")
    long = words.where(F.size("words") >= WINDOW).select("item_id", "words", F.lit(GRAM).alias("n"), F.lit(WINDOW).alias("need"), F.explode(_fingerprints([])).alias("f"))
    short = words.where(F.size("words") < WINDOW).select(
        "item_id", "words", F.size("words").alias("n"), F.size("words").alias("need"),
        F.expr(_let("w", _LOOSE_WORDS, "case size(w) " + " ".join(f"when {k} then {_grams(k)}[0]" for k in range(1, WINDOW)) + " end")).alias("f"))
    reach = WINDOW - GRAM
    return (long.union(short).select("item_id", "words", "n", "need", *_split(F.col("f")))
            .select("item_id", "hash", "need", F.expr("slice(words, at + 1, n)").alias("gram"),
                    F.expr(f"reverse(slice(words, greatest(at - {reach}, 0) + 1, least(at, {reach})))").alias("before"),
                    F.expr(f"if(need = {WINDOW}, slice(words, at + n + 1, {reach}), array())").alias("after"))
            .groupBy("hash", "need", "gram", "before", "after").agg(F.collect_set("item_id").alias("items")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The words of every document that lie in passages of benchmark items.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. A passage is ten consecutive words of an item,
    or a whole item of fewer.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns ``doc_id, n_words, spans`` (structs of ``start, end, items``: words
    from ``start`` to before ``end`` stand in these items; spans may overlap),
    one row for each document. A null text has no words, and an item without
    words is nowhere.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "benchmark-fingerprints")
    _anchors(benchmark).write.parquet(path)
    anchors = spark.read.parquet(path)
    short = [r[0] for r in anchors.where(F.col("need") < WINDOW).select("need").distinct().collect()]
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)
    hits = kept_aside(
            documents.select("doc_id", F.explode(_fingerprints(sorted(short))).alias("f")).select("doc_id", *_split(F.col("f")))
            .join(anchors, "hash")
            .groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("at", "need", "gram", "before", "after", "items")).alias("hits")))
    equal = lambda a, b: f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), size({a}), size({b})"
    same = lambda a, b: _let("p", f"struct({equal(a, b)})", "if(p.col1 = 0, greatest(p.col2, p.col3), int(p.col1) - 1)")
    reach = WINDOW - GRAM
    left = same(f"reverse(slice(w, greatest(h.at - {reach}, 0) + 1, least(h.at, {reach})))", "h.before")
    right = same("slice(w, h.at + size(h.gram) + 1, size(h.after))", "h.after")
    spans = (f"filter(transform(hits, h -> if(slice(w, h.at + 1, size(h.gram)) = h.gram, struct(h.at - {left} as start, "
             f"h.at + size(h.gram) + {right} as end, h.items as items, h.need as need), null)), s -> s.end - s.start >= s.need)")
    found = F.expr(_let("w", _WORDS, f"struct(size(w) as n_words, if(hits is null, null, {spans}) as spans)"))
    # Texts without a hit stay where they are.
    texts, same_id = documents.select("doc_id", "text"), F.col("doc_id").eqNullSafe(F.col("hit_id"))
    hit_ids = few_ids(hits.select("hit_id"))
    without = texts.join(hit_ids, same_id, "left_anti").withColumn("hits", F.lit(None).cast(hits.schema["hits"].dataType))
    return (texts.join(hit_ids, same_id, "left_semi").join(hits, same_id).select("doc_id", "text", "hits").union(without)
            .select("doc_id", found.alias("found"))
            .select("doc_id", F.col("found.n_words").cast("long").alias("n_words"),
                    F.expr("transform(coalesce(found.spans, array()), s -> struct(s.start, s.end, s.items))").alias("spans")))


def hit_words(spans: str = "spans") -> Column:
    """How many words the spans cover together."""
    return F.expr(f"bigint(size(array_distinct(flatten(transform({spans}, s -> sequence(s.start, s.end - 1))))))")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many words it shares with benchmark items, in
    passages of ten, and with which items."""
    found = benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    items = F.expr("array_sort(array_distinct(flatten(transform(spans, s -> s.items))))")
    return (found.select("doc_id", "n_words", hit_words().alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
