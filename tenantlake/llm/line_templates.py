"""Removal of lines that recur across documents with variable fields.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words. A second branch goes by their last words, for templates that begin
with a variable field; a line takes the branch that more documents share. Words with
a digit count as variable from the start. In a leaf,
every word has the number of documents that have it at its place. The words of a
line that most documents have are constant, up to the share that a template needs,
and all others are variable. Counts are compared only within a line, so the values
of a field stay variable however large the corpus is. A line's constant words and
their places are its template. A template that recurs in many documents is
boilerplate: its lines stay in the first document that has it and go from all
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

LEADING_WORDS = 3
#: Up to so many hashes of recurring lines (under 20 MB) go to every task.
BROADCAST_ROWS = 500_000
_BLANKS = r"[\\x20\\x09-\\x0D]+"
_VARIABLE = "<*>"
_LINES = "split(coalesce(text, ''), '\\n')"


def _words(line: str) -> str:
    """SQL for the words of a line, with those that hold a digit made variable.
    Most lines have no digit and no blank but the space, and are split without
    regular expressions."""
    rare = " or ".join(f"contains({line}, char({code}))" for code in (9, 11, 12, 13))
    words = f"array_remove(if({rare}, split({line}, '{_BLANKS}'), split({line}, ' ')), '')"
    return f"if({line} rlike '[0-9]', transform({words}, v -> if(v rlike '[0-9]', '{_VARIABLE}', v)), {words})"


def _recurring(lines: DataFrame, key: list[str], least: int) -> DataFrame:
    """Keys that at least so many documents have, with their number and the first
    of them. Lines are counted once for each document before they meet, so a line
    that stands everywhere is no burden. ``held_by`` is the number of documents
    that a row stands for."""
    return (lines.groupBy(*key, "doc_id").agg(F.max("held_by").alias("held_by"))
            .groupBy(*key).agg(F.sum("held_by").alias("documents"), F.min("doc_id").alias("first_id"))
            .where(F.col("documents") >= least))


def _kept(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a written table, which goes to every task if it is small."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    table = frame.sparkSession.read.parquet(path)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def recurring_lines(documents: DataFrame, least_documents: int, constant_share: float) -> DataFrame:
    """``doc_id, line`` (counted from 0) of all lines whose template an earlier
    document has and at least ``least_documents`` share."""
    parsed = lambda rest: (f"transform({_LINES}, l -> element_at(transform(array({_words('l')}), w -> if(size(w) = 0, null, "
                           f"struct(xxhash64(size(w), slice(w, 1, {LEADING_WORDS})) as leaf, xxhash64(-size(w), slice(w, -least(size(w), {LEADING_WORDS}), {LEADING_WORDS})) as tail, "
                           f"xxhash64(w) as words{rest}))), 1))")
    split = lambda rest="": documents.select("doc_id", F.posexplode(F.expr(parsed(rest))).alias("line", "h")).where("h is not null").select("doc_id", "line", "h.*")
    path = run_folder(documents.sparkSession, "lines")
    split().write.parquet(path)
    lines = documents.sparkSession.read.parquet(path)
    whole = _kept(_recurring(lines.withColumn("held_by", F.lit(1)), ["leaf", "words"], least_documents), "recurring-lines")
    exact = lines.join(whole, ["leaf", "words"]).where("doc_id > first_id").select("doc_id", "line")

    # Lines that recur only if some of their words may vary. Of those that recur as
    # they are, the one that stays stands for all documents that have it.
    remaining = lambda rows: (rows.join(whole, ["leaf", "words"], "left").where("first_id is null or doc_id = first_id")
                              .withColumn("held_by", F.coalesce("documents", F.lit(1))).drop("documents", "first_id"))
    branch = lambda key: _kept(_recurring(remaining(lines), [key], least_documents).select(key, F.col("documents").alias(f"in_{key}")), f"{key}-branches")
    shared = (split(", w as text").join(branch("leaf"), "leaf", "left").join(branch("tail"), "tail", "left")
              .where("in_leaf is not null or in_tail is not null"))
    words = (remaining(shared).withColumn("leaf", F.expr("if(coalesce(in_tail, 0) > coalesce(in_leaf, 0), tail, leaf)"))
             .select("doc_id", "line", "leaf", "words", "held_by", F.size("text").alias("n"), F.posexplode("text").alias("place", "word"))
             .where(F.col("word") != _VARIABLE))
    frequent = _recurring(words, ["leaf", "place", "word"], least_documents).drop("first_id")
    needed = F.ceil(constant_share * F.col("n")).cast("int")
    templates = (words.join(frequent, ["leaf", "place", "word"]).groupBy("doc_id", "line", "leaf", "words", "n", "held_by")
                 .agg(F.collect_set(F.struct("documents", "place", F.xxhash64("word").alias("word"))).alias("found"))
                 .where(F.size("found") >= needed)
                 .withColumn("least", F.element_at(F.sort_array("found.documents", asc=False), F.greatest(needed, F.lit(1))))
                 .select("doc_id", "line", "leaf", "held_by", F.expr(
                     "xxhash64(array_sort(transform(filter(found, w -> w.documents >= least), w -> struct(w.place, w.word))))").alias("template")))
    general = templates.join(_recurring(templates, ["leaf", "template"], least_documents), ["leaf", "template"])
    return exact.union(general.where("doc_id > first_id").select("doc_id", "line"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = 10, constant_share: float = 0.7) -> DataFrame:
    """Documents without the lines whose template recurs across the corpus.

    A template recurs if at least ``least_documents`` documents have it; it must
    have ``constant_share`` of its words constant. The document of the smallest id
    keeps its lines. Lines end with a newline and words are separated by ASCII
    white space; lines without words stay as they are.

    Takes ``doc_id`` (integer) and ``text``. Returns all columns of the documents
    with the remaining ``text``. A null text stays null. Rows that share a
    ``doc_id`` count as one document, and a line dropped from one is dropped from
    all; rows without an id are returned unchanged.
    """
    dropped = (recurring_lines(documents.select("doc_id", "text").where("doc_id is not null"), least_documents, constant_share)
               .groupBy("doc_id").agg(F.collect_set("line").alias("lines")).select(F.struct("doc_id", "lines").alias("dropped")))
    kept = F.expr("if(dropped is null, document.text, array_join(filter("
                  + _LINES.replace("text", "document.text") + ", (l, i) -> not array_contains(dropped.lines, i)), '\\n'))")
    return (documents.select(F.struct("*").alias("document"))
            .join(dropped, F.col("document.doc_id") == F.col("dropped.doc_id"), "left")
            .select(*(kept.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns)))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the text that remains when lines go whose template at
    least ten documents share."""
    return drop_recurring_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
