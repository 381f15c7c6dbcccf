"""Quality rules for texts: repetition counts and distribution divergence.

For every language, the corpus gives a reference: how its characters spread over
classes and its words over a fixed number of bins, the fullest of which hold the
common words. A document is compared with the references by Jensen-Shannon
divergence, and fails when even the nearest one is far from it. Short texts vary
by chance alone, so the divergence that chance explains at a text's length is
taken off, and texts below a minimum length are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm.text import LOWER, SPACE, Block, Words, blocks, byte_set, find_words, mix, window_hashes, word_hashes
from tenantlake.session import share_code
from tenantlake.sources.tables import read_table

BINS = 1 << 14
COMMON = 60
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUES = byte_set((0x80, 0xBF))
#: Classes of characters: small letters, capitals, digits, white space, sentence
#: marks, other ASCII, and all beyond ASCII.
_CLASSES = np.full(256, 5)
for _class, _bytes in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\v\f", ".,;:'\"?()-")):
    _CLASSES[np.frombuffer(_bytes.encode(), np.uint8)] = _class
_CLASSES[128:] = 6
KINDS = 7


def character_classes(block: Block) -> np.ndarray:
    """Characters of each class in every text."""
    size, count = int(block.offsets[-1]), len(block.offsets) - 1
    data = block.data[:size]
    text = np.repeat(np.arange(count), np.diff(block.offsets))
    whole = ~_CONTINUES[data]
    return np.bincount((text * KINDS + _CLASSES[data])[whole], minlength=count * KINDS).reshape(-1, KINDS)


def word_bins(block: Block, words: Words) -> np.ndarray:
    """The bin of every word, apart from its case and marks around it."""
    data = LOWER[block.data]
    marks = ~byte_set((48, 57), (97, 122), (128, 255))
    last = np.maximum(words.start + words.length - 1, 0)
    bare = Words(words.start, np.maximum(words.length - marks[data[last]], 1), words.first)
    return (word_hashes(data, bare) >> np.uint64(50)).astype(np.int64)


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values that may repeat within their owner: which occur at least twice
    there, and which are not the first."""
    keys = mix(values ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    often[order], again[order] = same[1:] | same[:-1], same[:-1]
    return often, again


def repeated_words(words: Words, hashes: np.ndarray, window: int = 5) -> np.ndarray:
    """Per text, the words in windows that occur twice or more in it."""
    values = window_hashes(hashes, window)
    at = np.flatnonzero(words.left[:len(values)] >= window)
    begin = at[_repeats(words.text[at], values[at])[0]]
    change = np.bincount(begin, minlength=len(hashes) + window + 1)
    change[window:] -= np.bincount(begin, minlength=len(hashes) + window + 1)[:-window]
    covered = np.r_[0, np.cumsum(np.cumsum(change)[:len(hashes)] > 0)]
    return np.diff(covered[words.first])


def repeated_lines(block: Block, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = find_words(block, byte_set((10, 10)))
    filled = np.searchsorted(words.start, lines.start + lines.length) > np.searchsorted(words.start, lines.start)
    text, hashes = lines.text[filled], word_hashes(block.data, lines)[filled]
    return np.bincount(text[_repeats(text, hashes)[1]], minlength=len(lines.first) - 1)


def divergence(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row of counts from a
    distribution, less what is expected by chance for the row's total."""
    total = np.maximum(found.sum(1, keepdims=True), 1)
    shares = found / total
    middle = (shares + reference) / 2
    bits = lambda p: np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)
    return (bits(shares) + bits(np.broadcast_to(reference, shares.shape))) / 2 - (len(reference) - 1) / (8 * np.log(2) * total[:, 0])


@dataclass
class Reference:
    """Of one language: shares of the character classes, the common word bins,
    and their shares, followed by the share of all other words."""

    classes: np.ndarray
    bins: np.ndarray
    words: np.ndarray


def language_references(documents: DataFrame) -> dict[str, Reference]:
    """The reference of every language in ``lang``, from all its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for block in blocks(batch.column("text")):
                words, own = find_words(block), names[block.rows]
                classes, bins, text = character_classes(block), word_bins(block, words), words.text
                for name in set(own):
                    mine = own == name
                    part = totals.setdefault(name, np.zeros(KINDS + BINS, np.int64))
                    part[:KINDS] += classes[mine].sum(0)
                    part[KINDS:] += np.bincount(bins[mine[text]], minlength=BINS)
        for name, part in totals.items():
            at = np.flatnonzero(part)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(part[at])], names=["lang", "slot", "n"])

    counts = (documents.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, slot long, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    kept = (counts.where(F.col("slot") < KINDS)
            .union(counts.where(F.col("slot") >= KINDS).groupBy("lang").agg(F.lit(-1).cast("long"), F.sum("n")))
            .union(counts.where(F.col("slot") >= KINDS).groupBy("lang").agg(F.explode(F.expr(f"slice(reverse(array_sort(collect_list(struct(n, slot)))), 1, {COMMON})")).alias("top")).select("lang", "top.slot", "top.n")))
    found: dict[str, dict[int, int]] = {}
    for name, slot, n in kept.collect():
        found.setdefault(name, {})[slot] = n
    result = {}
    for name, slots in found.items():
        classes = np.array([slots.get(k, 0) for k in range(KINDS)], dtype=float)
        bins = np.array(sorted(k for k in slots if k >= KINDS), dtype=np.int64)
        words = np.array([slots[k] for k in bins] + [slots.get(-1, 0) - sum(slots[k] for k in bins)], dtype=float)
        if classes.sum() and words.sum():
            result[name] = Reference(classes / classes.sum(), bins - KINDS, words / words.sum())
    return result


def judge_quality(documents: DataFrame, least_words: int = 30, character_limit: float = 0.08, word_limit: float = 0.08) -> DataFrame:
    """Repetition counts of every whole text and whether it is kept.

    Words are separated by ASCII white space. A text fails the base rules with
    fewer than 10 words, or with more than a fifth of its words in windows of
    five that repeat. Of the others, a text of ``least_words`` or more fails if
    its characters or its words diverge from every language's reference by more
    than the limits (in bits); for words, two standard deviations of chance at
    the text's length are allowed besides.

    Takes ``doc_id``, ``text`` and ``lang`` (of which the references are made).
    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept`` and the two divergences from the nearest
    references, which are null where no language is known or the text has no
    word. A null text has no words and fails.
    """
    share_code(documents.sparkSession)
    references = documents.sparkSession.sparkContext.broadcast(list(language_references(documents).values()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                size, words = len(block.offsets) - 1, find_words(block)
                data, n = block.data[:-8], words.counts
                total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][block.offsets])
                repeats = repeated_words(words, word_hashes(block.data, words))
                failed = (n < 10) | (100 * repeats > 20 * n)
                near = np.full((2, size), np.inf)
                classes, bins, text = character_classes(block), word_bins(block, words), words.text
                for reference in references.value:
                    slot = np.full(BINS, len(reference.bins))
                    slot[reference.bins] = np.arange(len(reference.bins))
                    width = len(reference.words)
                    common = np.bincount(text * width + slot[bins], minlength=size * width).reshape(-1, width)
                    near = np.minimum(near, [divergence(classes, reference.classes), divergence(common, reference.words)])
                chance = 2 * np.sqrt(2 * COMMON) / (8 * np.log(2) * np.maximum(n, 1))
                far = (n >= least_words) & np.isfinite(near[0]) & ((near[0] > character_limit) | (near[1] > word_limit + chance))
                blank = (n == 0) | ~np.isfinite(near[0])
                numbers = (n, total(~SPACE[data] & ~_CONTINUES[data]), total(_SYMBOL[data]), repeated_lines(block, words), repeats)
                yield pa.record_batch([batch.column("doc_id").slice(block.row, size), *(pa.array(x.astype(np.int64)) for x in numbers),
                                       pa.array(failed), pa.array(~failed & ~far), *(pa.array(x, mask=blank) for x in near)],
                                      names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "character_divergence", "word_divergence"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, character_divergence double, word_divergence double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts of every document and the verdict of the quality rules."""
    return judge_quality(read_table(spark, base_dir, "documents"))
