"""Removal of passages that stand earlier in the corpus.

Windows of consecutive words are counted in a count-min sketch first. Each
window is counted by the least fingerprint of its eight-word runs, so that
neighbouring windows mostly share a key and the sketch stays small. A second
pass fingerprints only the windows that the sketch estimates repeated and finds
exactly which of them occurred before. The sketch never estimates too low, so
no repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm import sketch
from tenantlake.llm.occurrences import Found, later_occurrences
from tenantlake.llm.text import (NO_ID, Block, Words, blocks, find_words, ids, sliding,
                                 window_hashes, word_hashes)
from tenantlake.session import share_code
from tenantlake.sources.tables import read_table

_SHORT = 8
#: A window key is chosen about once in seven words, so once in this many bytes.
_BYTES_PER_KEY = 40


def _window_keys(hashes: np.ndarray, words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's key, whether it lies within one text, and the keys as
    often as they are chosen at different places."""
    short = min(_SHORT, window)
    grams, span = window_hashes(hashes, short), window - short + 1
    least = sliding(np.minimum, grams, span)
    within = words.left[:len(least)] >= window
    pad = np.zeros(span - 1, dtype=np.uint64)
    chosen = sliding(np.maximum, np.r_[pad, np.where(within, least, np.uint64(0)), pad], span)
    return least, within, grams[(chosen == grams) & (grams > 0)] if len(least) else grams[:0]


def _removed_words(words: Words, runs: pa.Array, block: Block, window: int) -> np.ndarray:
    """Whether each word of the block is covered by one of its text's runs."""
    part = runs.slice(block.row, len(words.first) - 1).fill_null([])
    counts = pa.compute.list_value_length(part).to_numpy(zero_copy_only=False)
    packed = part.flatten().to_numpy(zero_copy_only=False)
    begin = np.repeat(words.first[:-1], counts) + (packed >> 32)
    end = np.minimum(begin + (packed & 0xFFFFFFFF) + window - 1, np.repeat(words.first[1:], counts))
    begin = np.minimum(begin, end)
    change = np.bincount(begin, minlength=len(words.start) + 1) - np.bincount(end, minlength=len(words.start) + 1)
    return np.cumsum(change)[:-1] > 0


def joined_words(block: Block, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space: bytes and offsets."""
    kept = np.flatnonzero(keep)
    text = words.text[kept]
    more = np.zeros(len(kept), dtype=np.int64)
    more[:-1] = text[1:] == text[:-1]
    begin, end = words.start[kept], (words.start + words.length)[kept]
    data = block.data.copy()
    data[end[more > 0]] = 0x20
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[begin] = 1
    # A word that starts where the last one ended needs no edge.
    np.subtract.at(change, end + more, 1)
    taken = np.cumsum(change, dtype=np.int8)[:-1] > 0
    sizes = np.bincount(text, weights=end + more - begin, minlength=len(words.first) - 1).astype(np.int64)
    return data[taken], np.r_[0, np.cumsum(sizes)]


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the passages that occurred earlier.

    Words are separated by ASCII white space. A word goes if a window of
    ``window`` words that covers it also starts earlier: in a document of
    smaller id, or earlier in its own. Windows are judged on the input.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    ``doc_id, n_words, n_removed, kept_text`` (kept words joined by one space).
    A null text has no words. Rows that share a ``doc_id`` (or have none) count
    as one document: a position removed in one is removed in all, so exact
    copies of a row all keep what the first one keeps.
    """
    share_code(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def sketched(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column("text")):
            words = find_words(block)
            yield _window_keys(word_hashes(block.data, words), words, window)[2]

    repeated = sketch.repeated_cells(texts, sketched, sketch.cell_bits(size, _BYTES_PER_KEY))

    def windows(batch: pa.RecordBatch) -> Iterator[Found]:
        owners = ids(batch)
        for block in blocks(batch.column("text")):
            words = find_words(block)
            hashes = word_hashes(block.data, words)
            least, within, _ = _window_keys(hashes, words, window)
            at = np.flatnonzero(within)
            at = at[sketch.maybe_repeated(repeated.value, least[at])]
            text = words.text[at]
            yield (window_hashes(hashes, window)[at],
                   (window_hashes(hashes, window, 0x9FB21C651E98DF25)[at] >> np.uint64(32)).astype(np.uint32),
                   owners[block.rows][text], (at - words.first[text]).astype(np.int32))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words = find_words(block)
                gone = _removed_words(words, batch.column("runs"), block, window)
                data, offsets = joined_words(block, words, ~gone)
                total = np.r_[0, np.cumsum(gone)]
                yield pa.record_batch([
                    batch.column("doc_id").slice(block.row, len(words.first) - 1),
                    pa.array(words.counts.astype(np.int64)), pa.array(np.diff(total[words.first]).astype(np.int64)),
                    pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    runs = (later_occurrences(texts, windows)
            .groupBy(F.col("doc_id").alias("run_id"))
            .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")).alias("runs")))
    return (texts.withColumn("doc_id", F.col("doc_id").cast("long"))
            .join(runs, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("run_id"), "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of 20 words
    that stand earlier in the corpus, and the digest of what remains."""
    result = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
