"""Search for credentials in texts: known forms, and strings that look random.

Three patterns find assignments, access key ids and long hexadecimal strings. All
other long strings without blanks are put to a battery of tests, each for the
smallest encoding that holds the string: are its characters uniform over the
alphabet (chi-squared), do they change between the halves of the alphabet as
often as chance has it (runs), and does a character tell the next one (serial
correlation)?

Passing shows only that a string may be random, and short strings pass easily. So
each one also gets the chance, at most, that ordinary characters of the corpus
are so much closer to random ones. These chances shrink with length. False
discoveries are controlled over the whole corpus, apart for each length band.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm.text import Words, blocks, byte_set, find_words
from tenantlake.session import run_folder, share_code
from tenantlake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HINTS = (b"passw", b"secret", b"token", b"api")
_NO_HEX = ~byte_set((48, 57), (97, 102))
_NO_TOKEN = ~byte_set((43, 43), (45, 45), (47, 57), (61, 61), (65, 90), (95, 95), (97, 122))
_DIGITS, _SMALL, _LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from the smallest to the largest.
ENCODINGS = [a.encode() for a in (
    _DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _SMALL, _LARGE, _LARGE + "234567", _DIGITS + _SMALL, _DIGITS + _LARGE,
    _SMALL + _LARGE, _DIGITS + _SMALL + _LARGE, _DIGITS + _SMALL + _LARGE + "+/=", _DIGITS + _SMALL + _LARGE + "-_=",
    _DIGITS + _SMALL + _LARGE + "+/=-_")]
SHORTEST = 20
#: Lengths at which a new band of strings begins.
BANDS = (20, 32, 64, 128)
_TOP = 4000


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(text: bytes) -> tuple[int, float]:
    """The encoding of a string and the least of its three p-values for being
    uniformly random, corrected for their number."""
    encoding = next(k for k, alphabet in enumerate(ENCODINGS) if not text.strip(alphabet) and set(text) <= set(alphabet))
    alphabet = ENCODINGS[encoding]
    ranks = np.array([alphabet.index(c) for c in text], dtype=float)
    n, k = len(ranks), len(alphabet)
    counts = np.bincount(ranks.astype(int), minlength=k)
    spread = 2 / (9 * (k - 1))
    uniform = _tail((((counts ** 2).sum() * k / n - n) / (k - 1)) ** (1 / 3) / math.sqrt(spread) - (1 - spread) / math.sqrt(spread)) if n else 1.0
    high = ranks >= k / 2
    above = int(high.sum())
    mean = 1 + 2 * above * (n - above) / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = 2 * _tail(abs(1 + (high[1:] != high[:-1]).sum() - mean) / math.sqrt(variance)) if variance > 0 else 0.0
    centred = ranks - ranks.mean()
    power = (centred ** 2).sum()
    serial = 2 * _tail(abs((centred[1:] * centred[:-1]).sum() / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return encoding, min(1.0, 3 * min(uniform, runs, serial))


def _surprise(text: bytes, encoding: int, usual: np.ndarray) -> float:
    """At least so many powers of ten speak against ordinary characters: by
    Markov's inequality, a likelihood ratio of x has a chance of 1/x at most."""
    alphabet = np.frombuffer(ENCODINGS[encoding], np.uint8)
    share = usual[alphabet] / usual[alphabet].sum()
    ratio = np.zeros(256)
    ratio[alphabet] = -np.log10(share * len(alphabet))
    return max(0.0, float(ratio[np.frombuffer(text, np.uint8)].sum()))


def _character_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte occurs in the corpus, with letters of one case counted
    for both, as a word may be written in capitals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                total += np.bincount(block.data[:-8], minlength=256)
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(total)], names=["byte", "n"])

    result = np.ones(256)
    for byte, n in texts.select("text").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect():
        result[byte] += n
    result[65:91] = result[97:123] = result[65:91] + result[97:123]
    return result


def find_credentials(documents: DataFrame, discovery_rate: float = 0.01, least_random: float = 0.001) -> DataFrame:
    """The spans of every whole text that look like credentials.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    spans``: structs of ``start, kind, end`` in that order, where positions count
    characters, ends are exclusive and kinds number ``KINDS``. A string of at
    least 20 characters outside the known forms is ``random`` if the tests do not
    refute it at ``least_random`` and ordinary text hardly explains it; at most
    about ``discovery_rate`` of these are expected to be ordinary. A null text
    has no spans; repeated rows return once each.
    """
    spark = documents.sparkSession
    share_code(spark)
    texts = documents.select("doc_id", "text")
    usual = spark.sparkContext.broadcast(_character_counts(texts))

    def known(text: bytes) -> list[tuple[int, int, int]]:
        low = text.lower()
        spans = []
        if any(hint in low for hint in _HINTS):
            spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        if b"AKIA" in text:
            spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
        return spans

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                size, whole = len(block.offsets) - 1, block.data[:-8].tobytes()
                place = np.r_[0, np.cumsum(~byte_set((0x80, 0xBF))[block.data[:-8]])]
                found = [known(whole[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:])]

                def long_runs(words: Words, least: int) -> Iterator[tuple[int, int, int]]:
                    at = np.flatnonzero(words.length >= least)
                    text = np.searchsorted(words.first, at, "right") - 1
                    return zip(text.tolist(), (words.start[at] - block.offsets[text]).tolist(), words.length[at].tolist())

                for text, start, length in long_runs(find_words(block, _NO_HEX), 32):
                    found[text].append((start, 2, start + length))
                edges = np.zeros(len(block.data) + 1, dtype=np.int64)
                for offset, spans in zip(block.offsets.tolist(), found):
                    for begin, _, end in spans:
                        edges[offset + begin] += 1
                        edges[offset + end] -= 1
                covered = np.r_[0, np.cumsum(np.cumsum(edges) > 0)]
                others: list[list[dict]] = [[] for _ in range(size)]
                for text, start, length in long_runs(find_words(block, _NO_TOKEN), SHORTEST):
                    begin = int(block.offsets[text]) + start
                    if covered[begin] == covered[begin + length]:
                        string = whole[begin:begin + length]
                        encoding, chance = randomness(string)
                        surprise = _surprise(string, encoding, usual.value) if chance >= least_random else 0.0
                        others[text].append((start, 3, start + length, sum(length >= b for b in BANDS), min(_TOP, int(surprise * 20))))

                def placed(text: int, spans: list[tuple]) -> list[dict]:
                    at = lambda x: int(place[block.offsets[text] + x] - place[block.offsets[text]])
                    return [dict(zip(("start", "kind", "end", "band", "surprise"), (at(s[0]), s[1], at(s[2]), *s[3:]))) for s in sorted(spans)]

                span = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
                yield pa.record_batch([
                    batch.column("doc_id").slice(block.row, size),
                    pa.array([placed(k, s) for k, s in enumerate(found)], pa.list_(pa.struct(span))),
                    pa.array([placed(k, s) for k, s in enumerate(others)], pa.list_(pa.struct(span + [("band", pa.int32()), ("surprise", pa.int32())])))],
                    names=["doc_id", "known", "others"])

    span = "start: bigint, kind: int, end: bigint"
    path = run_folder(spark, "credentials")
    (texts.withColumn("doc_id", F.col("doc_id").cast("long"))
     .mapInArrow(scan, f"doc_id long, known array<struct<{span}>>, others array<struct<{span}, band: int, surprise: int>>").write.parquet(path))
    scanned = spark.read.parquet(path)
    seen = scanned.select(F.explode("others").alias("s")).groupBy("s.band", "s.surprise").count().collect()
    limits = []
    for band in range(1, len(BANDS) + 1):
        own = sorted(((s, n) for b, s, n in seen if b == band), reverse=True)
        total, passed, limit = sum(n for _, n in own), 0, _TOP + 1
        for surprise, n in own:
            passed += n
            if surprise and 10 ** (-surprise / 20) * total <= discovery_rate * passed:
                limit = surprise
        limits.append(limit)
    least = F.array(*map(F.lit, limits))
    random = F.transform(F.filter("others", lambda s: s["surprise"] >= F.element_at(least, s["band"])),
                         lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def credential_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credentials in every document: how many of each known form, the digest
    of those, and all spans as text."""
    found = find_credentials(read_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
