"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its byte n-grams, hashed into a fixed
number of buckets, and a linear softmax on that average gives the language. The
model is trained by stochastic gradient descent on a bounded sample of labelled
texts. A part of the sample is kept apart to calibrate the probabilities and to
set the one below which a text is rejected. For prediction, embeddings and output
layer are folded into one table with a row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.llm.text import LOWER, Block, blocks
from tenantlake.session import share_code
from tenantlake.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS, DIMENSIONS, GRAMS = 15, 16, (2, 3, 4)
#: Characters that a text is learned from, and texts that are learned from in all.
PIECE, MOST_TEXTS = 8192, 30_000
#: Texts of each language that a training pass shows at least.
SHOWN_TEXTS = 50
_BUCKETS = 1 << BUCKET_BITS
_LETTERS = LOWER.copy()
_LETTERS[:128][~np.isin(LOWER[:128], np.arange(97, 123))] = 0x20


def _subwords(block: Block) -> Iterator[np.ndarray]:
    """For every n-gram length, the bucket of the n-gram at each byte; n-grams
    that leave their text or hold two separators fall into one more bucket."""
    size = int(block.offsets[-1])
    data = _LETTERS[block.data]
    # Capitals of the Latin-1 letters, which follow the byte C3.
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[1:][capital] += 0x20
    left = np.repeat(block.offsets[1:], np.diff(block.offsets)) - np.arange(size)
    gap = data == 0x20
    gap = gap[:-1] & gap[1:]
    wide = data.astype(np.uint32)
    gram, bare = wide[:size], np.zeros(size, dtype=bool)
    for n in range(2, max(GRAMS) + 1):
        gram = gram | wide[n - 1:n - 1 + size] << np.uint32(8 * n - 8)
        bare = bare | gap[n - 2:n - 2 + size]
        if n in GRAMS:
            mixed = (gram ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            bucket = (mixed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)
            yield np.where(bare | (left < n), _BUCKETS, bucket)


def _averages(texts: list[str]) -> np.ndarray:
    """The share of every bucket in the subwords of each text."""
    result = np.zeros((len(texts), _BUCKETS), dtype=np.float32)
    for block in blocks(pa.array(texts, pa.large_string())):
        text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
        for bucket in _subwords(block):
            at = np.flatnonzero(bucket < _BUCKETS)
            counts = np.bincount(text[at] * _BUCKETS + bucket[at], minlength=(len(block.offsets) - 1) * _BUCKETS)
            result[block.rows] += counts.reshape(-1, _BUCKETS)
    return result / np.maximum(result.sum(1, keepdims=True), 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(1, keepdims=True))
    return weights / weights.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """``table[bucket]`` holds the score of every language for a subword."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def probabilities(self, block: Block) -> np.ndarray:
        """Calibrated probabilities of the languages for each text."""
        count = len(block.offsets) - 1
        scores, total = np.zeros((count, len(self.languages))), np.zeros(count)
        full = np.flatnonzero(np.diff(block.offsets))
        for bucket in _subwords(block) if len(full) else ():
            scores[full] += np.add.reduceat(self.table[bucket], block.offsets[full], axis=0, dtype=np.float64)
            total[full] += np.add.reduceat(bucket < _BUCKETS, block.offsets[full], dtype=np.int64)
        return _softmax(self.sharpness * (scores / np.maximum(total, 1)[:, None] + self.bias))


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5, kept: float = 0.995) -> LanguageModel:
    """Fit a model. Every text is also shown as a short piece, so that short
    texts are known too. A fifth of the texts calibrates: the sharpness of the
    probabilities has the best likelihood there, and the probability for
    rejection is passed by the share ``kept`` of the texts recognised rightly."""
    random = np.random.default_rng(11)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    # The texts of a language that has few are shown again and again.
    of = [np.flatnonzero(target == k) for k in range(len(languages))]
    again = np.concatenate([np.resize(own, max(0, SHOWN_TEXTS - len(own))) for own in of])
    texts, target = texts + [texts[k] for k in again], np.r_[target, target[again]]
    order = random.permutation(len(texts))
    apart, seen = order[:len(order) // 5], order[len(order) // 5:]
    embed = random.normal(0, 0.1, (_BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)

    def pieces(at: np.ndarray) -> tuple[list[str], np.ndarray]:
        short = []
        for k in at:
            words = texts[k].split()
            begin = int(random.integers(0, max(1, len(words) - 8)))
            short.append(" ".join(words[begin:begin + int(random.integers(3, 20))]))
        return [texts[k] for k in at] + short, np.r_[target[at], target[at]]

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs) * 20
        for k in range(0, len(seen), 64):
            shown, wanted = pieces(seen[k:k + 64])
            shares = _averages(shown)
            hidden = shares @ embed
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(wanted)), wanted] -= 1
            error /= len(wanted)
            back = error @ out.T
            out -= step * hidden.T @ error
            bias -= 0.05 * step * error.sum(0)
            used = np.flatnonzero(shares.any(0))
            embed[used] -= 50 * step * shares[:, used].T @ back
    table = np.vstack([embed @ out, np.zeros((1, len(languages)), np.float32)])
    model = LanguageModel(languages, table, bias, 1.0, 0.0)
    shown, wanted = pieces(apart)
    if shown:
        scores = np.vstack([_averages(shown[k:k + 256]) @ table[:-1] for k in range(0, len(shown), 256)]) + bias
        likelihood = lambda x: np.log(np.maximum(_softmax(x * scores)[np.arange(len(wanted)), wanted], 1e-12)).mean()
        model.sharpness = float(max(2.0 ** np.arange(-2, 4.5, 0.5), key=likelihood))
        sure = _softmax(model.sharpness * scores)
        right = sure.max(1)[sure.argmax(1) == wanted]
        model.least = float(min(0.5, np.quantile(right, 1 - kept))) if len(right) else 0.0
    return model


def sampled_texts(documents: DataFrame, texts_per_language: int) -> tuple[list[str], list[str]]:
    """Different labelled texts, about ``texts_per_language`` of every language and
    ``MOST_TEXTS`` of all. Of a text over ``PIECE`` characters, its middle stands for it."""
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - PIECE) / 2)).cast("int")
    labelled = documents.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("key"), F.substr("text", begin, F.lit(PIECE)).alias("text"))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not counts:
        return [], []
    wanted = max(1, min(texts_per_language, MOST_TEXTS // len(counts)))
    rates = F.create_map(*(F.lit(x) for language, count in counts.items() for x in (language, max(1, count // wanted))))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    rows = (labelled.where(F.pmod("key", rates[F.col("lang")]) == 0).dropDuplicates(["lang", "key"])
            .withColumn("place", place).where(F.col("place") <= 2 * wanted).select("text", "lang").toArrow())
    return rows["text"].to_pylist(), rows["lang"].to_pylist()


def language_column(documents: DataFrame, held_out: Column, texts_per_language: int = 600) -> Column:
    """Train a model and return what it says about the column ``text``: a struct
    of ``lang, score, rejected`` as ``identify_languages`` describes them."""
    share_code(documents.sparkSession)
    out = F.coalesce(held_out, F.lit(False))
    texts, labels = sampled_texts(documents.where(~out), texts_per_language)
    model = documents.sparkSession.sparkContext.broadcast(train(texts, labels) if texts else None)

    def predict(column: pa.Array) -> pa.Array:
        known = model.value
        names, scores = [], [np.zeros(0)]
        size = (1 << 22) // max(1, len(known.languages) if known else 1)
        for block in blocks(column, max(size, 1 << 16)):
            data = block.data[:-8]
            letter = _LETTERS[data] != 0x20
            among = lambda found: np.diff(np.r_[0, np.cumsum(found)][block.offsets]) > 0
            lettered = among(letter)
            for k in np.flatnonzero(lettered & ~among(letter & (data < 128))):
                lettered[k] = any(c.isalpha() for c in column[block.row + int(k)].as_py())
            if known is None:
                lettered[:] = False
                chances = np.zeros((len(lettered), 1))
            else:
                chances = known.probabilities(block)
            names.extend(known.languages[best] if has else UNKNOWN for best, has in zip(chances.argmax(1), lettered))
            scores.append(np.where(lettered, chances.max(1), 0.0))
        score = np.concatenate(scores)
        rejected = (score == 0) | (score < (known.least if known else 1.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                          names=["lang", "score", "rejected"])

    return F.arrow_udf(predict, "lang string, score double, rejected boolean")(F.col("text"))


def identify_languages(documents: DataFrame, held_out: Column, texts_per_language: int = 600) -> DataFrame:
    """The language of every whole text, by a model of the labelled others.

    Learns from ``text`` and ``lang`` of documents for which ``held_out`` is not
    true: about ``texts_per_language`` texts of every language. Predictions use
    nothing but the text. Returns all columns of the documents and ``lang_pred``
    (a learned language, or ``und`` for a text that is null or has no letter),
    ``score`` (its calibrated probability, 0 for ``und``) and ``rejected``: the
    probability is below what nearly all recognised texts reach, or there is no
    letter. Columns of these names are replaced. Without labelled texts every
    prediction is ``und``.
    """
    found = language_column(documents, held_out, texts_per_language)
    return (documents.select(F.struct("*").alias("document"), found.alias("found"))
            .select(*(F.col("document")[c].alias(c) for c in documents.columns if c not in ("lang_pred", "score", "rejected")),
                    F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents, by the
    CRC-32 of their id, is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return identify_languages(documents, held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
