"""A hidden Markov language model of word sequences.

Hidden states emit word classes: each of the most frequent words is a class of
its own, and all other words fall into classes by how they begin and end. Within
its class a word has the probability that its count in the training texts gives
it. So the sequence model stays small while the vocabulary grows with the corpus.

Word counts and the Baum-Welch counts of every pass cover all training texts and
are summed across partitions. The scaled forward recursion then gives the exact
likelihood of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm.text import LOWER, NO_ID, Block, blocks, find_words, ids, mix, word_hashes
from tenantlake.session import run_folder, share_code
from tenantlake.sources.tables import read_table

#: A word's key holds its affix class in the upper bits and its fingerprint below.
AFFIX_BITS = 13
_AFFIXES = 1 << AFFIX_BITS
_SHIFT = np.uint64(64 - AFFIX_BITS)
#: The token after the last word of each text.
END = np.uint64(2 ** 64 - 1)
#: Frequent words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 1 << 18
_SEGMENT, _BATCH = 64, 2048


def token_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words of a block, each text followed by ``END``, and
    where each text begins."""
    data = LOWER[block.data]
    words = find_words(block)
    last = words.start + words.length - 1
    affix = (data[words.start].astype(np.uint64) | data[np.minimum(words.start + 1, last)].astype(np.uint64) << np.uint64(8)
             | data[np.maximum(last - 1, words.start)].astype(np.uint64) << np.uint64(16) | data[last].astype(np.uint64) << np.uint64(24))
    # The last affix class is left to END.
    affix = mix(affix) % np.uint64(_AFFIXES - 1)
    first = words.first + np.arange(len(words.first))
    keys = np.full(first[-1], END)
    keys[np.arange(len(words.start)) + words.text] = affix << _SHIFT | word_hashes(data, words) >> np.uint64(AFFIX_BITS)
    return keys, first


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        keys = np.sort(keys)
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        return keys[at], np.diff(np.r_[at, len(keys)])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the texts whose ``training`` is true, and in
    all: ``key, trained, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {True: [], False: []}

        def merged(flag: bool) -> tuple[np.ndarray, np.ndarray]:
            return _counted(*(np.concatenate(x) for x in zip(*held[flag])))

        def rows(flag: bool) -> pa.RecordBatch:
            keys, n = merged(flag)
            return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n if flag else np.zeros_like(n)), pa.array(n)], names=["key", "trained", "n"])

        for batch in batches:
            training = batch.column("training").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                keys, first = token_keys(block)
                mine = np.repeat(training[block.rows].astype(bool), np.diff(first))
                for flag in held:
                    held[flag].append(_counted(keys[mine == flag]))
                    if sum(len(x[0]) for x in held[flag]) > 1 << 21:
                        held[flag] = [merged(flag)]
                        if len(held[flag][0][0]) > 1 << 20:
                            yield rows(flag)
                            held[flag] = []
        for flag in held:
            if held[flag]:
                yield rows(flag)

    return (texts.mapInArrow(count, "key long, trained long, n long")
            .groupBy("key").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts of the frequent words in key order, the class of each (frequent
    words with a class of their own come first in class order), the sizes of the
    classes, and the totals of the training tokens."""

    keys: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int

    @property
    def end_class(self) -> int:
        return len(self.class_tokens) - 1

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's place among the frequent words, whether it is one, and its class."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        held = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        affix = (keys >> _SHIFT).astype(np.int64)
        return at, held, np.where(held, self.own_class[at], affix) if len(self.keys) else affix


def read_vocabulary(counts: DataFrame, own_classes: int) -> Vocabulary:
    affix = F.shiftrightunsigned("key", 64 - AFFIX_BITS)
    sizes = counts.where("trained > 0").groupBy(affix.alias("affix")).agg(
        F.sum("trained").alias("tokens"), F.count(F.lit(1)).alias("words")).toArrow()
    tokens, words = np.zeros(_AFFIXES + own_classes, np.int64), np.zeros(_AFFIXES + own_classes, np.int64)
    at = sizes["affix"].to_numpy()
    tokens[at], words[at] = sizes["tokens"].to_numpy(), sizes["words"].to_numpy()
    total, distinct = int(tokens.sum()), int(words.sum())
    top = counts.orderBy(F.desc("n"), "key").limit(HELD_WORDS).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    trained = top["trained"].to_numpy()
    own = (keys >> _SHIFT).astype(np.int64)
    alone = np.flatnonzero((trained > 0) & (keys != END))[:own_classes]
    tokens -= np.bincount(own[alone], trained[alone], minlength=len(tokens)).astype(np.int64)
    words -= np.bincount(own[alone], minlength=len(words))
    own[alone] = _AFFIXES + np.arange(len(alone)) - 1
    tokens[own[alone]], words[own[alone]] = trained[alone], 1
    # The class of END goes last.
    end = (keys == END)
    own[end] = len(tokens) - 1
    tokens[_AFFIXES - 1 + own_classes], words[_AFFIXES - 1 + own_classes] = trained[end].sum(), 1
    order = np.argsort(keys)
    return Vocabulary(keys[order], trained[order], own[order], tokens, words, total, distinct)


@dataclass
class Model:
    """Start, transition and class emission (class by state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def estimated(start: np.ndarray, move: np.ndarray, emit: np.ndarray, classes: np.ndarray, weight: float = 2000.0) -> "Model":
        """Probabilities from expected counts, smoothed toward uniform moves and
        the ``classes`` frequencies of all states together."""
        return Model((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(1, keepdims=True),
                     (emit + weight * classes[:, None]) / (emit.sum(0) + weight))

    def expected(self, sequences: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of equally long class ``sequences``. After the class
        ``end`` another text starts."""
        size, length = sequences.shape
        states = len(self.start)
        shown = self.emit[sequences.T]
        restart = [np.flatnonzero(sequences[:, t] == end) for t in range(length)]
        ahead = np.empty((length, size, states))
        ahead[0] = self.start * shown[0]
        ahead[0] /= ahead[0].sum(1, keepdims=True)
        for t in range(1, length):
            step = ahead[t - 1] @ self.move
            step[restart[t - 1]] = self.start
            step *= shown[t]
            step /= step.sum(1, keepdims=True)
            ahead[t] = step
        start, move = np.zeros(states), np.zeros((states, states))
        behind = np.ones((size, states))
        for t in range(length - 1, -1, -1):
            weight = ahead[t] * behind
            weight /= weight.sum(1, keepdims=True)
            if t == 0:
                start += weight.sum(0)
            else:
                after = shown[t] * behind
                fresh = restart[t - 1]
                start += weight[fresh].sum(0)
                back = after @ self.move.T
                back[fresh] = 1.0
                norm = (ahead[t - 1] * back).sum(1, keepdims=True)
                pairs = after / norm
                pairs[fresh] = 0.0
                move += ahead[t - 1].T @ pairs
                behind = back / back.sum(1, keepdims=True)
            ahead[t] = weight
        emit = np.empty_like(self.emit)
        flat = sequences.T.ravel()
        for k in range(states):
            emit[:, k] = np.bincount(flat, ahead[:, :, k].ravel(), minlength=len(emit))
        return start, move * self.move, emit

    def log_likelihoods(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each text's class sequence; text
        ``i`` has the classes from ``first[i]`` to ``first[i + 1]``."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begin, active = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        logs = np.zeros(len(order))
        ahead = self.start * self.emit[classes[begin]] if len(order) else np.zeros((0, len(self.start)))
        for t, n in enumerate(active[1:], 1):
            if t % 8 == 0 or n < len(ahead):
                scale = ahead.sum(1)
                logs[:len(ahead)] += np.log(scale)
                ahead = ahead[:n] / scale[:n, None]
            ahead = ahead @ self.move
            ahead *= self.emit[classes[begin[:n] + t]]
        logs[:len(ahead)] += np.log(ahead.sum(1))
        result = np.empty_like(logs)
        result[order] = logs
        return result


def _segments(classes: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The stream of classes cut into rows of equal length; what is left at its
    end comes as one short row."""
    rest = np.zeros(0, dtype=np.int64)
    for found in classes:
        rest = np.r_[rest, found]
        whole = len(rest) // (_SEGMENT * _BATCH) * _SEGMENT * _BATCH
        for k in range(0, whole, _SEGMENT * _BATCH):
            yield rest[k:k + _SEGMENT * _BATCH].reshape(_BATCH, _SEGMENT)
        rest = rest[whole:]
    whole = len(rest) // _SEGMENT * _SEGMENT
    if whole:
        yield rest[:whole].reshape(-1, _SEGMENT)
    if len(rest) > whole:
        yield rest[whole:].reshape(1, -1)


def _first_model(sample: DataFrame, vocabulary: Vocabulary, states: int, passes: int) -> Model:
    """A starting point for the passes over the corpus, from a few texts."""
    column = sample.select("text").toArrow()["text"].combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.array([], pa.string())
    found = [vocabulary.look_up(token_keys(block)[0])[2] for block in blocks(column)]
    shares = (vocabulary.class_tokens + 1) / (vocabulary.class_tokens + 1).sum()
    random = np.random.default_rng(7)
    noise = shares[:, None] * random.uniform(0.2, 1.8, (len(shares), states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.02 / max(states - 1, 1)) + np.eye(states) * (0.98 - 0.02 / max(states - 1, 1)), noise / noise.sum(0))
    for _ in range(passes if found else 0):
        total = [sum(x) for x in zip(*(model.expected(s, vocabulary.end_class) for s in _segments(iter(found))))]
        model = Model.estimated(*total, shares, 200.0)
    return model


def score_texts(documents: DataFrame, held_out: Column, states: int = 8, passes: int = 2,
                own_classes: int = 4096, sample_texts: int = 1500) -> DataFrame:
    """The log10 probability of every text under a model of the other texts.

    Words are separated by ASCII white space, with A-Z in lower case; each text
    ends with one more token. The model learns from the documents for which
    ``held_out`` is not true: word counts and ``passes`` rounds of Baum-Welch
    cover all of them. Only its starting point comes from about ``sample_texts``
    texts of at most 64 KB.

    Takes ``doc_id`` (integer) and ``text``; other columns may be used by
    ``held_out``. Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens, base_score`` (each token alone, by its count plus
    one) and ``score``. A null text is an empty one; repeated rows return as
    often as they occur. Without training texts every word is unknown.
    """
    spark = documents.sparkSession
    share_code(spark)
    context = spark.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             (~F.coalesce(held_out, F.lit(False))).alias("training"))
    path = run_folder(spark, "word-counts")
    count_words(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    vocabulary = read_vocabulary(counts, own_classes)
    learned = texts.where("training")
    rate = max(1, int(vocabulary.class_tokens[-1]) // sample_texts)
    sample = learned.where(f"pmod(xxhash64(doc_id, 1), {rate}) = 0 and octet_length(text) <= 65536").limit(2 * sample_texts)
    model = _first_model(sample, vocabulary, states, 15)
    shares = (vocabulary.class_tokens + 1) / (vocabulary.class_tokens + 1).sum()
    known = context.broadcast(vocabulary)

    for _ in range(passes):
        current = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = (known.value.look_up(token_keys(block)[0])[2] for batch in batches for block in blocks(batch.column("text")))
            total = None
            for sequences in _segments(found):
                part = current.value.expected(sequences, known.value.end_class)
                total = part if total is None else tuple(x + y for x, y in zip(total, part))
            if total:
                flat = np.concatenate([x.ravel() for x in total])
                at = np.flatnonzero(flat)
                yield pa.record_batch([pa.array(at), pa.array(flat[at])], names=["slot", "amount"])

        sums = learned.mapInArrow(expect, "slot long, amount double").groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
        flat = np.zeros(states + states * states + states * len(shares))
        flat[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
        model = Model.estimated(flat[:states], flat[states:states + states ** 2].reshape(states, states),
                                flat[states + states ** 2:].reshape(-1, states), shares)

    final = context.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        # Of a class, one share is left for all words that training did not show.
        spread = np.log10(words.class_tokens + words.class_words + 1.0)
        spread[_AFFIXES - 1:] = np.log10(words.class_tokens[_AFFIXES - 1:] + 1.0)
        gain = np.log10(words.counts + 1.0)
        for batch in batches:
            owners, training = ids(batch), batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
            parts = []
            for block in blocks(batch.column("text")):
                keys, first = token_keys(block)
                at, held, classes = words.look_up(keys)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                size = len(first) - 1
                add = np.where(held, gain[at], 0.0) if len(gain) else np.zeros(len(keys))
                sign = np.add.reduceat(mix(keys + np.arange(len(keys), dtype=np.uint64) - first[text].astype(np.uint64)), first[:-1]).view(np.int64)
                parts.append((classes, np.diff(first), np.bincount(text, held & (words.counts[at] > 0) if len(gain) else None, minlength=size) if len(gain) else np.zeros(size),
                              np.bincount(text, add, minlength=size), np.bincount(text, add - spread[classes], minlength=size), sign))
                rare = np.flatnonzero(~held)
                own = text[rare]
                yield rows(owners[block.rows][own], sign[own], training[block.rows][own], keys[rare].view(np.int64), np.ones(len(rare), np.int64))
            if parts:
                classes, lengths, seen, base, own, sign = (np.concatenate(x) for x in zip(*parts))
                own = own + final.value.log_likelihoods(classes, np.r_[0, np.cumsum(lengths)]) / np.log(10)
                yield rows(owners, sign, training, mix(sign.view(np.uint64)).view(np.int64), np.zeros(len(sign), np.int64), lengths, seen, base, own)

    def rows(owner, sign, training, key, n, lengths=None, seen=None, base=None, own=None) -> pa.RecordBatch:
        none = np.zeros(len(owner))
        whole = lambda x: pa.array((none if x is None else x).astype(np.int64))
        return pa.record_batch([pa.array(owner), pa.array(sign), pa.array(training), pa.array(key), pa.array(n), whole(lengths), whole(seen),
                                pa.array(none if base is None else base), pa.array(none if own is None else own)],
                               names=["id", "sign", "training", "word", "n", "tokens", "seen", "base", "own"])

    found = texts.mapInArrow(score, "id long, sign long, training boolean, word long, n long, tokens long, seen long, base double, own double")
    gained = F.when((F.col("n") > 0) & (F.col("trained") > 0), F.log10(F.col("trained") + 1.0)).otherwise(0.0)
    tokens = F.lit(float(np.log10(vocabulary.tokens + vocabulary.words + 1)))
    return (found.join(counts.select("key", "trained"), F.col("word") == F.col("key"), "left")
            .groupBy("id", "sign", "training").agg(
                F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).alias("copies"), F.sum("tokens").alias("tokens"),
                F.sum(F.col("seen") + F.when((F.col("n") > 0) & (F.col("trained") > 0), 1).otherwise(0)).alias("seen"),
                F.sum(F.col("base") + gained).alias("base"), F.sum(F.col("own") + gained).alias("own"))
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), (~F.col("training")).alias("held_out"),
                    (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"), (F.col("seen") / F.col("copies")).cast("long").alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    ((F.col("base") - F.col("tokens") * tokens) / F.col("copies")).alias("base_score"), (F.col("own") / F.col("copies")).alias("score"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document's text; a seventh of the
    documents, by the CRC-32 of their id, is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(read_table(spark, base_dir, "documents"), held_out)
