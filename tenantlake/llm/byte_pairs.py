"""Byte-pair encoding of texts into token ids, and back.

A text is split into pieces, and each piece becomes the tokens that merging its
bytes pair by pair, lowest rank first, would leave. No merges are replayed for that.
An Aho-Corasick automaton over the vocabulary (bytes written as Latin-1
characters) finds the tokens that start at each byte. The longest is taken if it is
compatible with the token before it, that is, if merging the bytes of the two
gives the same two tokens again; else a shorter one, else the last choice is
undone. A sequence whose neighbours are all compatible is the merged one, and a
byte position that was given up once is never tried again, so time grows in
proportion to the text. Which tokens are compatible is remembered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.session import share_code
from tenantlake.sources.tables import read_table

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

#: Bytes whose tokens are looked up at a time, and characters split at a time.
WINDOW, SEGMENT = 4096, 1 << 20
#: Remembered pieces, their greatest length, and remembered pairs of tokens.
PIECES, PIECE_LENGTH, PAIRS = 1 << 18, 64, 1 << 18


class _Pieces(dict):
    """The ids of short pieces met lately."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> list[int]:
        found = self.vocabulary.merged(piece.encode())
        if len(piece) <= PIECE_LENGTH:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = found
        return found


class Vocabulary:
    """Tokens with their ranks, which are also their ids. Every single byte must
    be a token, and every other token rank after the two it is merged from. ``split`` is the pattern that cuts texts into pieces; no match may
    hold a white-space character after another one."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._none = max(ranks.values()) + 2
        self.compatible = lru_cache(PAIRS)(self._compatible)
        self.halves, self.shorter = lru_cache(None)(self._halves), lru_cache(None)(self._shorter)
        self._split = regex.compile(split)
        self._boundary = regex.compile(r"(?<=\S)\s")
        self._pieces = _Pieces(self)
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._finder.make_automaton()

    @classmethod
    def read(cls, content: bytes) -> Vocabulary:
        """From the lines of a rank file: a token in base64, a blank and its rank."""
        pairs = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gave this one; None for a single byte."""
        text = self.tokens[token]
        edges = list(range(len(text) + 1))
        while len(edges) > 3:
            ranks = [self.ranks.get(text[a:b], self._none) for a, b in zip(edges, edges[2:])]
            del edges[ranks.index(min(ranks)) + 1]
        return (self.ranks[text[:edges[1]]], self.ranks[text[edges[1]:]]) if len(text) > 1 else None

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves just these two.

        Undoes merges on both sides of the border, the latest first. Two tokens
        that met there would have been merged if their merge ranks before the one
        that took either of them away; of equal merges, the leftmost goes first."""
        until = self._none
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], self._none) < until:
                return False
            halves = self.halves(left), self.halves(right)
            if halves[0] and (left > right or not halves[1]):
                until, left = left, halves[0][1]
            elif halves[1]:
                until, right = right + 1, halves[1][0]
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The longest other token that this one starts with."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)

    def merged(self, piece: bytes) -> list[int]:
        """The ids that merging the bytes of one piece leaves."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size, compatible = piece.decode("latin-1"), len(piece), self.compatible
        chosen: list[int] = []
        given_up: set[int] = set()
        longest: dict[int, int] = {}
        known = at = 0
        token = None
        while at < size:
            if token is None:
                if at >= known or at not in longest:
                    # A later match that starts at the same byte is longer.
                    known = at + WINDOW
                    longest = {at + end - length: found for end, (length, found) in self._finder.iter(text[at:known + self.longest])}
                token = longest[at]
            while token is not None:
                end = at + len(self.tokens[token])
                if end not in given_up and (not chosen or compatible(chosen[-1], token)):
                    break
                token = self.shorter(token)
            if token is not None:
                chosen.append(token)
                at, token = end, None
            else:
                given_up.add(at)
                token = chosen.pop()
                at -= len(self.tokens[token])
                token = self.shorter(token)
        return chosen

    def _segments(self, text: str) -> Iterator[str]:
        """The text in parts. A part ends before white space that follows another
        character, where a piece always ends too."""
        begin = 0
        while len(text) - begin > SEGMENT:
            cut = self._boundary.search(text, begin + SEGMENT)
            if not cut:
                break
            yield text[begin:cut.start()]
            begin = cut.start()
        yield text[begin:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        parts = [np.fromiter(chain.from_iterable(map(self._pieces.__getitem__, self._split.findall(part))), np.int32)
                 for part in self._segments(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


@lru_cache(2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary.read(content)


@lru_cache(2)
def _token_bytes(content: bytes) -> pa.Array:
    tokens = Vocabulary.read(content).tokens
    return pa.array([tokens.get(k) for k in range(max(tokens) + 1)], pa.binary())


def _rank_file(path: str | None) -> bytes:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_bytes()


def encode_texts(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The token ids of every text, without special tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``rank_file`` is a
    local file of tokens and ranks, by default the one in the folder that the
    environment variable ``TOKENIZER_DIR`` names; the executors get its content.

    Returns ``doc_id, token_ids`` for every row, repeated ones included. A null or
    empty text has no ids.
    """
    share_code(documents.sparkSession)
    content = documents.sparkSession.sparkContext.broadcast(_rank_file(rank_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content.value)
        for batch in batches:
            texts, begin, held, size = batch.column("text").cast(pa.binary()), 0, [], 0
            for k, text in enumerate(texts, 1):
                held.append(vocabulary.encode((text.as_py() or b"").decode("utf-8", "replace")))
                size += len(held[-1])
                if size >= SEGMENT or k == len(texts):
                    offsets = np.cumsum([0, *map(len, held)], dtype=np.int32)
                    yield pa.record_batch([batch.column("doc_id").slice(begin, k - begin), pa.ListArray.from_arrays(offsets, np.concatenate(held))],
                                          names=["doc_id", "token_ids"])
                    begin, held, size = k, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, token_ids array<int>")


def decode_texts(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The bytes that the token ids of each row stand for.

    Replaces ``token_ids`` by ``decoded`` (binary, as ids need not end where a
    character does) and keeps all other columns. Null ids stand for no bytes; an id
    that the vocabulary lacks makes the row's ``decoded`` null.
    """
    share_code(encoded.sparkSession)
    content = encoded.sparkSession.sparkContext.broadcast(_rank_file(rank_file))
    rows = encoded.select(*(F.col(f"`{c}`") for c in encoded.columns if c not in ("token_ids", "decoded")), "token_ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(content.value)
        for batch in batches:
            lists = batch.column("token_ids")
            ids = lists.flatten()
            known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            parts = pa.ListArray.from_arrays(np.cumsum(np.r_[0, sizes], dtype=np.int32), tokens.take(pc.if_else(known, ids, None)))
            joined = pc.binary_join(parts, b"")
            yield pa.record_batch([*batch.columns[:-1], joined], names=[*batch.schema.names[:-1], "decoded"])

    schema = rows.drop("token_ids").schema.add("decoded", "binary")
    return rows.mapInArrow(decoded, schema)


def token_round_trip(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """For every document, its number of tokens, the digest of their ids and the
    digest of the text decoded from them."""
    encoded = encode_texts(read_table(spark, base_dir, "documents"), rank_file)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digested = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "token_ids")
    return decode_texts(digested, rank_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
