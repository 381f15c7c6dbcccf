"""Token ids, conversation trees and hard negatives against plain versions of
their rules."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tenantlake.llm import hard_negatives, sketch
from tenantlake.llm.byte_pairs import SPLIT_PATTERN, VOCABULARY_FILE, Vocabulary, decode_texts, encode_texts
from tenantlake.llm.hard_negatives import Residues, mine_hard_negatives
from tenantlake.llm.prefix_tree import prefix_tree

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANK_FILE, "rb") as file:
        return Vocabulary.read(file.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_are_those_of_plain_merging(vocabulary, reference):
    made = random.Random(5)
    signs = ["ab", "a", "=-_ a", "abcdefghij klm", "éüñ漢字🙂 a  ", "".join(map(chr, range(256))), " \n\t\rx's't", "theandingofion "]
    for _ in range(4000):
        text = "".join(made.choices(made.choice(signs), k=made.randrange(80)))
        assert vocabulary.encode(text).tolist() == reference.encode_ordinary(text), text


def test_long_texts_and_pieces(vocabulary, reference):
    made = random.Random(6)
    for text in ["=" * 50_000, "ab" * 30_000, "".join(made.choices("abcdefg", k=60_000)), "".join(made.choices("abc de\n ", k=2_500_000)), " " * 50_000]:
        assert vocabulary.encode(text).tolist() == reference.encode_ordinary(text)


def test_token_round_trip(spark, documents, reference):
    rows = encode_texts(documents, RANK_FILE).withColumn("key", F.lit("kept"))
    found = decode_texts(rows.withColumn("ids", F.col("token_ids")), RANK_FILE).collect()
    expected = collections.Counter((r.doc_id, r.text or "") for r in documents.collect())
    assert collections.Counter((r.doc_id, r.decoded.decode()) for r in found) == expected
    assert all(r.ids == reference.encode_ordinary(r.decoded.decode()) and r.key == "kept" for r in found)


def test_odd_ids_are_decoded(spark):
    odd = spark.createDataFrame([(1, None), (2, []), (3, [64, 65]), (4, [64, -1]), (5, [1 << 30]), (6, [None])], "k int, token_ids array<int>")
    found = {r.k: r.decoded for r in decode_texts(odd, RANK_FILE).collect()}
    assert {k: v and bytes(v) for k, v in found.items()} == {1: b"", 2: b"", 3: b"ab", 4: None, 5: None, 6: None}


def plain_tree(conversations):
    """Nodes from ``{conv_id: [(role, text), ...]}``."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = collections.defaultdict(list)
    for path in members:
        for d in range(len(path) + 1):
            below[path[:d]].append(path)
    is_leaf = lambda path: sum(len(p) == len(path) + 1 for p in below[path]) == 0
    result = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below[path] if p)
        result.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below[path]),
                       sum(map(is_leaf, below[path])), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=repr)


def made_turns():
    """Made-up chat turns: copies, shared beginnings, one conversation within
    another, a long one, and odd roles, texts and orders."""
    made = random.Random(8)
    say = lambda: (made.choice(["user", "assistant", None]), made.choice(["hi", "how are  you now", "", None, "a\tb\x0bc", "x y z"]))
    conversations = {c: [say() for _ in range(made.randrange(1, 5))] for c in range(60)}
    conversations |= {c: conversations[3] * 2 for c in range(60, 3000, 70)} | {-5: [("user", "hi")] * 300, 2 ** 40: [("user", "hi")] * 299}
    rows = [(c, None if t == 0 else t * 10, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    made.shuffle(rows)
    return conversations, rows + [(None, 1, "user", "of no conversation", "x")]


@pytest.mark.parametrize("all_may_repeat", [False, True])
def test_tree_of_beginnings(spark, monkeypatch, all_may_repeat):
    if all_may_repeat:  # as if all cells of the sketch were shared
        monkeypatch.setattr(sketch, "repeated_cells", lambda *_: spark.sparkContext.broadcast(np.full((sketch.ROWS, 1 << 17), 255, np.uint8)))
    conversations, rows = made_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(7)
    named = spark.createDataFrame([(7000,), (7000,), (3,), (None,)], "conv_id int")
    empty = lambda turns: [tuple(x or "" for x in t) for t in turns]
    expected = plain_tree({c: empty(t) for c, t in conversations.items()} | {7000: []})
    assert sorted((tuple(r) for r in prefix_tree(turns, named).collect()), key=repr) == expected
    assert prefix_tree(turns.limit(0)).count() == 0


def test_repeated_turns_count(spark):
    turns = spark.createDataFrame([(1, 1, "u", "a b"), (1, 1, "u", "a b"), (2, 1, "u", "a b")], "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in prefix_tree(turns).collect()) == [(0, 2, 2), (1, 2, 2), (2, 1, 0)]


def plain_negatives(rows, scale=256):
    good = [(i, label, [math.floor(scale * x) for x in v], anchor) for i, label, v, anchor in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v)]
    result = []
    for i, label, v, anchor in good:
        if anchor:
            scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w, _ in good if j != i))
            for s, j, _ in [x for x in scored if x[2] == label][:5]:
                near = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
                result += [(i, j, k, n, -s, -t) for k, (t, n, _) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("width, size, group", [(3, 1.0, 1 << 25), (64, 0.3, 1), (5, 60_000.0, 1 << 25)])
def test_hard_negatives(spark, monkeypatch, width, size, group):
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", group)
    made = random.Random(width)
    vector = lambda: [made.uniform(-0.2, 1) * size for _ in range(width)]
    same = vector()
    rows = [(i * 3, made.randrange(4), same if i % 5 == 0 else vector(), i % 9 == 0) for i in range(400)]
    rows += [(5001, None, vector(), True), (5002, 1, None, True), (5003, 1, [None] * width, True), (5004, 2, [math.nan] * width, True), (None, 1, vector(), True),
             (5005, 2, [math.inf] * width, False), (5006, 1, [1e30] * width, False), (5007, 1, [], True), (5008, 1, vector()[:2], True), (5009, 9, vector(), True)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, is_anchor boolean").withColumn("rank", F.lit("x")).repartition(5)
    found = sorted(tuple(r) for r in mine_hard_negatives(frame).collect())
    assert found and found == plain_negatives(rows)
    assert mine_hard_negatives(frame.limit(0)).count() == 0


@pytest.mark.parametrize("width, largest", [(1, 2 ** 27), (64, 2 ** 24), (1500, 2 ** 22), (2, 1)])
def test_products_are_exact(width, largest):
    made = np.random.default_rng(width)
    a, b = (made.integers(-largest, largest, (7, width), endpoint=True) for _ in range(2))
    residues = Residues(width, float(max((a * a).sum(1).max(), (b * b).sum(1).max())))
    assert (residues.multiply(residues.split(a), residues.split(b)) == a @ b.T).all()
