"""Ordered replacement of ids of any shape against plain string replacement."""

import random
import uuid

from pyspark.sql import functions as F

from tenantlake.operators.rewrite import rewrite_ids


def test_ids_of_any_shape_are_replaced_in_order(spark):
    made = random.Random(4)
    guid = lambda: str(uuid.UUID(int=made.getrandbits(128)))
    crosswalks, texts = [], []
    for file_id in range(60):
        ids = [guid() for _ in range(6)]
        # Made-up ids of other shapes: numbers, names, and parts that only come up when a neighbour is replaced.
        odd = ["4711", "a", "conn-old", f"{ids[1][-1]}onn-x", "éé-legacy", "x)", f"{ids[0]}!", "onn-", "legacy name"]
        olds = made.sample(ids, 4) + made.sample(odd, made.choice([0, 1, 1, 3]))
        made.shuffle(olds)
        pairs = [(file_id, k, old, made.choice([guid(), guid(), made.choice(ids), made.choice(odd) if file_id % 3 == 0 else guid()])) for k, old in enumerate(olds)]
        crosswalks += pairs
        for seq in range(8):
            parts = [made.choice([made.choice(ids), made.choice(odd), "onn-x", "text ", "(", "\n"]) for _ in range(made.randrange(12))]
            texts.append((file_id, seq, " ".join(parts) if seq % 2 else "".join(parts)))
    frames = spark.createDataFrame(texts, "file_id int, seq int, text string"), spark.createDataFrame(crosswalks, "file_id int, seq int, old_id string, new_id string")
    for earlier in (True, False):
        expected = {}
        for file_id, seq, text in texts:
            for own, k, old, new in crosswalks:
                if own == file_id and (k < seq or not earlier):
                    text = text.replace(old, new)
            expected[file_id, seq] = text
        found = {(r.file_id, r.seq): r.text_out for r in rewrite_ids(*frames, earlier_only=earlier).collect()}
        assert {k: (found[k], v) for k, v in expected.items() if found[k] != v} == {}


def test_one_id_of_another_shape_among_many(spark):
    guids = [str(uuid.UUID(int=k)) for k in range(200)]
    pairs = [(1, k, old, str(uuid.UUID(int=1000 + k))) for k, old in enumerate(guids)] + [(1, -1, "workspace-old", "workspace-new")]
    texts = [(1, 500 + k, guids[k]) for k in range(199)] + [(1, 900, "in workspace-old")]
    rows = rewrite_ids(spark.createDataFrame(texts, "file_id int, seq int, text string"),
                       spark.createDataFrame(pairs, "file_id int, seq int, old_id string, new_id string"))
    assert {r.text_out for r in rows.collect()} == {*(str(uuid.UUID(int=1000 + k)) for k in range(199)), "in workspace-new"}
