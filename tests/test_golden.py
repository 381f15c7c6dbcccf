"""Hand-worked cases on small rows built here, including odd ones."""

import base64
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tenantlake.functions.columns import decode_payload, encode_payload, strict_double
from tenantlake.operators.reconcile import plan_upserts, resolve_names
from tenantlake.operators.rewrite import rewrite_ids
from tenantlake.operators.timeseries import rolling_distinct, sessionize, trailing_baseline
from tenantlake.operators.graph import dependency_levels, reachability


def _fold(text, pairs, seq):
    for pseq, old, new in sorted(pairs):
        if pseq < seq and old:
            text = text.replace(old, new)
    return text


G = {n: f"{i:08x}-0000-4000-8000-{i:012x}" for i, n in enumerate(
    ["old-ws", "new-ws", "old-a", "old-b", "old-c", "new-a", "new-c", "cur-1", "cur-2", "cur-3"])}


def test_golden_upsert_plan(spark):
    # Existing catalog in listing order; the first "load Notebook" wins.
    catalog = spark.createDataFrame(
        [(1, 0, 0, G["cur-1"], "load", "Notebook"), (1, 0, 1, G["cur-2"], "load", "Notebook"),
         (1, 0, 2, G["cur-3"], "store", "Report")],
        "run_id long, page_no int, pos int, item_id string, display_name string, item_type string")
    items = spark.createDataFrame(
        [(1, "ws", 0, G["old-a"], "store", "Lakehouse"), (1, "ws", 1, G["old-b"], "load", "Notebook"),
         (1, "ws", 2, G["old-c"], "Load", "Notebook")],
        "file_id long, target_workspace_id string, seq int, org_id string, display_name string, "
        "item_type string")
    got = {r.seq: (r.action, r.target_id) for r in plan_upserts(items, catalog).collect()}
    assert got[0][0] == "create"          # the type is part of the key
    assert got[1] == ("update", G["cur-1"])  # first match wins
    assert got[2][0] == "create"          # names are case-sensitive


def test_golden_rewrite_order(spark):
    crosswalk = [(-3, G["old-ws"], G["new-ws"]), (0, G["old-a"], G["new-a"]),
                 (1, G["old-b"], G["cur-1"]), (2, G["old-c"], G["new-c"])]
    texts = [(1, f'{G["old-ws"]} {G["old-a"]} {G["old-b"]} {G["old-c"]}'),
             (2, f'{G["old-b"]} {G["old-a"]}')]
    cw = spark.createDataFrame([(7, *p) for p in crosswalk],
                               "file_id long, seq int, old_id string, new_id string")
    tx = spark.createDataFrame([(7, s, t) for s, t in texts], "file_id long, seq int, text string")
    got = {r.seq: r.text_out for r in rewrite_ids(tx, cw).collect()}
    # self and forward references keep their old ids
    assert got[1] == f'{G["new-ws"]} {G["new-a"]} {G["old-b"]} {G["old-c"]}'
    assert got[2] == f'{G["cur-1"]} {G["new-a"]}'


def test_rewrite_cascade_regex_characters_and_empty_crosswalk(spark):
    a, b, c = G["old-a"], G["old-b"], G["old-c"]
    odd_id = "id.with*regex+(chars)$"   # made up for the test: not GUID-shaped
    pairs = [(0, a, b), (1, b, c), (2, odd_id, "plain"), (3, "", "never"), (4, None, "never")]
    cw = spark.createDataFrame([(1, *p) for p in pairs],
                               "file_id long, seq int, old_id string, new_id string")
    text = f"{a} {b} {odd_id} ünïcödé"
    tx = spark.createDataFrame([(1, 10, text), (1, 1, text), (2, 10, text)],
                               "file_id long, seq int, text string")
    got = {(r.file_id, r.seq): r.text_out for r in rewrite_ids(tx, cw).collect()}
    assert got[(1, 10)] == f"{c} {c} plain ünïcödé"       # A to B then B to C
    assert got[(1, 1)] == f"{b} {b} {odd_id} ünïcödé"    # sees only pair 0
    assert got[(2, 10)] == text                           # another file: empty crosswalk


def test_rewrite_matches_sequential_fold_on_random_texts(spark):
    rng = random.Random(7)
    ids = [f"{rng.getrandbits(32):08x}-{rng.getrandbits(16):04x}-4{rng.getrandbits(12):03x}-"
           f"8{rng.getrandbits(12):03x}-{rng.getrandbits(48):012x}" for _ in range(12)]
    pairs = [(s, rng.choice(ids), rng.choice(ids)) for s in range(-3, 9)]
    rows, expected = [], {}
    for seq in range(0, 10):
        text = " ".join(rng.choice(ids + ["x", "é", "\n"]) for _ in range(30))
        rows.append((3, seq, text))
        expected[seq] = _fold(text, pairs, seq)
    cw = spark.createDataFrame([(3, *p) for p in pairs],
                               "file_id long, seq int, old_id string, new_id string")
    tx = spark.createDataFrame(rows, "file_id long, seq int, text string")
    got = {r.seq: r.text_out for r in rewrite_ids(tx, cw).collect()}
    assert got == expected


def test_payload_codec(spark):
    long_text = "naïve café " * 20   # over 57 bytes, where line wrapping would start
    good = base64.b64encode(long_text.encode()).decode()
    rows = [(good,), ("aGVsbG8",), ("aGVs bG8=",), ("/w==",), ("!!!",), (None,), ("",)]
    df = spark.createDataFrame(rows, "p string").select("p", decode_payload("p").alias("t"))
    got = {r.p: r.t for r in df.collect()}
    assert got[good] == long_text
    assert got["aGVsbG8"] is None and got["aGVs bG8="] is None   # not standard base64
    assert got["/w=="] is None                                      # not UTF-8
    assert got["!!!"] is None and got[None] is None
    assert got[""] == ""
    enc = spark.createDataFrame([(long_text,)], "t string").select(
        encode_payload(F.col("t")).alias("b")).first().b
    assert enc == good and "\n" not in enc


def test_strict_double(spark):
    rows = [(" 12.5 ",), ("-0.25",), ("1,5",), ("n/a",), ("",), (None,), ("1e3",), (".5",)]
    got = {r.v: r.d for r in spark.createDataFrame(rows, "v string")
           .select("v", strict_double("v").alias("d")).collect()}
    assert got[" 12.5 "] == 12.5 and got["-0.25"] == -0.25 and got[".5"] == 0.5
    assert got["1,5"] is None and got["n/a"] is None and got[""] is None and got[None] is None
    assert got["1e3"] is None


def test_resolve_names_first_listed(spark):
    entries = spark.createDataFrame(
        [("b", "dup", 2), ("a", "dup", 1), ("c", "other", 3)], "id string, display_name string, o int")
    names = spark.createDataFrame([("dup",), ("missing",), ("Dup",)], "name string")
    got = {r.name: (r.id, r.created) for r in resolve_names(names, entries, ["o"]).collect()}
    assert got["dup"] == ("a", False)
    assert got["missing"][1] and got["Dup"][1]


def _brute_sessions(times, gap):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if last is not None and (t - last).total_seconds() > gap:
            out.append((start, last, n))
            start, n = None, 0
        start = start or t
        last, n = t, n + 1
    if last is not None:
        out.append((start, last, n))
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 9, 1)
    rows = []
    for user in ["hot", "a", "b"]:
        t = base
        for _ in range(300 if user == "hot" else 20):
            t += dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 90, 600]))
            rows.append((user, t))
    df = spark.createDataFrame(rows, "u string, t timestamp")
    got = sorted((r.u, r.session_start, r.session_end, r.activities)
                 for r in sessionize(df, "u", "t", 1800, chunk_seconds=3600).collect())
    exp = sorted((u, *s) for u in ["hot", "a", "b"]
                 for s in _brute_sessions([t for uu, t in rows if uu == u], 1800))
    assert got == exp


def test_rolling_distinct_and_baseline_match_brute_force(spark):
    rng = random.Random(5)
    d0 = dt.date(2026, 9, 1)
    rows = [(rng.choice("xy"), d0 + dt.timedelta(days=rng.randrange(40)), rng.choice("uvwz"))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, d date, m string")
    got = {(r.k, r.d): r.distinct_count for r in rolling_distinct(df, "k", "d", "m", 7).collect()}
    for (k, d), n in got.items():
        assert n == len({m for kk, dd, mm in rows for m in [mm]
                         if kk == k and d - dt.timedelta(days=6) <= dd <= d})
    assert set(got) == {(k, d) for k, d, _ in rows}
    daily = df.groupBy("k", "d").agg(F.count(F.lit(1)).alias("n"))
    counts = {(r.k, r.d): r.n for r in daily.collect()}
    for r in trailing_baseline(daily, "k", "d", "n", 14).collect():
        first = min(d for k, d in counts if k == r.k)
        assert r.d >= first + dt.timedelta(days=14)
        window = [counts.get((r.k, r.d - dt.timedelta(days=i)), 0) for i in range(1, 15)]
        mean = sum(window) / 14
        std = (sum((v - mean) ** 2 for v in window) / 14) ** 0.5
        assert r.baseline_mean == pytest.approx(mean) and r.baseline_std == pytest.approx(std)


def test_graph_levels_and_reachability(spark):
    # 0 -> 1 -> 2 ; 3 <-> 4 ; 5 -> 3 ; 6 alone
    edges = spark.createDataFrame([(1, 0, 1), (1, 1, 2), (1, 3, 4), (1, 4, 3), (1, 5, 3)],
                                  "f int, src int, dst int")
    nodes = spark.createDataFrame([(1, i) for i in range(7)], "f int, node int")
    got = {r.node: (r.level, r.in_cycle)
           for r in dependency_levels(nodes, edges, "node", ["f"]).collect()}
    assert got == {0: (2, False), 1: (1, False), 2: (0, False), 3: (None, True),
                   4: (None, True), 5: (None, False), 6: (0, False)}
    reach = {(r.src, r.dst): r.hops for r in reachability(edges, scope=["f"]).collect()}
    assert reach[(0, 2)] == 2 and reach[(3, 3)] == 2 and reach[(5, 4)] == 2


def test_small_helpers(spark):
    import json
    from tenantlake.functions.columns import cast_columns, extract_fields, nest_to_json
    from tenantlake.operators.reconcile import filter_mapped
    typed = cast_columns(spark.createDataFrame([("1", "2.5")], "a string, b string"),
                         {"a": "int", "b": "double"})
    assert tuple(typed.first()) == (1, 2.5)
    nested = spark.createDataFrame([({"x": {"y": "v"}, "arr": [{"z": 1}]},)],
                                   "s struct<x:struct<y:string>, arr:array<struct<z:int>>>")
    got = extract_fields(nested, {"y": "s.x.y", "z": "s.arr[0].z", "w": "s.arr[1].z"},
                         require=("y",))
    assert tuple(got.first()) == ("v", 1, None)
    text = spark.range(1).select(nest_to_json(F.struct(F.lit(None).cast("string").alias("a"),
                                                       F.array(F.lit(1)).alias("b")))).first()[0]
    assert json.loads(text) == {"a": None, "b": [1]}
    items = spark.createDataFrame([("a",), ("b",)], "org_id string")
    cw = spark.createDataFrame([(0, "a", "n")], "seq int, old_id string, new_id string")
    assert [r.org_id for r in filter_mapped(items, cw, "org_id").collect()] == ["a"]
    assert [r.org_id for r in filter_mapped(items, cw, "org_id", keep=False).collect()] == ["b"]


def test_connection_specs_for_missing_names(spark):
    import json
    from oracle import data_dir
    from tenantlake.plans.deployment import render_connection_specs
    # a made-up connection name that no landed listing holds
    endpoints = [("made-up admin", "https://made-up.example/admin", "https://made-up.example")]
    rows = render_connection_specs(spark, data_dir("sf0.01"), endpoints).collect()
    assert [r.connection_name for r in rows] == ["made-up admin"]
    assert json.loads(rows[0].spec) == {
        "connectivityType": "ShareableCloud", "displayName": "made-up admin",
        "connectionDetails": {"type": "WebForPipeline", "creationMethod": "WebForPipeline.Contents",
                              "parameters": [
                                  {"dataType": "Text", "name": "baseUrl",
                                   "value": "https://made-up.example/admin"},
                                  {"dataType": "Text", "name": "audience",
                                   "value": "https://made-up.example"}]},
        "privacyLevel": "Organizational",
        "credentialDetails": {"singleSignOnType": "None", "connectionEncryption": "NotEncrypted",
                              "skipTestConnection": False,
                              "credentials": {"credentialType": "Anonymous"}}}


def test_workspace_access_changes_on_built_scans(spark):
    import datetime as dt
    import json
    from tenantlake.plans.scans import workspace_access_changes
    from tenantlake.session import run_folder

    def doc(users):
        d = {"id": "w1", "name": "W", "type": "Workspace", "state": "Active"}
        if users is not None:
            d["users"] = [{"identifier": i, "principalType": "User",
                           "workspaceUserAccessRight": r} for i, r in users]
        return json.dumps(d)

    t0 = dt.datetime(2026, 9, 1)
    # made-up scans of one workspace: principals are invented for the test
    scans = [
        (1, "w1", t0, doc([("a@x", "Viewer"), ("b@x", "Admin")])),
        (2, "w1", t0 + dt.timedelta(days=1), doc([("A@x ", "Member"), ("b@x", "Admin"),
                                                  ("c@x", "Viewer"), ("c@x", "Contributor")])),
        (3, "w1", t0 + dt.timedelta(days=2), '{"id": "w1", "users": ['),   # truncated
        (4, "w1", t0 + dt.timedelta(days=3), doc(None)),                   # no users array
        (5, "w1", t0 + dt.timedelta(days=4), doc([("a@x", "Member"), ("c@x", "Contributor")])),
        (6, "w1", t0 + dt.timedelta(days=4), doc([("a@x", "Member"), ("c@x", "Contributor")])),
    ]
    base = run_folder(spark, "test_access_changes")
    (spark.createDataFrame(scans, "scan_id long, workspace_id string, scanned_at timestamp, "
                                  "payload string")
     .write.parquet(f"{base}/scan_results.parquet"))
    got = sorted((r.scan_id, r.identifier, r.change, r.old_right, r.new_right)
                 for r in workspace_access_changes(spark, base).collect())
    assert got == [(2, "a@x", "changed", "Viewer", "Member"),
                   (2, "c@x", "granted", None, "Contributor"),
                   (5, "b@x", "removed", "Admin", None)]


def test_bucket_upsert_is_idempotent_and_keeps_newer_rows(spark):
    import datetime as dt
    from tenantlake.session import run_folder
    from tenantlake.streaming.sinks import upsert_by_bucket
    path = f"{run_folder(spark, 'test_upsert')}/t"
    prefer = [F.col("snapshot_date").desc()]
    schema = "workspace_id string, snapshot_date date, name string"
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 8)
    first = spark.createDataFrame([("a", d2, "new a"), ("b", d1, "b"), (None, d1, "shared")], schema)
    upsert_by_bucket(spark, first, path, ["workspace_id"], prefer, buckets=4)
    upsert_by_bucket(spark, first, path, ["workspace_id"], prefer, buckets=4)   # replayed batch
    late = spark.createDataFrame([("a", d1, "old a"), ("c", d1, "c"), (None, d2, "shared 2")], schema)
    upsert_by_bucket(spark, late, path, ["workspace_id"], prefer, buckets=4)
    got = sorted((tuple(r) for r in spark.read.parquet(path)
                  .select("workspace_id", "snapshot_date", "name").collect()), key=repr)
    assert got == sorted([("a", d2, "new a"), ("b", d1, "b"), ("c", d1, "c"),
                          (None, d2, "shared 2")], key=repr)
