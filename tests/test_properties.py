"""Property tests: the ordered id rewrite equals a sequential str.replace
fold over the crosswalk, for generated crosswalks and texts (cascades,
repeated ids, self and forward references included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenantlake.operators.rewrite import rewrite_ids

HEX = "0123456789abcdef"
guid = st.builds(lambda a, b, c, d, e: f"{a}-{b}-{c}-{d}-{e}",
                 *[st.text(HEX, min_size=n, max_size=n) for n in (8, 4, 4, 4, 12)])


@st.composite
def cases(draw):
    ids = draw(st.lists(guid, min_size=1, max_size=6, unique=True))
    # Ids of other shapes, some of which are parts of others or of GUIDs.
    ids += draw(st.lists(st.sampled_from(["ws-new", "new", "final", "a", "a-b", "0"]), max_size=4, unique=True))
    pairs = draw(st.lists(st.tuples(st.sampled_from(ids), st.sampled_from(ids)),
                          min_size=0, max_size=8))
    words = ids + ["a", " ", "\n", "é", "-", "0"]
    texts = draw(st.lists(st.lists(st.sampled_from(words), max_size=12).map("".join),
                          min_size=1, max_size=4))
    return [(i - 3, o, n) for i, (o, n) in enumerate(pairs)], texts


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(cases())
def test_rewrite_equals_sequential_fold(spark, case):
    pairs, texts = case
    expected = {}
    for seq, text in enumerate(texts):
        out = text
        for pseq, old, new in pairs:
            if pseq < seq:
                out = out.replace(old, new)
        expected[seq] = out
    cw = spark.createDataFrame([(1, *p) for p in pairs] or [(2, 0, "x", "y")],
                               "file_id long, seq int, old_id string, new_id string")
    tx = spark.createDataFrame([(1, s, t) for s, t in enumerate(texts)],
                               "file_id long, seq int, text string")
    got = {r.seq: r.text_out for r in rewrite_ids(tx, cw).collect()}
    assert got == expected


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 6 * 3600)),
                min_size=1, max_size=40),
       st.sampled_from([60, 600, 3600]))
def test_sessions_equal_brute_force(spark, events, chunk):
    import datetime as dt
    from tenantlake.operators.timeseries import sessionize
    base = dt.datetime(2026, 9, 1)
    rows = [(u, base + dt.timedelta(seconds=s)) for u, s in events]
    expected = []
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > 1800:
                expected.append((user, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((user, start, last, n))
    df = spark.createDataFrame(rows, "u string, t timestamp")
    got = [(r.u, r.session_start, r.session_end, r.activities)
           for r in sessionize(df, "u", "t", 1800, chunk_seconds=chunk).collect()]
    assert sorted(got) == sorted(expected)
