"""Approximate jobs against exact answers computed by DuckDB, within the
error each job promises."""

import pytest

from oracle import data_dir, duckdb_rows
from tenantlake.plans import activity

SCALES = ["sf0.01", "odd"]
ACTS = """
WITH acts AS (
  SELECT *, lower(trim(user_id)) AS user_key FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY extracted_at DESC) rn
    FROM activity_log) t WHERE rn = 1)
"""


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_users_within_five_percent(spark, scale):
    base = data_dir(scale)
    _, exact = duckdb_rows(base, """
        SELECT CAST(timezone('UTC', creation_time) AS DATE), count(DISTINCT lower(trim(user_id)))
        FROM activity_log GROUP BY 1""")
    exact = dict(exact)
    got = {r.activity_date: r.users_estimate
           for r in activity.approx_distinct_users_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_one_percent_rank(spark, scale):
    base = data_dir(scale)
    _, per_user = duckdb_rows(base, ACTS + """
        SELECT capacity_id, count(*) FROM acts WHERE capacity_id IS NOT NULL
        GROUP BY capacity_id, user_key""")
    lists = {}
    for cap, n in per_user:
        lists.setdefault(cap, []).append(n)
    rows = activity.approx_user_activity_quantiles(spark, base).collect()
    assert {r.capacity_id for r in rows} == set(lists)
    for r in rows:
        values = sorted(lists[r.capacity_id])
        size = len(values)
        assert r.users == size
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            target = q * size
            # some rank holding the value lies within 1% of the list length
            assert min(abs(k - target) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.01 * size + 1


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_items(spark, scale):
    base = data_dir(scale)
    _, counts = duckdb_rows(base, """
        SELECT item_id, count(*) FROM activity_log WHERE item_id IS NOT NULL GROUP BY 1""")
    counts = dict(counts)
    n = sum(counts.values())
    got = {r.item_id: r.approx_activities for r in activity.approx_top_items(spark, base).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    for item, est in got.items():
        assert counts[item] >= 0.009 * n
        assert abs(est - counts[item]) <= 0.001 * n
