"""Daily user summaries and the audit of paged listings."""

import datetime as dt
import json

from pyspark.sql import functions as F

from oracle import data_dir, duckdb_rows
from tenantlake.plans.active_users import EXACT_USERS_SQL, active_users_any_period, read_summaries, store_user_summaries, users_between, users_per_period
from tenantlake.plans.listings import audit_listings
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table


def test_users_of_any_period_are_close_to_the_exact_count(spark):
    base = data_dir("sf0.01")
    exact = {r[:4]: r[4] for r in duckdb_rows(base, EXACT_USERS_SQL)[1]}
    found = {tuple(r)[:4]: r.users_estimate for r in active_users_any_period(spark, base).collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[k] - n) / n for k, n in exact.items()) < 0.05


def test_days_are_replaced_and_many_users_are_estimated(spark):
    path = f"{run_folder(spark, 'test_users')}/t"
    made = lambda day, first, users: spark.range(first, first + users).select(
        F.lit(dt.datetime(2026, 9, day)).alias("creation_time"), F.lit("c").alias("capacity_id"), F.lit(None).cast("string").alias("workspace_id"),
        F.concat(F.lit(" User"), "id").alias("user_id"))
    for day, first, users in [(1, 0, 9), (2, 50_000, 100_000), (1, 0, 100_000)]:
        store_user_summaries(made(day, first, users), path)
    count = lambda a, b: {r.level: r.users_estimate for r in users_between(read_summaries(spark, path), dt.date(2026, 9, a), dt.date(2026, 9, b)).collect()}
    assert abs(count(1, 1)["tenant"] / 100_000 - 1) < 0.05 and abs(count(1, 2)["capacity"] / 150_000 - 1) < 0.05
    store_user_summaries(made(2, 0, 3), path)
    assert count(2, 9) == {"tenant": 3, "capacity": 3} and users_per_period(read_summaries(spark, path)).count() == 10


def test_gaps_loops_and_breaks_of_listings(spark):
    body = lambda token: json.dumps({"value": [], "continuationToken": token} if token != "-" else {"value": []})
    cases = {      # page number, status, token or text (made up for the test)
        1: [(0, 200, "a"), (1, 200, "b"), (2, 200, "-")],
        2: [(0, 200, "a"), (2, 200, "a"), (3, 429, ""), (4, 200, "c")],
        3: [(0, 200, "-"), (1, 200, ""), (2, 200, None)],
        4: [(0, 429, "")],
        5: [(0, 200, "old"), (0, 200, "-")],
        6: [(1, 200, "x"), (1, 200, "{broken")],
    }
    rows, k = [], 0
    for run, pages in cases.items():
        for page, status, token in pages:
            k += 1
            rows.append((k, run, "items", page, dt.datetime(2026, 9, 1, k), status, token if token == "{broken" else body(token)))
    rows.append((99, 7, "lakehouse", 0, dt.datetime(2026, 9, 1), 200, "{}"))
    found = audit_listings(spark.createDataFrame(rows, "response_id long, run_id long, request_kind string, page_no int, fetched_at timestamp, status_code int, body string"))
    assert {r.run_id: (r.pages, r.missing_pages, r.looping_pages, r.broken_pages, r.complete) for r in found.collect()} == {
        1: (3, [], [], [], True), 2: (3, [1, 3, 5], [2], [], False), 3: (3, [], [], [0, 1], False),
        4: (0, [0], [], [], False), 5: (1, [], [], [], True), 6: (1, [0, 2], [], [], False)}
