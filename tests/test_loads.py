"""Load steps: reruns replace, increments add up to a full load, schema
merging keeps old columns, provisioning never touches existing tables."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tenantlake.operators.tables import ddl_accepted_column, ensure_tables, path_exists, overwrite_table, read_back
from tenantlake.plans.curation import ACTIVITY_COLUMNS, land_raw, load_activities, read_raw
from tenantlake.plans.snapshots import WORKSPACE_COLUMNS, load_snapshot
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_runs_equal_one_full_load_and_reruns_change_nothing(spark):
    base = data_dir("sf0.01")
    log = read_table(spark, base, "activity_log")
    root = run_folder(spark, "test_loads")
    full, inc = f"{root}/full", f"{root}/inc"
    load_activities(spark, log, full, f"{root}/q1")
    cuts = [dt.datetime(2026, 9, 20), dt.datetime(2026, 10, 10)]
    parts = [log.where(F.col("extracted_at") < cuts[0]),
             log.where((F.col("extracted_at") >= cuts[0]) & (F.col("extracted_at") < cuts[1])),
             log.where(F.col("extracted_at") >= cuts[1])]
    for p in parts:
        load_activities(spark, p, inc, f"{root}/q2", lookback_days=2)
    schema = spark.read.parquet(full).select(*ACTIVITY_COLUMNS).schema
    once = _rows(read_back(spark, full, schema))
    assert _rows(read_back(spark, inc, schema)) == once
    # a rerun of the last batch (a restart after a stop) neither loses nor repeats rows
    load_activities(spark, parts[-1], inc, f"{root}/q2", lookback_days=2)
    assert _rows(read_back(spark, inc, schema)) == once
    assert len(once) == log.select("activity_id").distinct().count()


def test_snapshot_rerun_replaces_only_its_date(spark):
    base = data_dir("sf0.01")
    ws = read_table(spark, base, "workspace_snapshots").select(*WORKSPACE_COLUMNS)
    path = f"{run_folder(spark, 'test_snap')}/ws"
    load_snapshot(ws, path, ["workspace_id"])
    before = _rows(read_back(spark, path, ws.schema))
    latest = ws.agg(F.max("snapshot_date")).first()[0]
    load_snapshot(ws.where(F.col("snapshot_date") == latest), path, ["workspace_id"])
    assert _rows(read_back(spark, path, ws.schema)) == before


def test_overwrite_keeps_old_columns_and_rejects_type_changes(spark):
    path = f"{run_folder(spark, 'test_merge')}/t"
    overwrite_table(spark, spark.createDataFrame([(1, "a", 2.0)], "k int, s string, x double"), path)
    overwrite_table(spark, spark.createDataFrame([(2, "b")], "k int, extra string"), path)
    got = spark.read.parquet(path)
    assert got.columns == ["k", "s", "x", "extra"]
    assert [tuple(r) for r in got.collect()] == [(2, None, None, "b")]
    with pytest.raises(TypeError):
        overwrite_table(spark, spark.createDataFrame([("c",)], "k string"), path)


def test_ensure_tables_creates_missing_only(spark):
    db = "prov_" + uuid.uuid4().hex[:8]
    loc = f"{run_folder(spark, 'test_prov')}/{db}"
    defs = [("t1", "CREATE TABLE IF NOT EXISTS t1 (a STRING, b BIGINT)"),
            ("t2", "  create table T2 (a INT)"),
            ("t3", "CREATE TABLE other (a INT)"),      # names another table: rejected
            ("t4", "DROP TABLE t1"),                   # not a CREATE TABLE: rejected
            ("t5", "CREATE TABLE `T5` (a INT)"), ("t6", "CREATE TABLE db.t6 (a INT)"),
            ("t7", "CREATE TABLE t7x (a INT)"), (None, "CREATE TABLE t8 (a INT)")]
    expected = ["create", "create", "rejected", "rejected", "create", "rejected", "rejected", "rejected"]
    assert [a for _, a in ensure_tables(spark, defs, db, loc)] == expected
    accepted = spark.createDataFrame(defs, "t string, s string").select(ddl_accepted_column("t", "s")).collect()
    assert [r[0] for r in accepted] == [a == "create" for a in expected]
    spark.sql(f"INSERT INTO `{db}`.t1 VALUES ('x', 1)")
    assert ensure_tables(spark, defs[:2], db, loc) == [("t1", "exists"), ("t2", "exists")]
    assert spark.table(f"`{db}`.t1").count() == 1


@pytest.mark.slow
def test_lakehouse_refresh_laws(spark):
    from tenantlake.plans.monitoring import FEEDS, curated_row_counts, refresh_lakehouse
    base = data_dir("sf0.01")
    landed = {f: read_table(spark, base, f) for f in FEEDS}
    one = run_folder(spark, "test_lakehouse_one")
    refresh_lakehouse(spark, landed, one, "initial")
    once = sorted(tuple(r) for r in curated_row_counts(spark, one).collect())
    two = run_folder(spark, "test_lakehouse_two")
    cut = dt.datetime(2026, 10, 1)
    run = refresh_lakehouse(spark, {f: df.where(F.col(ts) < cut) for (f, ts), df in
                                    zip(FEEDS.items(), landed.values())}, two, "initial")
    # resuming the finished run reloads nothing
    refresh_lakehouse(spark, landed, two, "initial", run_id=run)
    refresh_lakehouse(spark, landed, two, "incremental")
    assert sorted(tuple(r) for r in curated_row_counts(spark, two).collect()) == once
    # an incremental run with no new input changes no count
    refresh_lakehouse(spark, landed, two, "incremental")
    assert sorted(tuple(r) for r in curated_row_counts(spark, two).collect()) == once


def test_quarantine_rows_are_kept_once_across_reruns(spark):
    log = read_table(spark, data_dir("sf0.01"), "activity_log")
    good = log.limit(20)
    # made-up broken rows for the test: malformed id, creation after extraction, blank user
    broken = (log.limit(3).withColumn("__i", F.monotonically_increasing_id())
              .withColumn("activity_id", F.when(F.col("__i") == 0, F.lit("not-an-id"))
                          .otherwise(F.col("activity_id")))
              .withColumn("creation_time", F.when(F.col("__i") == 1,
                                                  F.col("extracted_at") + F.expr("INTERVAL 1 DAY"))
                          .otherwise(F.col("creation_time")))
              .withColumn("user_id", F.when(F.col("__i") == 2, F.lit("   "))
                          .otherwise(F.col("user_id")))
              .drop("__i"))
    batch = good.unionByName(broken).checkpoint(eager=True)
    root = run_folder(spark, "test_quarantine")
    for _ in range(2):
        load_activities(spark, batch, f"{root}/t", f"{root}/q")
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/q").collect())
    assert reasons == ["bad_id", "future", "no_user"]
    kept = spark.read.parquet(f"{root}/t")
    assert kept.where(F.col("activity_id") == "not-an-id").count() == 0


def _activity(spark, **changes):
    """One made-up activity as landed, with ``changes`` to its columns."""
    row = {"activity_id": "0" * 8 + "-0000-0000-0000-" + "0" * 12, "creation_time": dt.datetime(2026, 9, 1, 12),
           "extracted_at": dt.datetime(2026, 9, 2), "activity": "ViewReport", "user_id": "a@x"} | changes
    schema = read_table(spark, data_dir("sf0.01"), "activity_log").schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)


def test_a_moved_activity_keeps_one_row(spark):
    root = run_folder(spark, "test_moved")
    load = lambda batch: load_activities(spark, batch, f"{root}/t", f"{root}/q", lookback_days=0)
    other = "1" * 8 + "-0000-0000-0000-" + "1" * 12
    load(_activity(spark).unionByName(_activity(spark, activity_id=other, creation_time=dt.datetime(2026, 10, 1), extracted_at=dt.datetime(2026, 10, 2))))
    load(_activity(spark, creation_time=dt.datetime(2026, 9, 20), extracted_at=dt.datetime(2026, 10, 3)))
    days = sorted(r.activity_date for r in spark.read.parquet(f"{root}/t").collect())
    assert days == [dt.date(2026, 9, 20), dt.date(2026, 10, 1)]


def test_only_a_missing_path_is_a_first_load(spark, tmp_path):
    assert not path_exists(spark, f"{tmp_path}/none")
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")    # made up: a damaged file
    with pytest.raises(Exception):
        load_snapshot(read_table(spark, data_dir("sf0.01"), "workspace_snapshots").select(*WORKSPACE_COLUMNS), f"{tmp_path}/broken", ["workspace_id"])
    assert (tmp_path / "broken" / "part-0.parquet").read_text() == "not a table"


def test_raw_documents_come_back_exactly(spark):
    texts = ["plain", "two\nlines", "r\r\n", "back\\slash \\n \\\n \\\\", "\\", "", '{"a": "é\\n"}']
    rows = [("f", dt.date(2026, 9, 1), t) for t in texts]
    path = f"{run_folder(spark, 'test_raw')}/raw"
    for _ in range(2):
        land_raw(spark.createDataFrame(rows, "feed string, load_date date, line string"), path)
    assert sorted(r.line for r in read_raw(spark, path).collect()) == sorted(texts)


def test_late_landing_scans_are_loaded_and_reloads_change_nothing(spark):
    from tenantlake.plans.monitoring import curated_row_counts, publish_tables, query_curated, refresh_lakehouse
    scan = lambda k, day, text='{"id": "w", "reports": [{"id": "r"}]}': (k, f"w{k}", dt.datetime(2026, 9, day), text)
    frame = lambda rows: {"scan_results": spark.createDataFrame(rows, "scan_id long, workspace_id string, scanned_at timestamp, payload string")}
    first = [scan(1, 1), scan(2, 20), scan(3, 20, "{broken")]
    root = run_folder(spark, "test_late")
    counts = lambda: {r.table_name: r.row_count for r in curated_row_counts(spark, root).collect()}
    refresh_lakehouse(spark, frame(first), root, "initial")
    assert (counts()["scanned_workspaces"], counts()["scan_quarantine"]) == (2, 1)
    refresh_lakehouse(spark, frame(first + [scan(4, 10)]), root, "incremental")    # lands late, between two loaded ones
    for mode in ("incremental", "initial"):
        refresh_lakehouse(spark, frame(first + [scan(4, 10)]), root, mode)
        assert (counts()["scanned_workspaces"], counts()["scan_quarantine"]) == (3, 1)
    database = "late_" + uuid.uuid4().hex
    for _ in range(2):
        publish_tables(spark, root, database)
        sql = "SELECT count(*) AS n, count(DISTINCT i.item_id) AS items FROM scanned_workspaces JOIN scanned_items i USING (workspace_id)"
        assert tuple(query_curated(spark, database, sql).first()) == (3, 1)
    assert spark.catalog.currentDatabase() == "default"


def test_json_validity_does_not_depend_on_the_schema(spark):
    from tenantlake.sources.scans import parse_scans
    texts = {'{"name": "a", "users": 5}': "a", ' {"name": "b"}\n': "b", "{}": None}
    broken = ["{'name': 'a'}", '{"name": "a"} x', '{"name": "a"}, {}', "[1]", "5", '{"name": "a"', "", None]
    rows = parse_scans(spark.createDataFrame([(t,) for t in [*texts, *broken]], "payload string")).collect()
    assert {r.payload: r.doc.name for r in rows if r.valid} == texts


@pytest.mark.parametrize("mode", ["initial", "incremental"])
@pytest.mark.parametrize("after", ["raw copy", "first table"])
def test_a_stopped_load_loses_nothing(spark, monkeypatch, mode, after):
    from tenantlake.plans import monitoring
    feeds = ["workspace_snapshots", "setting_snapshots"]
    landed = {f: read_table(spark, data_dir("sf0.001"), f) for f in feeds}
    early = {f: df.where("snapshot_date < '2026-09-20'") for f, df in landed.items()}
    tables = lambda root: {t: _rows(spark.read.parquet(f"{root}/curated/{t}")) for t in ("workspaces", "tenant_settings", "delegated_tenant_settings")}
    whole, stopped = run_folder(spark, "test_whole"), run_folder(spark, "test_stopped")
    monitoring.refresh_lakehouse(spark, landed, whole, "initial")
    if mode == "incremental":
        monitoring.refresh_lakehouse(spark, early, stopped, "initial")

    def stop(*args, real=monitoring.load_snapshot):
        if after == "first table" and not args[1].endswith("delegated_tenant_settings"):
            return real(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(monitoring, "load_snapshot", stop)
        for _ in range(2):
            with pytest.raises(InterruptedError):
                monitoring.refresh_lakehouse(spark, landed, stopped, mode)
    monitoring.refresh_lakehouse(spark, landed, stopped, "incremental")
    assert tables(stopped) == tables(whole)
    run = monitoring.refresh_lakehouse(spark, landed, stopped, "incremental")    # nothing is left to do
    assert {r.rows for r in spark.read.parquet(f"{stopped}/_run_log/*").where(F.col("run_id") == run).collect()} == {0}
    assert tables(stopped) == tables(whole)


def test_a_later_emptier_scan_leaves_nothing_behind(spark):
    from tenantlake.plans.scans import LEVEL_TABLES, load_scans
    full = '{"id": "w", "reports": [{"id": "r"}], "users": [{"identifier": "a@x"}], "datasets": [{"id": "d", "tables": [{"name": "t", "columns": [{"name": "c"}]}]}]}'
    scan = lambda k, text: (k, "w", dt.datetime(2026, 9, 1, k), text)
    frame = lambda *rows: spark.createDataFrame(rows, "scan_id long, workspace_id string, scanned_at timestamp, payload string")
    first, both = frame(scan(1, full), scan(2, "{broken")), frame(scan(1, full), scan(3, '{"id": "w"}'))
    again, once = run_folder(spark, "test_emptier"), run_folder(spark, "test_emptier")
    for rows in (first, both):
        load_scans(spark, rows, again)
    load_scans(spark, both, once)
    counts = lambda root: {t: spark.read.schema("x int").parquet(f"{root}/{t}").count() for t in [*LEVEL_TABLES.values(), "scan_quarantine"]}
    assert counts(again) == counts(once) and sum(counts(once).values()) == 1


def test_ids_and_numbers_that_end_in_a_line_break_are_rejected(spark):
    from tenantlake.functions.columns import decode_payload, is_guid, strict_double
    good = spark.createDataFrame([("0" * 8 + "-0000-0000-0000-" + "0" * 12, "YWI=", "1.5")], "a string, b string, c string")
    columns = [is_guid("a"), decode_payload("b"), strict_double("c")]
    assert tuple(good.select(*columns).first()) == (True, "ab", 1.5)
    broken = good.select(*(F.concat(c, F.lit("\n")).alias(c) for c in good.columns))
    assert tuple(broken.select(*columns).first()) == (False, None, None)


def test_a_load_reads_only_its_buckets_of_the_index(spark):
    from tenantlake.plans.curation import indexed_days
    root = run_folder(spark, "test_index")
    ids = ["1" * 8 + "-0000-0000-0000-" + "0" * 12, "A" * 8 + "-0000-0000-0000-" + "0" * 12]
    for k, i in enumerate(ids):
        load_activities(spark, _activity(spark, activity_id=i, creation_time=dt.datetime(2026, 9, 1 + k)), f"{root}/t", f"{root}/q", lookback_days=0)
    found = indexed_days(spark.createDataFrame([(ids[1],)], "activity_id string"), f"{root}/t_days")
    assert [r[0] for r in found.collect()] == [dt.date(2026, 9, 2)]
    assert "PartitionFilters: [bucket" in found._jdf.queryExecution().toString().replace("isnotnull(bucket", "bucket")


def test_only_repeated_keys_are_compared(spark):
    from tenantlake.operators import tables
    path = f"{run_folder(spark, 'test_compared')}/t"
    batch = lambda *rows: spark.createDataFrame([(k, dt.date(2026, 9, day), dt.datetime(2026, 10, at), v) for k, day, at, v in rows],
                                                "id string, day date, extracted_at timestamp, value string")
    tables.plan_merge(batch(("a", 1, 1, "old"), ("b", 1, 1, "stays"), ("c", 2, 1, "moves"), (None, 2, 1, "no id")), path, ["id"], "day").write()
    merge = tables.plan_merge(batch(("a", 1, 2, "new"), ("a", 1, 3, "newest"), ("c", 3, 2, "moved"), ("d", 1, 2, "added"), (None, 2, 1, "no id")),
                              path, ["id"], "day", lambda new, stored, own: {dt.date(2026, 9, 2)})
    assert {r.id for r in merge.compared.collect()} == {"a", "c", None}
    assert (merge.added, merge.replaced) == (1, 3)
    merge.write()
    assert {(r.id, r.day.day, r.value) for r in spark.read.parquet(path).collect()} == {
        ("a", 1, "newest"), ("b", 1, "stays"), ("c", 3, "moved"), ("d", 1, "added"), (None, 2, "no id")}


def test_many_small_files_of_a_partition_are_joined(spark, monkeypatch):
    from tenantlake.operators import tables
    monkeypatch.setattr(tables, "MOST_FILES", 2)
    path = f"{run_folder(spark, 'test_crowded')}/t"
    for k in range(6):
        tables.plan_merge(spark.createDataFrame([(k, dt.date(2026, 9, 1), dt.datetime(2026, 10, 1))], "id int, day date, extracted_at timestamp"),
                          path, ["id"], "day").write()
    stored = spark.read.parquet(path)
    assert sorted(r.id for r in stored.collect()) == list(range(6)) and len(stored.inputFiles()) <= 4
