"""Weekly replays of landed history and the published reporting model."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import compare, data_dir
from tenantlake.operators.tables import Merge
from tenantlake.plans import history
from tenantlake.plans.reporting_model import MODEL_TABLES, PUBLISH_REPORTING_MODEL_SQL, publish_reporting_model, with_inferred
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark):
    """A few weeks of two feeds."""
    early = F.col("extracted_at") < "2026-09-24"
    return {feed: read_table(spark, data_dir("sf0.001"), feed).where(early) for feed in ("activity_log", "workspace_snapshots", "setting_snapshots")}


@pytest.mark.slow
def test_a_stopped_replay_ends_with_the_log_and_tables_of_a_whole_one(spark, landed, monkeypatch):
    tables = lambda root: {t: _rows(spark.read.parquet(f"{root}/{t}")) for t in ("activities", "workspaces", "tenant_settings", "delegated_tenant_settings")}
    whole, stopped = run_folder(spark, "test_replay"), run_folder(spark, "test_replay")
    log = _rows(history.replay_history(spark, landed, whole))
    write, calls = Merge.write, []

    def stop(merge):
        calls.append(merge.path)
        if len(calls) % 5 == 3:
            raise InterruptedError      # counted and logged, not written
        write(merge)
        if len(calls) % 5 == 0:
            raise InterruptedError      # written, but not known to be complete

    with monkeypatch.context() as patch:
        patch.setattr(Merge, "write", stop)
        for _ in range(3):
            with pytest.raises(InterruptedError):
                history.replay_history(spark, landed, stopped, parallel_tables=1)
    assert _rows(history.replay_history(spark, landed, stopped)) == log
    assert tables(stopped) == tables(whole)
    assert _rows(history.replay_history(spark, landed, stopped)) == log
    full = _rows(landed["activity_log"].select("activity_id").distinct())
    assert [r[:1] for r in _rows(spark.read.parquet(f"{whole}/activities").select("activity_id"))] == full


def test_keys_brought_again_are_replaced(spark):
    row = lambda key, day, name, date=dt.date(2026, 9, 1): (key, date, dt.datetime(2026, 9, day, 12), name, "Workspace", "Active", None, None, None)
    columns = ("workspace_id string, snapshot_date date, extracted_at timestamp, workspace_name string, workspace_type string, "
               "state string, capacity_id string, is_on_dedicated_capacity boolean, description string")
    rows = [row("a", 1, "old"), row("b", 6, "stays"), row("a", 7, "new"), row("c", 8, "late"), row("c", 8, "late"), row("b", 21, "other", dt.date(2026, 9, 21))]
    root = run_folder(spark, "test_replay")
    log = history.replay_history(spark, {"workspace_snapshots": spark.createDataFrame(rows, columns)}, root)
    assert sorted(tuple(r) for r in log.collect()) == [("workspaces", dt.date(2026, 8, 31), 2, 0, 2), ("workspaces", dt.date(2026, 9, 7), 1, 1, 3), ("workspaces", dt.date(2026, 9, 21), 1, 0, 4)]
    stored = {(r.workspace_id, r.snapshot_date.day): r.workspace_name for r in spark.read.parquet(f"{root}/workspaces").collect()}
    assert stored == {("a", 1): "new", ("b", 1): "stays", ("c", 1): "late", ("b", 21): "other"}


def test_inferred_members(spark):
    listed = spark.createDataFrame([("a", "listed", "x"), (None, "no member", "x")], "id string, name string, kind string")
    at = lambda day: dt.datetime(2026, 9, day)
    facts = spark.createDataFrame([("a", "fact", at(1), "1"), ("b", "old", at(1), "2"), ("b", "new", at(2), "3"), (None, "none", at(3), "4")],
                                  "id string, named string, creation_time timestamp, activity_id string")
    assert _rows(with_inferred(listed, facts, "id", {"name": "named"})) == [("a", "listed", "x", False), ("b", "new", None, True)]


def test_every_fact_finds_one_member_by_name(spark):
    base, folder, database = data_dir("sf0.001"), run_folder(spark, "test_model"), "model_" + uuid.uuid4().hex
    assert not compare(publish_reporting_model(spark, base, folder, database), base, PUBLISH_REPORTING_MODEL_SQL)
    once = {t: _rows(spark.table(f"{database}.{t}")) for t in MODEL_TABLES}
    publish_reporting_model(spark, base, folder, database)
    later = spark.newSession()
    assert {t: _rows(later.table(f"{database}.{t}")) for t in MODEL_TABLES} == once
    for key, dimension in [("user_key", "dim_users"), ("workspace_id", "dim_workspaces"), ("capacity_id", "dim_capacities"), ("item_id", "dim_items"), ("activity_date", "dim_dates")]:
        facts, found = later.sql(f"SELECT (SELECT count({key}) FROM {database}.fact_activities), "
                                 f"(SELECT count(*) FROM {database}.fact_activities JOIN {database}.{dimension} USING ({key}))").first()
        assert facts == found > 0, key
