"""Rebuilding the monitoring tables from landed history, week by week.

``replay_history`` loads what was extracted in each week on top of the tables that
the weeks before left, as the scheduled loads did at their time, and logs what
every load changed. The change is counted and logged before the table is written.
A replay that was stopped therefore repeats its last logged merge, which changes
nothing where it was complete, and goes on with the next week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators.tables import Merge, path_exists, plan_merge, register_table
from tenantlake.plans.curation import merge_activities
from tenantlake.plans.snapshots import (CAPACITY_COLUMNS, GIT_COLUMNS, SETTING_COLUMNS, SETTING_KEYS,
                                        WORKSPACE_COLUMNS, flatten_refreshables)
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

LOG_SCHEMA = "table_name string, run_week date, added long, replaced long, row_count long"


def _snapshots(keys: list[str], shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], Merge]:
    return lambda batch, path: plan_merge(shape(batch), path, [*keys, "snapshot_date"], "snapshot_date")


def _columns(names: list[str], condition: str = "true") -> Callable[[DataFrame], DataFrame]:
    return lambda batch: batch.where(condition).select(*names)


@dataclass
class Target:
    """A curated table: the feed it is loaded from and how a batch is merged into it."""

    feed: str
    merge: Callable[[DataFrame, str], Merge]


TARGETS = {
    "activities": Target("activity_log", lambda batch, path: merge_activities(batch.sparkSession, batch, path, f"{path}_quarantine")),
    "workspaces": Target("workspace_snapshots", _snapshots(["workspace_id"], _columns(WORKSPACE_COLUMNS))),
    "capacities": Target("capacity_snapshots", _snapshots(["capacity_id"], _columns(CAPACITY_COLUMNS))),
    "tenant_settings": Target("setting_snapshots", _snapshots(SETTING_KEYS, _columns(SETTING_COLUMNS, "scope_type = 'Tenant'"))),
    "delegated_tenant_settings": Target("setting_snapshots", _snapshots(SETTING_KEYS, _columns(SETTING_COLUMNS, "scope_type <> 'Tenant'"))),
    "capacity_refreshables": Target("refreshables", _snapshots(["item_id"], flatten_refreshables)),
    "git_connections": Target("git_connections", _snapshots(["workspace_id"], _columns(GIT_COLUMNS))),
}


def replay_history(spark: SparkSession, landed: dict[str, DataFrame], root: str, parallel_tables: int = 8) -> DataFrame:
    """Load ``landed`` (all rows of each feed by its name) into the tables under
    ``root``, by the week (from Monday) in which the rows were extracted. Returns the
    log: for each table and week with rows for it, how many keys were new, how many
    it had and were brought again, and its rows afterwards.

    Called again with the same ``root``, it continues after the last logged week; to
    take in weeks that have landed since, that is all it takes."""
    week = F.to_date(F.date_trunc("week", "extracted_at"))
    log = f"{root}/_log"

    def replay(name: str) -> None:
        target, path = TARGETS[name], f"{root}/{name}"
        rows = landed[target.feed]
        logged = {r.run_week: r.row_count for r in spark.read.schema(LOG_SCHEMA).parquet(f"{log}/{name}/*").collect()} \
            if path_exists(spark, f"{log}/{name}") else {}
        weeks = sorted(r[0] for r in rows.select(week).distinct().collect() if r[0])
        for monday in (w for w in weeks if not logged or w >= max(logged)):
            start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (monday, monday + dt.timedelta(days=7)))
            batch = rows.where((F.col("extracted_at") >= F.lit(start)) & (F.col("extracted_at") < F.lit(end)))
            merge = target.merge(batch, path)
            if monday not in logged:
                added, replaced = merge.added, merge.replaced
                if not added and not replaced:  # no row of this week is for this table
                    continue
                before = max(logged.items())[1] if logged else 0
                entry = spark.createDataFrame([(name, monday, added, replaced, before + added)], LOG_SCHEMA)
                entry.coalesce(1).write.mode("overwrite").parquet(f"{log}/{name}/{monday}")
                logged[monday] = before + added
            merge.write()

    names = [name for name, target in TARGETS.items() if target.feed in landed]
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        for done in [pool.submit(replay, name) for name in names]:
            done.result()
    return spark.read.schema(LOG_SCHEMA).parquet(f"{log}/*/*") if path_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def replay_weekly_loads(spark: SparkSession, base_dir: str, output: str | None = None, database: str | None = None) -> DataFrame:
    """Rebuild the monitoring tables from the landed feeds in weekly runs and report
    what every run changed. The tables can then be read by name, by default in a new
    database; with an existing ``output``, its tables are continued."""
    root = (output or run_folder(spark, "history")).rstrip("/")
    database = database or "history_" + root.rsplit("/", 1)[-1]
    feeds = dict.fromkeys(target.feed for target in TARGETS.values())
    log = replay_history(spark, {feed: read_table(spark, base_dir, feed) for feed in feeds}, root)
    for name in TARGETS:
        if path_exists(spark, f"{root}/{name}"):
            register_table(spark, database, name, f"{root}/{name}")
    return log


_VALID_ACTIVITY = """regexp_full_match(activity_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') AND creation_time <= extracted_at
  AND trim(user_id) <> '' AND (workspace_id IS NULL OR regexp_full_match(workspace_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))"""
REPLAY_WEEKLY_LOADS_SQL = f"""
WITH r AS (
  SELECT 'activities' AS t, extracted_at AS x, [activity_id] AS k FROM activity_log WHERE {_VALID_ACTIVITY}
  UNION ALL SELECT 'workspaces', extracted_at, [workspace_id, CAST(snapshot_date AS VARCHAR)] FROM workspace_snapshots
  UNION ALL SELECT 'capacities', extracted_at, [capacity_id, CAST(snapshot_date AS VARCHAR)] FROM capacity_snapshots
  UNION ALL SELECT 'capacity_refreshables', extracted_at, [item_id, CAST(snapshot_date AS VARCHAR)] FROM refreshables
  UNION ALL SELECT 'git_connections', extracted_at, [workspace_id, CAST(snapshot_date AS VARCHAR)] FROM git_connections
  UNION ALL SELECT CASE WHEN scope_type = 'Tenant' THEN 'tenant_settings' ELSE 'delegated_tenant_settings' END, extracted_at,
                   [setting_name, scope_type, scope_id, CAST(snapshot_date AS VARCHAR)] FROM setting_snapshots
), w AS (SELECT DISTINCT t, CAST(date_trunc('week', timezone('UTC', x)) AS DATE) AS week, k FROM r),
f AS (SELECT *, week = min(week) OVER (PARTITION BY t, k) AS is_new FROM w),
n AS (SELECT t, week, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS replaced FROM f GROUP BY 1, 2)
SELECT t AS table_name, week AS run_week, added, replaced,
       CAST(sum(added) OVER (PARTITION BY t ORDER BY week) AS BIGINT) AS row_count FROM n
"""
