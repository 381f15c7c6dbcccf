"""One entry point for the monitoring lakehouse load.

``refresh_lakehouse`` lands every feed raw and then curates the eight feeds
into their tables, in ``initial`` or ``incremental`` mode. A run log records,
per run and feed, when the feed finished and its latest extraction time; a
restarted run skips the feeds it already finished, and an incremental run
takes the extraction dates that have grown, late-landing ones included.
A journal names the dates of a feed before any of them is copied. Whatever stops a
run, the next one of either mode curates the dates that no finished run settled.
Every step replaces whole partitions (dates, days, scan dates), so repeating
a step cannot duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlake.functions.columns import utc_date
from tenantlake.operators.tables import (in_partitions, path_exists, read_back, register_table, stored_rows,
                                         write_partitions)
from tenantlake.plans.curation import load_activities
from tenantlake.plans.scans import LEVEL_TABLES, load_scans
from tenantlake.plans.snapshots import (CAPACITY_COLUMNS, GIT_COLUMNS, SETTING_COLUMNS,
                                        SETTING_KEYS, WORKSPACE_COLUMNS, flatten_refreshables,
                                        load_snapshot)
from tenantlake.session import run_folder, shared_root
from tenantlake.sources.tables import read_table

# Landed feed tables, the time column that orders their extraction, and
# the curated tables each one feeds.
FEEDS = {
    "activity_log": "extracted_at",
    "workspace_snapshots": "extracted_at",
    "capacity_snapshots": "extracted_at",
    "setting_snapshots": "extracted_at",
    "refreshables": "extracted_at",
    "git_connections": "extracted_at",
    "scan_results": "scanned_at",
}

_RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("mode", T.StringType()), T.StructField("watermark", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("finished_at", T.TimestampType()),
    T.StructField("step", T.LongType()),
])
_JOURNAL = "feed string, step long, load_date date"


def _run_log(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/_run_log"):  # no run has finished a feed yet
        return spark.createDataFrame([], _RUN_LOG)
    return spark.read.schema(_RUN_LOG).parquet(f"{root}/_run_log/*")


def _curate(spark: SparkSession, feed: str, batch: DataFrame, cur: str) -> None:
    if feed == "activity_log":
        load_activities(spark, batch, f"{cur}/activities", f"{cur}/activity_quarantine")
    elif feed == "workspace_snapshots":
        load_snapshot(batch, f"{cur}/workspaces", ["workspace_id"], WORKSPACE_COLUMNS)
    elif feed == "capacity_snapshots":
        load_snapshot(batch, f"{cur}/capacities", ["capacity_id"], CAPACITY_COLUMNS)
    elif feed == "setting_snapshots":
        tenant = F.col("scope_type") == "Tenant"
        load_snapshot(batch.where(tenant), f"{cur}/tenant_settings", SETTING_KEYS, SETTING_COLUMNS)
        load_snapshot(batch.where(~tenant), f"{cur}/delegated_tenant_settings", SETTING_KEYS, SETTING_COLUMNS)
    elif feed == "refreshables":
        load_snapshot(flatten_refreshables(batch), f"{cur}/capacity_refreshables", ["item_id"])
    elif feed == "git_connections":
        load_snapshot(batch, f"{cur}/git_connections", ["workspace_id"], GIT_COLUMNS)
    elif feed == "scan_results":
        load_scans(spark, batch, cur)


def _unsettled(spark: SparkSession, root: str, feed: str) -> tuple[int, set[dt.date | None]]:
    """The number of the feed's next step, and the dates that its earlier steps
    named after the last one that finished."""
    if not path_exists(spark, f"{root}/_journal"):
        return 1, set()
    steps = spark.read.schema(_JOURNAL).parquet(f"{root}/_journal/*").where(F.col("feed") == feed)
    finished = _run_log(spark, root).where(F.col("feed") == feed).agg(F.max("step")).first()[0] or 0
    named = steps.where(F.col("step") > finished).select("step", "load_date").distinct().collect()
    return max([finished, *(r.step for r in named)]) + 1, {r.load_date for r in named}


def _raw_rows(spark: SparkSession, feed: str, landed: DataFrame, root: str, everything: bool) -> tuple[int, DataFrame]:
    """Copy the feed's rows unchanged into the raw layer, partitioned by the
    date of their extraction, and read them back: curation only ever reads what
    was copied. Unless ``everything`` is asked for, these are the dates for which
    more rows have landed than the raw layer holds, whenever they landed, and those
    that an interrupted run left unsettled. Returns the number of this step too."""
    raw, dated = f"{root}/raw/{feed}", landed.withColumn("load_date", utc_date(FEEDS[feed]))
    landed_rows = dict(tuple(r) for r in dated.groupBy("load_date").count().collect())
    stored = None if everything else stored_rows(spark, raw, dated.schema)
    held = {} if stored is None else dict(tuple(r) for r in stored.groupBy("load_date").count().collect())
    step, dates = _unsettled(spark, root, feed)
    dates |= {day for day, n in landed_rows.items() if n > held.get(day, 0)}
    journal = spark.createDataFrame([(feed, step, day) for day in dates], _JOURNAL)
    journal.coalesce(1).write.mode("overwrite").parquet(f"{root}/_journal/{feed}-{step}")
    write_partitions(dated.where(in_partitions("load_date", dates)), raw, ["load_date"])
    return step, read_back(spark, raw, dated.schema).where(in_partitions("load_date", dates)).drop("load_date")


def refresh_lakehouse(spark: SparkSession, landed: dict[str, DataFrame], root: str,
                      mode: str = "initial", run_id: str | None = None,
                      parallel_feeds: int = 4) -> str:
    """Copy and curate every feed in ``landed`` (feed name to all its landed
    rows) under ``root``. ``mode`` is ``initial`` (load everything) or
    ``incremental`` (load the extraction dates that have grown). Dates that an
    interrupted run named but did not finish are loaded in any case. Pass the
    ``run_id`` of that run to skip the feeds it finished. Returns the run id."""
    if mode not in ("initial", "incremental"):
        raise ValueError("mode is 'initial' or 'incremental'")
    run_id = run_id or uuid.uuid4().hex
    log = _run_log(spark, root)
    done = {r.feed for r in log.where(F.col("run_id") == run_id).select("feed").collect()}

    def load_feed(feed: str, df: DataFrame) -> None:
        step, batch = _raw_rows(spark, feed, df, root, mode == "initial")
        stats = batch.agg(F.max(FEEDS[feed]).alias("wm"), F.count(F.lit(1)).alias("n")).first()
        if stats.n:
            _curate(spark, feed, batch, f"{root}/curated")
        entry = spark.createDataFrame(
            [(run_id, feed, mode, stats.wm, int(stats.n),
              dt.datetime.now(dt.timezone.utc), step)], _RUN_LOG)
        # one folder per run and feed: finishing a feed is a single write
        entry.coalesce(1).write.mode("overwrite").parquet(f"{root}/_run_log/{run_id}-{feed}")

    # Feeds are independent: their Spark jobs run concurrently from driver
    # threads and share the cluster.
    todo = [(feed, df) for feed, df in landed.items() if feed not in done]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_feeds, len(todo) or 1))) as pool:
        for f in [pool.submit(load_feed, feed, df) for feed, df in todo]:
            f.result()
    return run_id


CURATED_TABLES = ["activities", "workspaces", "capacities", "tenant_settings",
                  "delegated_tenant_settings", "capacity_refreshables", "git_connections",
                  "scanned_workspaces", "scan_quarantine"]


def curated_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` of every curated table (0 when absent)."""
    parts = []
    for name in CURATED_TABLES:
        path = f"{root}/curated/{name}"
        rows = spark.read.schema("x int").parquet(path) if path_exists(spark, path) else spark.range(0)
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def refresh_monitoring_lakehouse(spark: SparkSession, base_dir: str, output: str | None = None
                                 ) -> DataFrame:
    """Load the landed feeds under ``base_dir`` as an initial run over the
    first half of the extraction span and an incremental run over the rest,
    then report the rows of every curated table. With an existing ``output``,
    the load continues its tables."""
    root = output or run_folder(spark, "lakehouse")
    landed = {feed: read_table(spark, base_dir, feed) for feed in FEEDS}
    if not path_exists(spark, f"{root}/_run_log"):
        spans = [landed[f].agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")) for f, ts in FEEDS.items()]
        low, high = reduce(DataFrame.unionByName, spans).agg(F.min("lo"), F.max("hi")).first()
        cut = None if low is None else low + (high - low) / 2
        first = {f: df if cut is None else df.where(F.col(FEEDS[f]) < F.lit(cut)) for f, df in landed.items()}
        refresh_lakehouse(spark, first, root, "initial")
    refresh_lakehouse(spark, landed, root, "incremental")
    return curated_row_counts(spark, root)


REFRESH_MONITORING_LAKEHOUSE_SQL = """
SELECT 'activities' AS table_name, count(DISTINCT activity_id) AS row_count FROM activity_log
UNION ALL SELECT 'workspaces', count(*) FROM (SELECT DISTINCT workspace_id, snapshot_date FROM workspace_snapshots)
UNION ALL SELECT 'capacities', count(*) FROM (SELECT DISTINCT capacity_id, snapshot_date FROM capacity_snapshots)
UNION ALL SELECT 'tenant_settings', count(*) FROM (SELECT DISTINCT setting_name, scope_type, scope_id, snapshot_date
                                                   FROM setting_snapshots WHERE scope_type = 'Tenant')
UNION ALL SELECT 'delegated_tenant_settings', count(*) FROM (SELECT DISTINCT setting_name, scope_type, scope_id, snapshot_date
                                                             FROM setting_snapshots WHERE scope_type <> 'Tenant')
UNION ALL SELECT 'capacity_refreshables', count(*) FROM (SELECT DISTINCT item_id, snapshot_date FROM refreshables)
UNION ALL SELECT 'git_connections', count(*) FROM (SELECT DISTINCT workspace_id, snapshot_date FROM git_connections)
UNION ALL SELECT 'scanned_workspaces', count(*) FROM (SELECT DISTINCT workspace_id, CAST(timezone('UTC', scanned_at) AS DATE)
                                                      FROM scan_results WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
UNION ALL SELECT 'scan_quarantine', count(*) FROM scan_results
                                    WHERE NOT (json_valid(payload) AND json_type(payload) = 'OBJECT')
"""


# Ad hoc question over the curated tables: activities and users per capacity
# SKU and workspace type.
CURATED_EXAMPLE_SQL = """
SELECT c.sku, w.workspace_type, count(*) AS activities, count(DISTINCT lower(trim(a.user_id))) AS users
FROM activities a
LEFT JOIN (SELECT workspace_id, workspace_type FROM workspaces
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM workspaces)) w
  ON w.workspace_id = a.workspace_id
LEFT JOIN (SELECT capacity_id, max_by(sku, snapshot_date) AS sku FROM capacities GROUP BY capacity_id) c
  ON c.capacity_id = a.capacity_id
GROUP BY c.sku, w.workspace_type
"""


def publish_tables(spark: SparkSession, root: str, database: str) -> None:
    """Make the curated tables under ``root`` that hold rows readable as tables
    of ``database``."""
    for name in dict.fromkeys([*CURATED_TABLES, *LEVEL_TABLES.values()]):
        path = f"{root}/curated/{name}"
        if path_exists(spark, path) and not spark.read.schema("x int").parquet(path).isEmpty():
            register_table(spark, database, name, path)


def query_curated(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Run ``sql`` with the tables of ``database`` under their plain names."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)


def sql_over_curated(spark: SparkSession, base_dir: str, sql: str = CURATED_EXAMPLE_SQL,
                     database: str | None = None) -> DataFrame:
    """Answer ``sql`` over the curated monitoring tables, by name. Without a
    ``database`` that holds them, the landed feeds are loaded into a new one."""
    if database is None:
        root = run_folder(spark, "lakehouse")
        database = "monitoring_" + root.rsplit("/", 1)[1]
        refresh_lakehouse(spark, {feed: read_table(spark, base_dir, feed) for feed in FEEDS}, root)
        publish_tables(spark, root, database)
    return query_curated(spark, database, sql)


#: The feeds of dated snapshots, with the column that names their entities.
SNAPSHOT_ENTITIES = {"workspace_snapshots": "workspace_id", "capacity_snapshots": "capacity_id",
                     "setting_snapshots": "setting_name", "refreshables": "item_id",
                     "git_connections": "workspace_id"}


def feed_completeness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each feed has data for every expected date, when it began to
    arrive, when it was complete, and its size beside that of the date before.

    Activities are expected on every day of their span, and each snapshot feed on
    every date that any of them has."""
    def arrivals(feed: str, entity: str, date: F.Column) -> DataFrame:
        rows = read_table(spark, base_dir, feed).select(F.lit(feed).alias("feed"), date.alias("data_date"), F.col(entity).alias("entity"), "extracted_at")
        return (rows.where("data_date is not null").groupBy("feed", "data_date", "entity").agg(F.min("extracted_at").alias("arrived"))
                .groupBy("feed", "data_date").agg(F.count("entity").alias("entities"), F.min("arrived").alias("first_extracted_at"),
                                                  F.max(F.when(F.col("entity").isNotNull(), F.col("arrived"))).alias("complete_at")))

    shared_root(spark)
    snapshots = reduce(DataFrame.unionByName, [arrivals(f, e, F.col("snapshot_date")) for f, e in SNAPSHOT_ENTITIES.items()]).checkpoint()
    activities = arrivals("activity_log", "activity_id", utc_date("creation_time")).checkpoint()
    span = activities.agg(F.min("data_date").alias("a"), F.max("data_date").alias("b")).where("a is not null")
    feeds = F.explode(F.array(*map(F.lit, SNAPSHOT_ENTITIES))).alias("feed")
    expected = (snapshots.select("data_date").distinct().select(feeds, "data_date")
                .union(span.select(F.lit("activity_log"), F.explode(F.sequence("a", "b")))))
    before = Window.partitionBy("feed").orderBy("data_date")
    return (expected.join(snapshots.union(activities), ["feed", "data_date"], "left").fillna(0, ["entities"])
            .select("feed", "data_date", "entities", F.lag("entities").over(before).alias("previous_entities"),
                    "first_extracted_at", "complete_at"))


FEED_COMPLETENESS_AUDIT_SQL = """
WITH s AS (
  SELECT 'workspace_snapshots' AS feed, snapshot_date AS d, workspace_id AS e, extracted_at AS x FROM workspace_snapshots
  UNION ALL SELECT 'capacity_snapshots', snapshot_date, capacity_id, extracted_at FROM capacity_snapshots
  UNION ALL SELECT 'setting_snapshots', snapshot_date, setting_name, extracted_at FROM setting_snapshots
  UNION ALL SELECT 'refreshables', snapshot_date, item_id, extracted_at FROM refreshables
  UNION ALL SELECT 'git_connections', snapshot_date, workspace_id, extracted_at FROM git_connections
), a AS (SELECT 'activity_log' AS feed, CAST(timezone('UTC', creation_time) AS DATE) AS d, activity_id AS e, extracted_at AS x FROM activity_log),
expected AS (
  SELECT f.feed, t.d FROM (SELECT DISTINCT feed FROM s) f CROSS JOIN (SELECT DISTINCT d FROM s) t
  UNION ALL SELECT 'activity_log', CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) FROM a
), firsts AS (SELECT feed, d, e, min(x) AS x FROM (SELECT * FROM s UNION ALL SELECT * FROM a) u GROUP BY 1, 2, 3),
days AS (SELECT feed, d, count(e) AS n, min(x) AS lo, max(x) FILTER (e IS NOT NULL) AS hi FROM firsts GROUP BY 1, 2)
SELECT feed, d AS data_date, coalesce(n, 0) AS entities,
       lag(coalesce(n, 0)) OVER (PARTITION BY feed ORDER BY d) AS previous_entities, lo AS first_extracted_at, hi AS complete_at
FROM expected LEFT JOIN days USING (feed, d)
"""
