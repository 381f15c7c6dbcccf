"""Activity analytics over the landed activity feed.

Every job starts from one row per ``activity_id`` (its latest extraction)
and identifies users by their trimmed, lower-cased principal name. Each job
is a function ``(spark, base_dir) -> DataFrame`` reading the landed tables
under ``base_dir``; the ``*_SQL`` constants state the same results in plain
SQL over tables of the same names, for checking the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.functions.columns import is_guid, user_key, utc_date
from tenantlake.operators.dedup import (current_rows, distinct_activities,
                                        rows_at_latest_date, snapshot_rows, with_activity_keys)
from tenantlake.operators.tables import kept_aside
from tenantlake.operators.timeseries import (as_of_join, rolling_distinct, sessionize,
                                             trailing_baseline)
from tenantlake.session import run_folder, shared_root
from tenantlake.sources.tables import read_table

# Shared SQL prelude: one row per activity from its latest extraction.
ACTIVITIES_CTE = """
WITH acts AS (
  SELECT *, lower(trim(user_id)) AS user_key,
         CAST(timezone('UTC', creation_time) AS DATE) AS activity_date
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY extracted_at DESC) AS rn
        FROM activity_log) t
  WHERE rn = 1
)
"""


def activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct activities with ``user_key`` and ``activity_date``."""
    return with_activity_keys(distinct_activities(read_table(spark, base_dir, "activity_log")))


def daily_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and activity type: activities, distinct users and failures
    (``is_success`` false; unknown outcomes are not failures)."""
    return (activities(spark, base_dir)
            .groupBy("activity_date", "activity")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_distinct("user_key").alias("users"),
                 F.count(F.when(~F.col("is_success"), 1)).alias("failures")))


DAILY_ACTIVITY_SUMMARY_SQL = ACTIVITIES_CTE + """
SELECT activity_date, activity, count(*) AS activities, count(DISTINCT user_key) AS users,
       count(*) FILTER (WHERE is_success = false) AS failures
FROM acts GROUP BY activity_date, activity
"""


def daily_active_users_by_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and activities per day and capacity; activity off any
    capacity forms the NULL group."""
    return (activities(spark, base_dir)
            .groupBy("activity_date", "capacity_id")
            .agg(F.count_distinct("user_key").alias("users"),
                 F.count(F.lit(1)).alias("activities")))


DAILY_ACTIVE_USERS_BY_CAPACITY_SQL = ACTIVITIES_CTE + """
SELECT activity_date, capacity_id, count(DISTINCT user_key) AS users, count(*) AS activities
FROM acts GROUP BY activity_date, capacity_id
"""


def top_viewed_reports(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most viewed reports of every workspace (ties by item id).
    The view counts are aggregated first, so the ranking window only sees one
    row per report, and Spark keeps a partial top-``top`` per task."""
    views = (activities(spark, base_dir)
             .where((F.col("activity") == "ViewReport") & F.col("workspace_id").isNotNull()
                    & F.col("item_id").isNotNull())
             .groupBy("workspace_id", "item_id").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("workspace_id").orderBy(F.col("views").desc(), F.col("item_id"))
    return (views.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("workspace_id", "rank", "item_id", "views"))


TOP_VIEWED_REPORTS_SQL = ACTIVITIES_CTE + """
SELECT workspace_id, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT workspace_id, item_id, views,
         row_number() OVER (PARTITION BY workspace_id ORDER BY views DESC, item_id) AS rank
  FROM (SELECT workspace_id, item_id, count(*) AS views FROM acts
        WHERE activity = 'ViewReport' AND workspace_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY workspace_id, item_id) v) r
WHERE rank <= 5
"""


def inactive_workspaces(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Active shared workspaces of the latest snapshot with no activity in the
    last ``days`` days of the data, with their last activity ever."""
    acts = activities(spark, base_dir)
    end = acts.select(F.max("activity_date")).scalar()
    acts = acts.where(F.col("workspace_id").isNotNull())
    candidates = (rows_at_latest_date(read_table(spark, base_dir, "workspace_snapshots"),
                                      ["workspace_id"])
                  .where((F.col("workspace_type") == "Workspace") & (F.col("state") == "Active"))
                  .select("workspace_id", "workspace_name"))
    per_ws = acts.groupBy("workspace_id").agg(
        F.max("creation_time").alias("last_activity"),
        F.max("activity_date").alias("last_date"))
    return (candidates.join(per_ws, "workspace_id", "left")
            .where(F.col("last_date").isNull()
                   | (F.col("last_date") < F.date_sub(end, days - 1)))
            .select("workspace_id", "workspace_name", "last_activity"))


INACTIVE_WORKSPACES_SQL = ACTIVITIES_CTE + """
, ws AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY extracted_at DESC) rn
                 FROM workspace_snapshots
                 WHERE snapshot_date = (SELECT max(snapshot_date) FROM workspace_snapshots)) t
  WHERE rn = 1 AND workspace_type = 'Workspace' AND state = 'Active'
), e AS (SELECT max(activity_date) AS end_date FROM acts)
SELECT w.workspace_id, w.workspace_name,
       (SELECT max(creation_time) FROM acts a WHERE a.workspace_id = w.workspace_id) AS last_activity
FROM ws w
WHERE NOT EXISTS (SELECT 1 FROM acts a, e WHERE a.workspace_id = w.workspace_id
                  AND a.activity_date BETWEEN e.end_date - 29 AND e.end_date)
"""


def user_first_last_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first and last activity, distinct active days, activities."""
    return (activities(spark, base_dir).groupBy("user_key")
            .agg(F.min("creation_time").alias("first_time"),
                 F.max("creation_time").alias("last_time"),
                 F.count_distinct("activity_date").cast("int").alias("active_days"),
                 F.count(F.lit(1)).alias("activities")))


USER_FIRST_LAST_ACTIVITY_SQL = ACTIVITIES_CTE + """
SELECT user_key, min(creation_time) AS first_time, max(creation_time) AS last_time,
       CAST(count(DISTINCT activity_date) AS INTEGER) AS active_days, count(*) AS activities
FROM acts GROUP BY user_key
"""


def new_users_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users seen for the first time on each day."""
    firsts = activities(spark, base_dir).groupBy("user_key").agg(
        F.min("creation_time").alias("first_time"))
    return (firsts.groupBy(utc_date("first_time").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("new_users")))


NEW_USERS_PER_DAY_SQL = ACTIVITIES_CTE + """
SELECT CAST(timezone('UTC', first_time) AS DATE) AS activity_date, count(*) AS new_users
FROM (SELECT user_key, min(creation_time) AS first_time FROM acts GROUP BY user_key) f
GROUP BY 1
"""


def approx_distinct_users_daily(spark: SparkSession, base_dir: str,
                                relative_error: float = 0.01) -> DataFrame:
    """Distinct users per day from a HyperLogLog++ sketch per day (memory
    fixed by ``relative_error``). Repeated rows cannot change a distinct
    count, so the raw feed is sketched without first removing copies."""
    log = read_table(spark, base_dir, "activity_log")
    return (log.groupBy(utc_date("creation_time").alias("activity_date"))
            .agg(F.approx_count_distinct(user_key("user_id"), relative_error)
                 .cast("double").alias("users_estimate")))


def approx_user_activity_quantiles(spark: SparkSession, base_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per capacity, the 50th, 90th and 99th percentile of activities per
    user, from Spark's mergeable quantile sketch (rank error 1/accuracy)."""
    per_user = (activities(spark, base_dir).where(F.col("capacity_id").isNotNull())
                .groupBy("capacity_id", "user_key").agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy("capacity_id")
            .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
            .select("capacity_id", "users",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_top_items(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Items receiving at least ``share`` of all item activity (repeats
    included), from one pass with Spark's frequent-items sketch. The
    sketch tracks 100 / ``share`` items, so its counts are off by well under a
    tenth of ``share``."""
    items = read_table(spark, base_dir, "activity_log").where("item_id is not null")
    top = F.expr(f"approx_top_k(item_id, {int(2 / share)}, {int(100 / share)})")
    return (items.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
            .select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(0.95 * share) * F.col("n"))
            .select(F.col("t.item").alias("item_id"), F.col("t.count").cast("double").alias("approx_activities")))


def activity_hourly_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities by UTC weekday (1 = Monday) and hour of day."""
    return (activities(spark, base_dir)
            .groupBy((F.weekday("creation_time") + 1).alias("weekday"),
                     F.hour("creation_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("activities")))


ACTIVITY_HOURLY_HEATMAP_SQL = ACTIVITIES_CTE + """
SELECT CAST(isodow(timezone('UTC', creation_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', creation_time)) AS INTEGER) AS hour, count(*) AS activities
FROM acts GROUP BY 1, 2
"""


def failed_activity_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate per activity type over activities with a known outcome."""
    return (activities(spark, base_dir).where(F.col("is_success").isNotNull())
            .groupBy("activity")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count(F.when(~F.col("is_success"), 1)).alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("total")))


FAILED_ACTIVITY_RATES_SQL = ACTIVITIES_CTE + """
SELECT activity, count(*) AS total, count(*) FILTER (WHERE NOT is_success) AS failures,
       count(*) FILTER (WHERE NOT is_success) / count(*) AS failure_rate
FROM acts WHERE is_success IS NOT NULL GROUP BY activity
"""


def late_activity_report(spark: SparkSession, base_dir: str, hours: int = 48) -> DataFrame:
    """Activities first extracted more than ``hours`` after they happened."""
    log = read_table(spark, base_dir, "activity_log")
    first = log.groupBy("activity_id").agg(
        F.min("extracted_at").alias("first_extracted_at"),
        F.min_by("creation_time", "extracted_at").alias("creation_time"))
    delay_us = F.unix_micros("first_extracted_at") - F.unix_micros("creation_time")
    return (first.where(delay_us > hours * 3_600_000_000)
            .select("activity_id", "creation_time", "first_extracted_at",
                    (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")))


LATE_ACTIVITY_REPORT_SQL = """
SELECT activity_id, creation_time, first_extracted_at,
       (epoch_us(first_extracted_at) - epoch_us(creation_time)) / 3600000000.0 AS delay_hours
FROM (SELECT activity_id, min(extracted_at) AS first_extracted_at,
             arg_min(creation_time, extracted_at) AS creation_time
      FROM activity_log GROUP BY activity_id) f
WHERE epoch_us(first_extracted_at) - epoch_us(creation_time) > 48 * 3600000000
"""


def duplicate_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities landed more than once: all copies, and how many distinct
    extractions (more than one means a re-extraction, not a page retry)."""
    log = read_table(spark, base_dir, "activity_log")
    return (log.groupBy("activity_id")
            .agg(F.count(F.lit(1)).cast("int").alias("copies"),
                 F.count_distinct("extracted_at").cast("int").alias("extractions"))
            .where(F.col("copies") >= 2))


DUPLICATE_ACTIVITY_REPORT_SQL = """
SELECT activity_id, CAST(count(*) AS INTEGER) AS copies,
       CAST(count(DISTINCT extracted_at) AS INTEGER) AS extractions
FROM activity_log GROUP BY activity_id HAVING count(*) >= 2
"""


def user_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user, split by more than ``gap_minutes`` idle."""
    acts = activities(spark, base_dir).select("user_key", "creation_time")
    return sessionize(acts, "user_key", "creation_time", gap_seconds=gap_minutes * 60)


USER_SESSIONS_SQL = ACTIVITIES_CTE + """
, g AS (
  SELECT user_key, creation_time,
         CASE WHEN lag(creation_time) OVER (PARTITION BY user_key ORDER BY creation_time) IS NULL
                OR epoch_us(creation_time) - epoch_us(lag(creation_time) OVER (PARTITION BY user_key ORDER BY creation_time)) > 1800000000
              THEN 1 ELSE 0 END AS starts
  FROM acts
), s AS (
  SELECT user_key, creation_time,
         sum(starts) OVER (PARTITION BY user_key ORDER BY creation_time, starts DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_key, min(creation_time) AS session_start, max(creation_time) AS session_end,
       count(*) AS activities
FROM s GROUP BY user_key, sid
"""


def workspace_activity_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of workspaces by activities within each capacity."""
    counts = (activities(spark, base_dir)
              .where(F.col("capacity_id").isNotNull() & F.col("workspace_id").isNotNull())
              .groupBy("capacity_id", "workspace_id").agg(F.count(F.lit(1)).alias("activities")))
    w = Window.partitionBy("capacity_id").orderBy(F.col("activities").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


WORKSPACE_ACTIVITY_RANK_SQL = ACTIVITIES_CTE + """
SELECT capacity_id, workspace_id, activities,
       CAST(dense_rank() OVER (PARTITION BY capacity_id ORDER BY activities DESC) AS INTEGER) AS rank
FROM (SELECT capacity_id, workspace_id, count(*) AS activities FROM acts
      WHERE capacity_id IS NOT NULL AND workspace_id IS NOT NULL
      GROUP BY capacity_id, workspace_id) c
"""


def rolling_active_users(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Distinct users per capacity over the ``days`` days ending on each day
    the capacity had activity."""
    acts = activities(spark, base_dir).where(F.col("capacity_id").isNotNull())
    return (rolling_distinct(acts, "capacity_id", "activity_date", "user_key", days)
            .select("capacity_id", "activity_date",
                    F.col("distinct_count").alias("users_7d")))


ROLLING_ACTIVE_USERS_SQL = ACTIVITIES_CTE + """
, days AS (SELECT DISTINCT capacity_id, activity_date FROM acts WHERE capacity_id IS NOT NULL)
SELECT d.capacity_id, d.activity_date, count(DISTINCT a.user_key) AS users_7d
FROM days d JOIN acts a ON a.capacity_id = d.capacity_id
 AND a.activity_date BETWEEN d.activity_date - 6 AND d.activity_date
GROUP BY d.capacity_id, d.activity_date
"""


def activity_volume_anomalies(spark: SparkSession, base_dir: str, window_days: int = 14,
                              threshold: float = 3.0) -> DataFrame:
    """Workspace days whose activity count lies more than ``threshold``
    standard deviations above the mean of the ``window_days`` days before."""
    daily = (activities(spark, base_dir).where(F.col("workspace_id").isNotNull())
             .groupBy("workspace_id", "activity_date").agg(F.count(F.lit(1)).alias("activities")))
    scored = trailing_baseline(daily, "workspace_id", "activity_date", "activities", window_days)
    z = (F.col("activities") - F.col("baseline_mean")) / F.col("baseline_std")
    return (scored.where(F.col("baseline_std") > 0).withColumn("z", z)
            .where(F.col("z") > threshold)
            .select("workspace_id", "activity_date", "activities", "baseline_mean",
                    "baseline_std", "z"))


ACTIVITY_VOLUME_ANOMALIES_SQL = ACTIVITIES_CTE + """
, daily AS (SELECT workspace_id, activity_date, count(*) AS n FROM acts
            WHERE workspace_id IS NOT NULL GROUP BY 1, 2),
cal AS (
  SELECT workspace_id, CAST(d AS DATE) AS activity_date
  FROM (SELECT workspace_id, min(activity_date) AS f, max(activity_date) AS l FROM daily GROUP BY 1) b,
       generate_series(CAST(b.f AS TIMESTAMP), CAST(b.l AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
), full_days AS (
  SELECT c.workspace_id, c.activity_date, coalesce(d.n, 0) AS n,
         row_number() OVER (PARTITION BY c.workspace_id ORDER BY c.activity_date) AS idx
  FROM cal c LEFT JOIN daily d USING (workspace_id, activity_date)
), scored AS (
  SELECT workspace_id, activity_date, n, idx,
         avg(n) OVER w AS baseline_mean, stddev_pop(n) OVER w AS baseline_std
  FROM full_days WINDOW w AS (PARTITION BY workspace_id ORDER BY activity_date
                              ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT workspace_id, activity_date, n AS activities, baseline_mean, baseline_std,
       (n - baseline_mean) / baseline_std AS z
FROM scored
WHERE idx > 14 AND n > 0 AND baseline_std > 0 AND (n - baseline_mean) / baseline_std > 3
"""


def data_export_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report exports per user, workspace and export format."""
    fmt = F.upper(F.get_json_object("details", "$.exportFormat"))
    return (activities(spark, base_dir).where(F.col("activity") == "ExportReport")
            .groupBy("user_key", "workspace_id", fmt.alias("export_format"))
            .agg(F.count(F.lit(1)).alias("exports"),
                 F.max("creation_time").alias("last_export")))


DATA_EXPORT_AUDIT_SQL = ACTIVITIES_CTE + """
SELECT user_key, workspace_id,
       upper(CASE WHEN json_valid(details) THEN json_extract_string(details, '$.exportFormat') END)
         AS export_format,
       count(*) AS exports, max(creation_time) AS last_export
FROM acts WHERE activity = 'ExportReport' GROUP BY 1, 2, 3
"""


def item_activity_drilldown(spark: SparkSession, base_dir: str,
                            item_ids: Iterable[str] | None = None) -> DataFrame:
    """Per selected item, day and activity type: activities, users, first
    and last time. Without ``item_ids``, the items seen in the busiest
    workspace are selected (the choice stays a one-row join, not a
    driver-side list)."""
    acts = activities(spark, base_dir)
    if item_ids is None:
        # Both choices need only the items of each workspace with their counts.
        shared_root(spark)
        seen = (acts.where(F.col("workspace_id").isNotNull()).groupBy("workspace_id", "item_id")
                .agg(F.count(F.lit(1)).alias("n")).checkpoint())
        busiest = (seen.groupBy("workspace_id").agg(F.sum("n").alias("n"))
                   .orderBy(F.col("n").desc(), F.col("workspace_id")).limit(1)
                   .select("workspace_id"))
        selected = seen.join(busiest, "workspace_id", "left_semi").where(F.col("item_id").isNotNull()).select("item_id").distinct()
    else:
        selected = spark.createDataFrame([(i,) for i in sorted(set(item_ids))], "item_id string")
    return (acts.join(selected, "item_id", "left_semi")
            .groupBy("item_id", "activity_date", "activity")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_distinct("user_key").alias("users"),
                 F.min("creation_time").alias("first_time"),
                 F.max("creation_time").alias("last_time")))


ITEM_ACTIVITY_DRILLDOWN_SQL = ACTIVITIES_CTE + """
, busiest AS (SELECT workspace_id FROM acts WHERE workspace_id IS NOT NULL
              GROUP BY workspace_id ORDER BY count(*) DESC, workspace_id LIMIT 1),
sel AS (SELECT DISTINCT item_id FROM acts WHERE item_id IS NOT NULL
        AND workspace_id = (SELECT workspace_id FROM busiest))
SELECT item_id, activity_date, activity, count(*) AS activities,
       count(DISTINCT user_key) AS users, min(creation_time) AS first_time,
       max(creation_time) AS last_time
FROM acts WHERE item_id IN (SELECT item_id FROM sel) GROUP BY 1, 2, 3
"""


def capacity_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each capacity's latest name, SKU and region, with the region's
    continent. The region dimension is a fixed, hand-kept list of regions,
    so it is broadcast. The result is stored first: see :func:`enrich_activities`."""
    caps = current_rows(read_table(spark, base_dir, "capacity_snapshots"), ["capacity_id"])
    regions = read_table(spark, base_dir, "region_sites").select(
        F.col("region_name").alias("region"), "continent")
    return kept_aside(caps.select("capacity_id", F.col("display_name").alias("capacity_name"), "sku",
                                  "region")
                      .join(F.broadcast(regions), "region", "left"))


CAPACITY_ATTRIBUTES_CTE = """
, caps AS (
  SELECT c.capacity_id, c.display_name AS capacity_name, c.sku, c.region, r.continent
  FROM (SELECT *, row_number() OVER (PARTITION BY capacity_id
                                     ORDER BY snapshot_date DESC, extracted_at DESC) rn
        FROM capacity_snapshots) c
  LEFT JOIN region_sites r ON r.region_name = c.region
  WHERE c.rn = 1
)
"""


def enrich_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities with their workspace type and their capacity's name, SKU,
    region and continent; activities matching nothing keep NULLs.

    Both dimensions are one row per key, so the left joins never multiply
    activities. Spark broadcasts them when their measured size allows and
    otherwise sort-merge joins. A busy workspace, or all activities without a
    capacity, would then meet in one task. Adaptive execution splits them only
    where both sides come straight from a shuffle, so the dimensions are stored
    before the join, not computed within it."""
    acts = activities(spark, base_dir)
    workspaces = kept_aside(current_rows(read_table(spark, base_dir, "workspace_snapshots"),
                                         ["workspace_id"]).select("workspace_id", "workspace_type"))
    return (acts.join(workspaces, "workspace_id", "left")
            .join(capacity_attributes(spark, base_dir), "capacity_id", "left")
            .select("activity_id", "creation_time", "activity", "user_key", "workspace_id",
                    "workspace_type", "capacity_id", "capacity_name", "sku", "region",
                    "continent"))


ENRICH_ACTIVITIES_SQL = ACTIVITIES_CTE + CAPACITY_ATTRIBUTES_CTE + """
, ws AS (
  SELECT workspace_id, workspace_type FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id
                                 ORDER BY snapshot_date DESC, extracted_at DESC) rn
    FROM workspace_snapshots) t WHERE rn = 1
)
SELECT a.activity_id, a.creation_time, a.activity, a.user_key, a.workspace_id, w.workspace_type,
       a.capacity_id, c.capacity_name, c.sku, c.region, c.continent
FROM acts a LEFT JOIN ws w ON w.workspace_id = a.workspace_id
LEFT JOIN caps c ON c.capacity_id = a.capacity_id
"""


def activities_with_workspace_then(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity with the name, state and capacity that its workspace had at that
    moment, by the latest snapshot taken until then. Reports on past months then show
    what was true in them, not today's names."""
    snapshots = snapshot_rows(read_table(spark, base_dir, "workspace_snapshots"), ["workspace_id"]).select(
        "workspace_id", "snapshot_date", "workspace_name", "state", "capacity_id")
    acts = activities(spark, base_dir).select("activity_id", "creation_time", "activity", "user_key", "workspace_id")
    joined = as_of_join(acts, snapshots, ["workspace_id"], "creation_time", "snapshot_date", "then")
    return joined.select(*acts.columns, "then.snapshot_date", "then.workspace_name", F.col("then.state").alias("workspace_state"), "then.capacity_id")


ACTIVITIES_WITH_WORKSPACE_THEN_SQL = ACTIVITIES_CTE + """
, ws AS (SELECT *, CAST(snapshot_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS since FROM (
           SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY extracted_at DESC) AS place FROM workspace_snapshots) t WHERE place = 1)
SELECT a.activity_id, a.creation_time, a.activity, a.user_key, a.workspace_id, w.snapshot_date, w.workspace_name, w.state AS workspace_state, w.capacity_id
FROM acts a ASOF LEFT JOIN ws w ON a.workspace_id = w.workspace_id AND a.creation_time >= w.since
"""


def tenant_activity_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities and distinct users rolled up from (continent, region,
    capacity, activity) to the tenant total; ``level`` counts the grouped
    columns, so a NULL inside a grouped column stays its own group."""
    acts = activities(spark, base_dir).join(
        capacity_attributes(spark, base_dir).select("capacity_id", "region", "continent"),
        "capacity_id", "left")
    levels = ["continent", "region", "capacity_id", "activity"]
    # One row per finest group and user first: the rollup then expands
    # these rows, not every activity, into its five grouping sets.
    per_user = acts.groupBy(*levels, "user_key").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.rollup(*levels)
            .agg(F.sum("n").alias("activities"),
                 F.count_distinct("user_key").alias("users"),
                 F.grouping_id().alias("gid"))
            .withColumn("level", (F.lit(4) - F.bit_count("gid")).cast("int"))
            .select("level", *levels, "activities", "users"))


TENANT_ACTIVITY_OVERVIEW_SQL = ACTIVITIES_CTE + CAPACITY_ATTRIBUTES_CTE + """
SELECT CAST(4 - bit_count(CAST(GROUPING(c.continent, c.region, a.capacity_id, a.activity) AS INTEGER)) AS INTEGER) AS level,
       c.continent, c.region, a.capacity_id, a.activity,
       count(*) AS activities, count(DISTINCT a.user_key) AS users
FROM acts a LEFT JOIN caps c ON c.capacity_id = a.capacity_id
GROUP BY ROLLUP (c.continent, c.region, a.capacity_id, a.activity)
"""


def quarantine_reasons(log: DataFrame) -> DataFrame:
    """``log`` with ``reason``: the first load rule each row breaks, NULL when
    it breaks none. Rules in order: a malformed id, a creation after the
    extraction, an empty user, a malformed workspace id."""
    bad_id = ~is_guid("activity_id")
    future = F.coalesce(F.col("creation_time") > F.col("extracted_at"), F.lit(False))
    no_user = F.coalesce(F.trim("user_id") == "", F.lit(True))
    bad_ws = F.col("workspace_id").isNotNull() & ~is_guid("workspace_id")
    return log.withColumn("reason", F.when(bad_id, "bad_id").when(future, "future")
                          .when(no_user, "no_user").when(bad_ws, "bad_workspace"))


def validate_landed_activities(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the landed activity rows that cannot be loaded, with the first
    reason, to a table of their own and return it."""
    path = output or f"{run_folder(spark, 'validation')}/activity_quarantine"
    bad = quarantine_reasons(read_table(spark, base_dir, "activity_log")).where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("activity_id", "extracted_at", "reason")


VALIDATE_LANDED_ACTIVITIES_SQL = """
SELECT activity_id, extracted_at, reason FROM (
  SELECT activity_id, extracted_at,
    CASE WHEN NOT coalesce(regexp_full_match(activity_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_id'
         WHEN creation_time > extracted_at THEN 'future'
         WHEN coalesce(trim(user_id) = '', true) THEN 'no_user'
         WHEN workspace_id IS NOT NULL AND NOT regexp_full_match(workspace_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_workspace'
    END AS reason
  FROM activity_log) t
WHERE reason IS NOT NULL
"""
