"""Curated snapshot feeds (workspaces, capacities, settings, refreshables,
Git connections) and the reports built on them.

Each snapshot feed is extracted in full on every snapshot date; a date can be
extracted twice (the later run wins) and can land late. Curated tables hold
one row per key and snapshot date, partitioned by date, and a rerun of a
date overwrites only that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.functions.columns import null_safe_changed
from tenantlake.operators.dedup import current_rows, rows_at_latest_date, snapshot_rows
from tenantlake.operators.tables import plan_merge, read_back
from tenantlake.plans.activity import activities
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

WORKSPACE_COLUMNS = ["workspace_id", "snapshot_date", "extracted_at", "workspace_name",
                     "workspace_type", "state", "capacity_id", "is_on_dedicated_capacity",
                     "description"]
CAPACITY_COLUMNS = ["capacity_id", "snapshot_date", "extracted_at", "display_name", "sku",
                    "region", "state", "admins"]
SETTING_COLUMNS = ["setting_name", "scope_type", "scope_id", "snapshot_date", "extracted_at",
                   "title", "setting_group", "enabled", "can_specify_security_groups",
                   "enabled_security_groups"]
GIT_COLUMNS = ["workspace_id", "snapshot_date", "extracted_at", "git_provider_type",
               "organization_name", "owner_name", "project_name", "repository_name",
               "branch_name", "directory_name"]
SETTING_KEYS = ["setting_name", "scope_type", "scope_id"]


def flatten_refreshables(df: DataFrame, *more: str) -> DataFrame:
    """Refreshable rows with the last refresh and schedule structs flattened, and the
    columns ``more`` after them."""
    return df.select(
        "item_id", "snapshot_date", "extracted_at", "capacity_id", "workspace_id", "item_name",
        "refresh_count", "refresh_failures", "refreshes_per_day", "average_duration",
        "median_duration",
        F.col("last_refresh.start_time").alias("last_refresh_start"),
        F.col("last_refresh.end_time").alias("last_refresh_end"),
        F.col("last_refresh.status").alias("last_refresh_status"),
        F.col("schedule.enabled").alias("schedule_enabled"),
        F.col("schedule.days").alias("schedule_days"),
        F.col("schedule.times").alias("schedule_times"), *more)


def load_snapshot(df: DataFrame, path: str, keys: Sequence[str],
                  columns: Sequence[str] | None = None) -> None:
    """Load an extraction batch (any number of snapshot dates) into the
    curated table at ``path``, which may hold earlier loads: one row per key
    and date from the latest extraction. Only the dates of the batch are
    rewritten."""
    rows = df if columns is None else df.select(*columns)
    plan_merge(rows, path, [*keys, "snapshot_date"], "snapshot_date").write()


def _load_and_read(spark: SparkSession, df: DataFrame, job: str, keys: Sequence[str],
                   columns: Sequence[str], output: str | None) -> DataFrame:
    path = output or f"{run_folder(spark, job)}/table"
    shaped = df.select(*columns)
    load_snapshot(shaped, path, keys)
    return read_back(spark, path, shaped.schema)


def load_workspace_snapshots(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Curated workspaces: one row per workspace and snapshot date."""
    return _load_and_read(spark, read_table(spark, base_dir, "workspace_snapshots"),
                          "workspaces", ["workspace_id"], WORKSPACE_COLUMNS, output)


def load_capacity_snapshots(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Curated capacities: one row per capacity and snapshot date."""
    return _load_and_read(spark, read_table(spark, base_dir, "capacity_snapshots"),
                          "capacities", ["capacity_id"], CAPACITY_COLUMNS, output)


def load_setting_snapshots(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Curated tenant settings and delegated overrides per scope and date."""
    return _load_and_read(spark, read_table(spark, base_dir, "setting_snapshots"),
                          "settings", SETTING_KEYS, SETTING_COLUMNS, output)


def load_refreshables(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Curated capacity refreshables, nested structs flattened."""
    flat = flatten_refreshables(read_table(spark, base_dir, "refreshables"))
    return _load_and_read(spark, flat, "refreshables", ["item_id"], flat.columns, output)


def load_git_connections(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Curated Git connections: one row per workspace and snapshot date."""
    return _load_and_read(spark, read_table(spark, base_dir, "git_connections"),
                          "git_connections", ["workspace_id"], GIT_COLUMNS, output)


def _dedup_sql(table: str, keys: str, cols: str = "*") -> str:
    return (f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys}, snapshot_date "
            f"ORDER BY extracted_at DESC) rn FROM {table}) t WHERE rn = 1)")


LOAD_WORKSPACE_SNAPSHOTS_SQL = "SELECT " + ", ".join(WORKSPACE_COLUMNS) + " FROM " + _dedup_sql(
    "workspace_snapshots", "workspace_id")
LOAD_CAPACITY_SNAPSHOTS_SQL = "SELECT " + ", ".join(CAPACITY_COLUMNS) + " FROM " + _dedup_sql(
    "capacity_snapshots", "capacity_id")
LOAD_SETTING_SNAPSHOTS_SQL = "SELECT " + ", ".join(SETTING_COLUMNS) + " FROM " + _dedup_sql(
    "setting_snapshots", "setting_name, scope_type, scope_id")
LOAD_GIT_CONNECTIONS_SQL = "SELECT " + ", ".join(GIT_COLUMNS) + " FROM " + _dedup_sql(
    "git_connections", "workspace_id")
LOAD_REFRESHABLES_SQL = """
SELECT item_id, snapshot_date, extracted_at, capacity_id, workspace_id, item_name, refresh_count,
       refresh_failures, refreshes_per_day, average_duration, median_duration,
       last_refresh.start_time AS last_refresh_start, last_refresh.end_time AS last_refresh_end,
       last_refresh.status AS last_refresh_status, schedule.enabled AS schedule_enabled,
       schedule.days AS schedule_days, schedule.times AS schedule_times
FROM """ + _dedup_sql("refreshables", "item_id")


def current_workspace_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workspace ever listed with its latest row and whether the latest
    snapshot still lists it."""
    ws = read_table(spark, base_dir, "workspace_snapshots")
    latest = ws.select(F.max("snapshot_date")).scalar()
    return (current_rows(ws, ["workspace_id"])
            .select("workspace_id", F.col("snapshot_date").alias("last_seen"), "extracted_at",
                    "workspace_name", "workspace_type", "state", "capacity_id",
                    (F.col("snapshot_date") == latest).alias("is_present")))


CURRENT_WORKSPACE_STATE_SQL = """
SELECT workspace_id, snapshot_date AS last_seen, extracted_at, workspace_name, workspace_type,
       state, capacity_id, snapshot_date = (SELECT max(snapshot_date) FROM workspace_snapshots) AS is_present
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
      FROM workspace_snapshots) t WHERE rn = 1
"""


def workspace_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each workspace's name, state and capacity:
    consecutive snapshot dates with equal values form one interval."""
    ws = read_table(spark, base_dir, "workspace_snapshots")
    latest = ws.select(F.max("snapshot_date")).scalar()
    rows = snapshot_rows(ws, ["workspace_id"])
    w = Window.partitionBy("workspace_id").orderBy("snapshot_date")
    tracked = ["workspace_name", "state", "capacity_id"]
    changed = F.lit(False)
    for c in tracked:
        changed = changed | null_safe_changed(F.lag(c).over(w), F.col(c))
    starts = F.when(F.lag("snapshot_date").over(w).isNull() | changed, 1).otherwise(0)
    grouped = rows.withColumn("__start", starts).withColumn(
        "__interval", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy("workspace_id", "__interval")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
                 *[F.first(c).alias(c) for c in tracked])
            .select("workspace_id", "valid_from", "valid_to", *tracked,
                    (F.col("valid_to") == latest).alias("is_current")))


WORKSPACE_HISTORY_SQL = """
WITH r AS """ + _dedup_sql("workspace_snapshots", "workspace_id") + """,
f AS (SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                       OR lag(workspace_name) OVER w IS DISTINCT FROM workspace_name
                       OR lag(state) OVER w IS DISTINCT FROM state
                       OR lag(capacity_id) OVER w IS DISTINCT FROM capacity_id THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY workspace_id ORDER BY snapshot_date)),
g AS (SELECT *, sum(s) OVER (PARTITION BY workspace_id ORDER BY snapshot_date) AS grp FROM f)
SELECT workspace_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       any_value(workspace_name) AS workspace_name, any_value(state) AS state,
       any_value(capacity_id) AS capacity_id,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM workspace_snapshots) AS is_current
FROM g GROUP BY workspace_id, grp
"""


def value_changes(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` differs (NULL being a value) from the key's
    previous snapshot date, with ``__before`` holding the previous value."""
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    return (rows.withColumns({"__has_prev": F.lag("snapshot_date").over(w).isNotNull(),
                              "__before": F.lag(value).over(w)})
            .where(F.col("__has_prev") & null_safe_changed(F.col("__before"), F.col(value))))


def capacity_sku_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SKU change of a capacity between consecutive snapshots."""
    rows = snapshot_rows(read_table(spark, base_dir, "capacity_snapshots"), ["capacity_id"])
    return value_changes(rows, ["capacity_id"], "sku").select(
        "capacity_id", "snapshot_date", F.col("__before").alias("old_sku"),
        F.col("sku").alias("new_sku"))


CAPACITY_SKU_CHANGES_SQL = """
SELECT capacity_id, snapshot_date, old_sku, new_sku FROM (
  SELECT capacity_id, snapshot_date, lag(sku) OVER w AS old_sku, sku AS new_sku,
         lag(snapshot_date) OVER w AS prev_date
  FROM """ + _dedup_sql("capacity_snapshots", "capacity_id") + """ r
  WINDOW w AS (PARTITION BY capacity_id ORDER BY snapshot_date)) t
WHERE prev_date IS NOT NULL AND old_sku IS DISTINCT FROM new_sku
"""


def workspace_capacity_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every move of a workspace between capacities (NULL = shared capacity)."""
    rows = snapshot_rows(read_table(spark, base_dir, "workspace_snapshots"), ["workspace_id"])
    return value_changes(rows, ["workspace_id"], "capacity_id").select(
        "workspace_id", "snapshot_date", F.col("__before").alias("from_capacity_id"),
        F.col("capacity_id").alias("to_capacity_id"))


WORKSPACE_CAPACITY_MOVES_SQL = """
SELECT workspace_id, snapshot_date, from_capacity_id, to_capacity_id FROM (
  SELECT workspace_id, snapshot_date, lag(capacity_id) OVER w AS from_capacity_id,
         capacity_id AS to_capacity_id, lag(snapshot_date) OVER w AS prev_date
  FROM """ + _dedup_sql("workspace_snapshots", "workspace_id") + """ r
  WINDOW w AS (PARTITION BY workspace_id ORDER BY snapshot_date)) t
WHERE prev_date IS NOT NULL AND from_capacity_id IS DISTINCT FROM to_capacity_id
"""


def tenant_setting_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every switch of a tenant-level setting between consecutive snapshots."""
    rows = snapshot_rows(read_table(spark, base_dir, "setting_snapshots"), SETTING_KEYS)
    tenant = rows.where(F.col("scope_type") == "Tenant")
    return value_changes(tenant, ["setting_name"], "enabled").select(
        "setting_name", "snapshot_date", F.col("__before").alias("enabled_before"),
        F.col("enabled").alias("enabled_after"))


TENANT_SETTING_CHANGES_SQL = """
SELECT setting_name, snapshot_date, enabled_before, enabled_after FROM (
  SELECT setting_name, snapshot_date, lag(enabled) OVER w AS enabled_before, enabled AS enabled_after,
         lag(snapshot_date) OVER w AS prev_date
  FROM """ + _dedup_sql("setting_snapshots", "setting_name, scope_type, scope_id") + """ r
  WHERE scope_type = 'Tenant'
  WINDOW w AS (PARTITION BY setting_name ORDER BY snapshot_date)) t
WHERE prev_date IS NOT NULL AND enabled_before IS DISTINCT FROM enabled_after
"""


def capacities_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current capacities and the workspaces on them per continent and region."""
    caps = current_rows(read_table(spark, base_dir, "capacity_snapshots"), ["capacity_id"])
    regions = read_table(spark, base_dir, "region_sites").select(
        F.col("region_name").alias("region"), "continent")
    caps = caps.select("capacity_id", "region").join(F.broadcast(regions), "region", "left")
    ws = rows_at_latest_date(read_table(spark, base_dir, "workspace_snapshots"),
                             ["workspace_id"]).select("workspace_id", "capacity_id")
    joined = caps.join(ws.where(F.col("capacity_id").isNotNull()), "capacity_id", "left")
    return (joined.groupBy("continent", "region")
            .agg(F.count_distinct("capacity_id").alias("capacities"),
                 F.count_distinct("workspace_id").alias("workspaces")))


CAPACITIES_BY_REGION_SQL = """
WITH caps AS (
  SELECT c.capacity_id, c.region, r.continent FROM (
    SELECT *, row_number() OVER (PARTITION BY capacity_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
    FROM capacity_snapshots) c LEFT JOIN region_sites r ON r.region_name = c.region WHERE rn = 1
), ws AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY extracted_at DESC) rn
                 FROM workspace_snapshots
                 WHERE snapshot_date = (SELECT max(snapshot_date) FROM workspace_snapshots)) t WHERE rn = 1
)
SELECT c.continent, c.region, count(DISTINCT c.capacity_id) AS capacities,
       count(DISTINCT w.workspace_id) AS workspaces
FROM caps c LEFT JOIN ws w ON w.capacity_id = c.capacity_id
GROUP BY c.continent, c.region
"""


def _latest_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_table(spark, base_dir, "setting_snapshots")
    latest = rows.select(F.max("snapshot_date")).scalar()
    return snapshot_rows(rows.where(F.col("snapshot_date") == latest), SETTING_KEYS)


def delegated_setting_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capacity or workspace scopes whose value differs from the tenant
    setting in the latest snapshot."""
    rows = _latest_settings(spark, base_dir)
    tenant = rows.where(F.col("scope_type") == "Tenant").select(
        "setting_name", F.col("enabled").alias("tenant_enabled"))
    scoped = rows.where(F.col("scope_type").isin("Capacity", "Workspace"))
    return (scoped.join(tenant, "setting_name")
            .where(null_safe_changed(F.col("tenant_enabled"), F.col("enabled")))
            .select("setting_name", "scope_type", "scope_id", "tenant_enabled",
                    F.col("enabled").alias("scope_enabled")))


DELEGATED_SETTING_OVERRIDES_SQL = """
WITH r AS (SELECT * FROM """ + _dedup_sql("setting_snapshots", "setting_name, scope_type, scope_id") + """ d
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM setting_snapshots))
SELECT s.setting_name, s.scope_type, s.scope_id, t.enabled AS tenant_enabled, s.enabled AS scope_enabled
FROM r s JOIN r t ON t.setting_name = s.setting_name AND t.scope_type = 'Tenant'
WHERE s.scope_type IN ('Capacity', 'Workspace') AND t.enabled IS DISTINCT FROM s.enabled
"""


def security_group_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Security groups each enabled tenant setting is restricted to."""
    rows = _latest_settings(spark, base_dir).where(
        (F.col("scope_type") == "Tenant") & F.col("enabled")
        & F.col("enabled_security_groups").isNotNull())
    groups = rows.select("setting_name", F.explode("enabled_security_groups").alias("g"))
    return (groups.groupBy("setting_name", F.col("g.graph_id").alias("graph_id"))
            .agg(F.min("g.name").alias("group_name")))


SECURITY_GROUP_EXPOSURE_SQL = """
WITH r AS (SELECT * FROM """ + _dedup_sql("setting_snapshots", "setting_name, scope_type, scope_id") + """ d
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM setting_snapshots)
             AND scope_type = 'Tenant' AND enabled AND enabled_security_groups IS NOT NULL),
g AS (SELECT setting_name, unnest(enabled_security_groups) AS g FROM r)
SELECT setting_name, g.graph_id AS graph_id, min(g.name) AS group_name FROM g GROUP BY 1, 2
"""


def git_coverage_by_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active shared workspaces per capacity and how many are connected to
    source control in the latest Git snapshot."""
    ws = (rows_at_latest_date(read_table(spark, base_dir, "workspace_snapshots"), ["workspace_id"])
          .where((F.col("workspace_type") == "Workspace") & (F.col("state") == "Active"))
          .select("workspace_id", "capacity_id"))
    git = (rows_at_latest_date(read_table(spark, base_dir, "git_connections"), ["workspace_id"])
           .select("workspace_id", F.lit(True).alias("__connected")))
    return (ws.join(git, "workspace_id", "left").groupBy("capacity_id")
            .agg(F.count(F.lit(1)).alias("workspaces"),
                 F.count("__connected").alias("connected"))
            .withColumn("share", F.col("connected") / F.col("workspaces")))


GIT_COVERAGE_BY_CAPACITY_SQL = """
WITH ws AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY extracted_at DESC) rn
                 FROM workspace_snapshots
                 WHERE snapshot_date = (SELECT max(snapshot_date) FROM workspace_snapshots)) t
  WHERE rn = 1 AND workspace_type = 'Workspace' AND state = 'Active'
), g AS (SELECT DISTINCT workspace_id FROM git_connections
         WHERE snapshot_date = (SELECT max(snapshot_date) FROM git_connections))
SELECT w.capacity_id, count(*) AS workspaces, count(g.workspace_id) AS connected,
       count(g.workspace_id) / count(*) AS share
FROM ws w LEFT JOIN g ON g.workspace_id = w.workspace_id GROUP BY w.capacity_id
"""


def git_branch_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workspaces per repository and branch in the latest Git snapshot."""
    keys = ["git_provider_type", "organization_name", "repository_name", "branch_name"]
    return (rows_at_latest_date(read_table(spark, base_dir, "git_connections"), ["workspace_id"])
            .groupBy(*keys).agg(F.count_distinct("workspace_id").alias("workspaces")))


GIT_BRANCH_INVENTORY_SQL = """
SELECT git_provider_type, organization_name, repository_name, branch_name,
       count(DISTINCT workspace_id) AS workspaces
FROM git_connections WHERE snapshot_date = (SELECT max(snapshot_date) FROM git_connections)
GROUP BY 1, 2, 3, 4
"""


def refresh_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refreshes, failures and failure rate per capacity over all weeks."""
    rows = snapshot_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
    return (rows.groupBy("capacity_id")
            .agg(F.count_distinct("item_id").alias("models"),
                 F.sum(F.col("refresh_count").cast("long")).alias("refreshes"),
                 F.sum(F.col("refresh_failures").cast("long")).alias("failures"))
            .withColumn("failure_rate",
                        F.when(F.col("refreshes") != 0, F.col("failures") / F.col("refreshes"))))


REFRESH_FAILURE_RATES_SQL = """
SELECT capacity_id, count(DISTINCT item_id) AS models, CAST(sum(refresh_count) AS BIGINT) AS refreshes,
       CAST(sum(refresh_failures) AS BIGINT) AS failures,
       CASE WHEN sum(refresh_count) <> 0 THEN sum(refresh_failures) / sum(refresh_count) END AS failure_rate
FROM """ + _dedup_sql("refreshables", "item_id") + """ r GROUP BY capacity_id
"""


def refresh_schedule_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled refresh slots per capacity, weekday and hour."""
    rows = current_rows(read_table(spark, base_dir, "refreshables"), ["item_id"]).where(
        F.col("schedule").isNotNull() & F.coalesce(F.col("schedule.enabled"), F.lit(False)))
    slots = (rows.select("item_id", "capacity_id", F.explode("schedule.days").alias("day"),
                         "schedule.times")
             .select("item_id", "capacity_id", "day", F.explode("times").alias("time"))
             .dropDuplicates(["item_id", "day", "time"]))
    return (slots.groupBy("capacity_id", "day",
                          F.split("time", ":")[0].cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("slots")))


REFRESH_SCHEDULE_LOAD_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
                            FROM refreshables) t
             WHERE rn = 1 AND schedule IS NOT NULL AND schedule.enabled),
d AS (SELECT item_id, capacity_id, unnest(schedule.days) AS day, schedule.times AS times FROM cur),
s AS (SELECT DISTINCT item_id, capacity_id, day, unnest(times) AS time FROM d)
SELECT capacity_id, day, CAST(split_part(time, ':', 1) AS INTEGER) AS hour, count(*) AS slots
FROM (SELECT DISTINCT item_id, capacity_id, day, time FROM s) x GROUP BY 1, 2, 3
"""


def long_running_refreshes(spark: SparkSession, base_dir: str,
                           threshold_seconds: float = 3600) -> DataFrame:
    """Models whose current average refresh takes longer than the threshold."""
    return (current_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
            .where(F.col("average_duration") > threshold_seconds)
            .select("item_id", "workspace_id", "capacity_id", "average_duration",
                    "median_duration"))


LONG_RUNNING_REFRESHES_SQL = """
SELECT item_id, workspace_id, capacity_id, average_duration, median_duration
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
      FROM refreshables) t WHERE rn = 1 AND average_duration > 3600
"""


def capacity_sku_by_day(capacity_snapshots: DataFrame, last_day: F.Column) -> DataFrame:
    """As-of view of capacity SKUs: one row per capacity and calendar day
    from its first snapshot date to ``last_day`` with the SKU of its latest
    snapshot on or before that day. Snapshots are weekly, so expanding each
    snapshot's validity interval into days gives a small table that an
    equi-join can use, instead of a range join against the facts."""
    rows = snapshot_rows(capacity_snapshots, ["capacity_id"]).select(
        "capacity_id", "snapshot_date", "sku")
    w = Window.partitionBy("capacity_id").orderBy("snapshot_date")
    valid_to = F.coalesce(F.date_sub(F.lead("snapshot_date").over(w), 1), last_day)
    return (rows.withColumn("__to", valid_to)
            .where(F.col("__to") >= F.col("snapshot_date"))
            .select("capacity_id", "sku",
                    F.explode(F.sequence("snapshot_date", "__to")).alias("activity_date")))


def capacity_activity_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities, distinct users and capacities per day and capacity SKU,
    each activity counted under the SKU its capacity had that day (its
    latest snapshot on or before the day; NULL before the first one).
    Activities off capacity are left out."""
    acts = activities(spark, base_dir).where(F.col("capacity_id").isNotNull())
    last_day = acts.select(F.max("activity_date")).scalar()
    skus = capacity_sku_by_day(read_table(spark, base_dir, "capacity_snapshots"), last_day)
    return (acts.join(skus, ["capacity_id", "activity_date"], "left")
            .groupBy("activity_date", "sku")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_distinct("user_key").alias("users"),
                 F.count_distinct("capacity_id").alias("capacities")))


CAPACITY_ACTIVITY_BY_SKU_SQL = """
WITH acts AS (
  SELECT *, lower(trim(user_id)) AS user_key,
         CAST(timezone('UTC', creation_time) AS DATE) AS activity_date
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY extracted_at DESC) AS rn
        FROM activity_log) t
  WHERE rn = 1 AND capacity_id IS NOT NULL
), caps AS """ + _dedup_sql("capacity_snapshots", "capacity_id") + """
SELECT a.activity_date, c.sku, count(*) AS activities, count(DISTINCT a.user_key) AS users,
       count(DISTINCT a.capacity_id) AS capacities
FROM acts a ASOF LEFT JOIN caps c
  ON c.capacity_id = a.capacity_id AND c.snapshot_date <= a.activity_date
GROUP BY 1, 2
"""


def refresh_duration_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per semantic model and snapshot, the change of its average refresh
    duration since its previous snapshot (both known), to catch models that
    keep getting slower. ``change_ratio`` is NULL when the previous average
    is 0."""
    rows = snapshot_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
    w = Window.partitionBy("item_id").orderBy("snapshot_date")
    paired = rows.select("item_id", "workspace_id", "snapshot_date", "average_duration",
                         F.lag("snapshot_date").over(w).alias("previous_date"),
                         F.lag("average_duration").over(w).alias("previous_average"))
    return (paired.where(F.col("previous_date").isNotNull()
                         & F.col("average_duration").isNotNull()
                         & F.col("previous_average").isNotNull())
            .select("item_id", "workspace_id", "snapshot_date", "previous_date",
                    "average_duration", "previous_average",
                    (F.col("average_duration") - F.col("previous_average")).alias("change"),
                    F.when(F.col("previous_average") != 0,
                           F.col("average_duration") / F.col("previous_average") - 1)
                    .alias("change_ratio")))


REFRESH_DURATION_TREND_SQL = """
WITH r AS """ + _dedup_sql("refreshables", "item_id") + """,
p AS (SELECT item_id, workspace_id, snapshot_date, average_duration,
             lag(snapshot_date) OVER w AS previous_date, lag(average_duration) OVER w AS previous_average
      FROM r WINDOW w AS (PARTITION BY item_id ORDER BY snapshot_date))
SELECT item_id, workspace_id, snapshot_date, previous_date, average_duration, previous_average,
       average_duration - previous_average AS change,
       CASE WHEN previous_average <> 0 THEN average_duration / previous_average - 1 END AS change_ratio
FROM p WHERE previous_date IS NOT NULL AND average_duration IS NOT NULL AND previous_average IS NOT NULL
"""


# Schedule day names in week order.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def capacity_refresh_overlap(spark: SparkSession, base_dir: str, min_models: int = 2
                             ) -> DataFrame:
    """Weekly hours in which at least ``min_models`` scheduled refreshes of
    one capacity run at once. Each enabled schedule slot of a model's
    current row starts at its time and lasts the model's current average
    duration (at least a moment when unknown); it occupies every hour of the
    week it touches, wrapping from Sunday to Monday. Returns ``capacity_id,
    day, hour, running_models`` (distinct models running in that hour)."""
    rows = current_rows(read_table(spark, base_dir, "refreshables"), ["item_id"]).where(
        F.col("schedule").isNotNull() & F.coalesce(F.col("schedule.enabled"), F.lit(False)))
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    slots = (rows.select("item_id", "capacity_id", "average_duration",
                         F.explode("schedule.days").alias("day"), "schedule.times")
             .select("item_id", "capacity_id", "average_duration", "day",
                     F.explode("times").alias("time"))
             .withColumn("__day", F.array_position(days, F.col("day")).cast("int") - 1)
             .where(F.col("__day") >= 0)
             .withColumn("__start", F.col("__day") * 1440
                         + F.split("time", ":")[0].cast("int") * 60
                         + F.split("time", ":")[1].cast("int")))
    minutes = F.coalesce(F.col("average_duration"), F.lit(0.0)) / 60.0
    first_hour = F.floor(F.col("__start") / 60).cast("int")
    last_hour = F.floor((F.col("__start") + F.greatest(minutes, F.lit(0.0)) - 1e-9) / 60).cast("int")
    # a refresh longer than a week occupies every hour once
    last_hour = F.least(F.greatest(last_hour, first_hour), first_hour + 7 * 24 - 1)
    hours = slots.select("item_id", "capacity_id",
                         F.explode(F.sequence(first_hour, last_hour)).alias("__h"))
    week_hour = F.pmod(F.col("__h"), F.lit(7 * 24))
    return (hours.select("item_id", "capacity_id", week_hour.alias("__wh"))
            .groupBy("capacity_id", "__wh")
            .agg(F.count_distinct("item_id").alias("running_models"))
            .where(F.col("running_models") >= min_models)
            .select("capacity_id",
                    F.element_at(days, (F.floor(F.col("__wh") / 24) + 1).cast("int")).alias("day"),
                    (F.col("__wh") % 24).cast("int").alias("hour"), "running_models"))


CAPACITY_REFRESH_OVERLAP_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
                            FROM refreshables) t
             WHERE rn = 1 AND schedule IS NOT NULL AND schedule.enabled),
d AS (SELECT item_id, capacity_id, average_duration, unnest(schedule.days) AS day, schedule.times AS times FROM cur),
s AS (SELECT item_id, capacity_id, average_duration, day, unnest(times) AS time FROM d),
w AS (SELECT *, list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day) - 1 AS di FROM s),
st AS (SELECT item_id, capacity_id, coalesce(average_duration, 0) / 60.0 AS mins,
              di * 1440 + CAST(split_part(time, ':', 1) AS INTEGER) * 60 + CAST(split_part(time, ':', 2) AS INTEGER) AS start_min
       FROM w WHERE di >= 0),
hr AS (SELECT item_id, capacity_id, CAST(floor(start_min / 60) AS BIGINT) AS fh,
              CAST(floor((start_min + greatest(mins, 0) - 1e-9) / 60) AS BIGINT) AS lh FROM st),
hr2 AS (SELECT item_id, capacity_id, fh, least(greatest(lh, fh), fh + 167) AS lh FROM hr),
x AS (SELECT item_id, capacity_id, (h % 168 + 168) % 168 AS wh FROM hr2, generate_series(fh, lh) AS g(h))
SELECT capacity_id,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][CAST(floor(wh / 24) AS INTEGER) + 1] AS day,
       CAST(wh % 24 AS INTEGER) AS hour, count(DISTINCT item_id) AS running_models
FROM x GROUP BY capacity_id, wh HAVING count(DISTINCT item_id) >= 2
"""


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def refresh_slot_rebalancing(spark: SparkSession, base_dir: str, window_hours: int = 3) -> DataFrame:
    """For each crowded hour of a capacity's week, the least busy hours within
    ``window_hours`` to which scheduled refreshes could move.

    An hour is crowded when it has more slots than the capacity's mean over the
    week. A move helps if the other hour has at least two slots fewer. The week
    wraps from Sunday to Monday."""
    days = F.array(*map(F.lit, WEEKDAYS))
    hour_of_week = (F.array_position(days, F.col("day")) - 1) * 24 + F.split("time", ":")[0].cast("int")
    busy = (current_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
            .where("capacity_id is not null and schedule.enabled")
            .select("item_id", "capacity_id", F.explode(F.array_distinct("schedule.days")).alias("day"), "schedule.times")
            .select("capacity_id", "day", F.explode(F.array_distinct("times")).alias("time"))
            .where(F.array_contains(days, F.col("day")))
            .groupBy("capacity_id", hour_of_week.cast("int").alias("at")).agg(F.count(F.lit(1)).alias("slots")))
    total = busy.groupBy("capacity_id").agg(F.sum("slots").alias("total"))
    crowded = busy.join(total, "capacity_id").where("slots * 168 > total")
    others = (crowded.select("capacity_id", "at", "slots", F.explode(F.expr(
        f"array_distinct(transform(sequence(-{window_hours}, {window_hours}), k -> int(pmod(at + k, 168))))")).alias("to_at"))
        .join(busy.select("capacity_id", F.col("at").alias("to_at"), F.col("slots").alias("held")), ["capacity_id", "to_at"], "left")
        .withColumn("to_slots", F.coalesce("held", F.lit(0).cast("long"))).where("to_slots <= slots - 2"))
    least = Window.partitionBy("capacity_id", "at")
    name = lambda at: F.element_at(days, (F.floor(F.col(at) / 24) + 1).cast("int"))
    return (others.withColumn("least", F.min("to_slots").over(least)).where("to_slots = least")
            .select("capacity_id", name("at").alias("day"), (F.col("at") % 24).alias("hour"), "slots",
                    name("to_at").alias("to_day"), (F.col("to_at") % 24).alias("to_hour"), "to_slots"))


REFRESH_SLOT_REBALANCING_SQL = """
WITH names AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day,
                      unnest(range(7)) AS d),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
                       FROM refreshables) t WHERE rn = 1 AND capacity_id IS NOT NULL AND schedule.enabled),
ds AS (SELECT DISTINCT item_id, capacity_id, unnest(schedule.days) AS day FROM cur),
ts AS (SELECT DISTINCT item_id, unnest(schedule.times) AS t FROM cur),
used AS (SELECT capacity_id, d * 24 + CAST(split_part(t, ':', 1) AS INTEGER) AS hr, count(*) AS slots
         FROM ds JOIN ts USING (item_id) JOIN names USING (day) GROUP BY 1, 2),
week AS (SELECT c.capacity_id, h.hr, coalesce(u.slots, 0) AS slots
         FROM (SELECT DISTINCT capacity_id FROM used) c CROSS JOIN (SELECT unnest(range(168)) AS hr) h
         LEFT JOIN used u ON u.capacity_id = c.capacity_id AND u.hr = h.hr),
busy AS (SELECT *, avg(slots) OVER (PARTITION BY capacity_id) AS mean FROM week),
moves AS (SELECT b.capacity_id, b.hr, b.slots, w.hr AS to_hr, w.slots AS to_slots,
                 min(w.slots) OVER (PARTITION BY b.capacity_id, b.hr) AS least
          FROM busy b JOIN week w ON w.capacity_id = b.capacity_id AND w.slots <= b.slots - 2
           AND least((w.hr - b.hr + 168) % 168, (b.hr - w.hr + 168) % 168) <= 3
          WHERE b.slots > b.mean)
SELECT capacity_id, a.day, CAST(hr % 24 AS INTEGER) AS hour, slots, b.day AS to_day,
       CAST(to_hr % 24 AS INTEGER) AS to_hour, to_slots
FROM moves JOIN names a ON a.d = hr // 24 JOIN names b ON b.d = to_hr // 24 WHERE to_slots = least
"""
