"""Tenant metadata from workspace scans: the curated per-level tables
(workspaces, items, dataset tables, data sources, access lists), the
lineage graph and the governance reports built on them.

Every report reads each workspace's current scan: its latest scan whose
payload is a JSON object.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.functions.columns import utc_date
from tenantlake.operators.dedup import latest_per_key, current_rows
from tenantlake.operators.graph import reachability
from tenantlake.operators.tables import read_back, register_table, replace_dates
from tenantlake.plans.activity import activities
from tenantlake.session import run_folder, shared_root
from tenantlake.sources.scans import (ACCESS_RIGHTS, ITEM_KINDS, current_scans, item_entries,
                                      parse_scans)
from tenantlake.sources.tables import read_table

# Shared SQL prelude: the current scan of every workspace, its document as JSON.
CURRENT_SCANS_CTE = """
WITH cur AS (
  SELECT scan_id, workspace_id, scanned_at, CAST(payload AS JSON) AS doc FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY scanned_at DESC, scan_id DESC) rn
    FROM scan_results
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') t
  WHERE rn = 1
)
"""


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_scans(read_table(spark, base_dir, "scan_results"))


def _workspace_columns(scans: DataFrame) -> list:
    return [F.col("doc.name").alias("workspace_name"), F.col("doc.type").alias("workspace_type"),
            F.col("doc.state").alias("state")]


def scan_workspaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The workspace level of current scans."""
    cur = _current(spark, base_dir)
    return cur.select("workspace_id", "scan_id", "scanned_at", F.col("doc.id").alias("doc_id"),
                      *_workspace_columns(cur),
                      F.col("doc.isOnDedicatedCapacity").alias("is_on_dedicated_capacity"),
                      F.col("doc.capacityId").alias("capacity_id"),
                      F.col("doc.description").alias("description"))


SCAN_WORKSPACES_SQL = CURRENT_SCANS_CTE + """
SELECT workspace_id, scan_id, scanned_at, doc->>'id' AS doc_id, doc->>'name' AS workspace_name,
       doc->>'type' AS workspace_type, doc->>'state' AS state,
       CAST(doc->>'isOnDedicatedCapacity' AS BOOLEAN) AS is_on_dedicated_capacity,
       doc->>'capacityId' AS capacity_id, doc->>'description' AS description
FROM cur
"""


def scan_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item level of current scans: one row per element of every item
    array, keyed by workspace, kind and position."""
    return item_entries(_current(spark, base_dir))


SCAN_ITEMS_SQL = CURRENT_SCANS_CTE + """
, kinds(kind) AS (VALUES ('reports'), ('dashboards'), ('datasets'), ('dataflows'), ('notebooks'),
                         ('lakehouses'), ('datapipelines'), ('warehouses')),
arr AS (SELECT c.workspace_id, k.kind, json_extract(c.doc, '$.' || k.kind) AS a FROM cur c, kinds k),
el AS (SELECT workspace_id, kind, CAST(g.i AS INTEGER) AS pos, json_extract(a, '$[' || g.i || ']') AS x
       FROM arr, generate_series(0, CAST(coalesce(json_array_length(a), 0) AS BIGINT) - 1) AS g(i)
       WHERE json_type(a) = 'ARRAY')
SELECT workspace_id, kind AS item_kind, pos, x->>'id' AS item_id, x->>'name' AS item_name,
       CASE WHEN kind IN ('reports', 'dashboards') THEN x->>'datasetId' END AS dataset_id
FROM el
"""


def _length_or_zero(array_col: str) -> F.Column:
    """Length of an array column, 0 when it is absent."""
    return F.when(F.col(array_col).isNull(), 0).otherwise(F.size(array_col)).cast("int")


def _datasets(scans: DataFrame) -> DataFrame:
    return scans.select("workspace_id", F.explode("doc.datasets").alias("ds"))


def scan_dataset_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables of semantic models in current scans with column and measure
    counts and the column types in order."""
    tables = _datasets(_current(spark, base_dir)).select(
        "workspace_id", F.col("ds.id").alias("dataset_id"),
        F.posexplode("ds.tables").alias("table_pos", "t"))
    return tables.select(
        "workspace_id", "dataset_id", F.col("table_pos").cast("int"),
        F.col("t.name").alias("table_name"),
        _length_or_zero("t.columns").alias("column_count"),
        _length_or_zero("t.measures").alias("measure_count"),
        F.transform("t.columns", lambda c: c["dataType"]).alias("column_types"))



SCAN_DATASET_TABLES_SQL = CURRENT_SCANS_CTE + """
, ds AS (SELECT c.workspace_id, unnest(CAST(json_extract(c.doc, '$.datasets[*]') AS JSON[])) AS d FROM cur c),
t AS (SELECT workspace_id, d->>'id' AS dataset_id, CAST(g.i AS INTEGER) AS table_pos,
             json_extract(d, '$.tables[' || g.i || ']') AS t
      FROM ds, generate_series(0, CAST(coalesce(json_array_length(d, '$.tables'), 0) AS BIGINT) - 1) AS g(i))
SELECT workspace_id, dataset_id, table_pos, t->>'name' AS table_name,
       CAST(coalesce(json_array_length(t, '$.columns'), 0) AS INTEGER) AS column_count,
       CAST(coalesce(json_array_length(t, '$.measures'), 0) AS INTEGER) AS measure_count,
       json_extract_string(t, '$.columns[*].dataType') AS column_types
FROM t
"""

def scan_datasources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data source usages of semantic models in current scans."""
    uses = _datasets(_current(spark, base_dir)).select(
        "workspace_id", F.col("ds.id").alias("dataset_id"),
        F.posexplode("ds.datasourceUsages").alias("pos", "u"))
    return uses.select("workspace_id", "dataset_id", F.col("pos").cast("int"),
                       F.col("u.datasourceType").alias("datasource_type"),
                       F.col("u.connectionDetails.server").alias("server"),
                       F.col("u.connectionDetails.database").alias("database"))



SCAN_DATASOURCES_SQL = CURRENT_SCANS_CTE + """
, ds AS (SELECT c.workspace_id, unnest(CAST(json_extract(c.doc, '$.datasets[*]') AS JSON[])) AS d FROM cur c),
u AS (SELECT workspace_id, d->>'id' AS dataset_id, CAST(g.i AS INTEGER) AS pos,
             json_extract(d, '$.datasourceUsages[' || g.i || ']') AS u
      FROM ds, generate_series(0, CAST(coalesce(json_array_length(d, '$.datasourceUsages'), 0) AS BIGINT) - 1) AS g(i))
SELECT workspace_id, dataset_id, pos, json_extract_string(u, '$.datasourceType') AS datasource_type,
       json_extract_string(u, '$.connectionDetails.server') AS server,
       json_extract_string(u, '$.connectionDetails.database') AS database
FROM u
"""

def _access_entries(scans: DataFrame) -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(r) for r in ACCESS_RIGHTS]),
                            F.col("u.workspaceUserAccessRight"))
    return (scans.select("workspace_id", F.explode("doc.users").alias("u"))
            .select("workspace_id", F.lower(F.trim("u.identifier")).alias("identifier"),
                    # weaker rights have larger positions; unknown rights rank last
                    F.when(rank > 0, rank).otherwise(len(ACCESS_RIGHTS) + 1).alias("__rank"),
                    F.col("u.workspaceUserAccessRight").alias("access_right"),
                    F.col("u.principalType").alias("principal_type")))


def scan_access_rights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per workspace and principal of current scans with its
    strongest right (Admin > Member > Contributor > Viewer)."""
    best = (_access_entries(_current(spark, base_dir))
            .groupBy("workspace_id", "identifier")
            .agg(F.min_by(F.struct("principal_type", "access_right"),
                          F.struct("__rank", "principal_type")).alias("b")))
    return best.select("workspace_id", "identifier", "b.principal_type", "b.access_right")



SCAN_ACCESS_RIGHTS_SQL = CURRENT_SCANS_CTE + """
, us AS (SELECT c.workspace_id, unnest(CAST(json_extract(c.doc, '$.users[*]') AS JSON[])) AS u FROM cur c),
e AS (SELECT workspace_id, lower(trim(json_extract_string(u, '$.identifier'))) AS identifier,
             json_extract_string(u, '$.principalType') AS principal_type,
             json_extract_string(u, '$.workspaceUserAccessRight') AS access_right,
             CASE json_extract_string(u, '$.workspaceUserAccessRight') WHEN 'Admin' THEN 1 WHEN 'Member' THEN 2
                  WHEN 'Contributor' THEN 3 WHEN 'Viewer' THEN 4 ELSE 5 END AS r
      FROM us)
SELECT workspace_id, identifier, arg_min(principal_type, (r, principal_type)) AS principal_type,
       arg_min(access_right, (r, principal_type)) AS access_right
FROM e GROUP BY 1, 2
"""

def external_user_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guest accounts (``#ext#`` in the identifier) and their strongest right
    per workspace in current scans."""
    guests = _access_entries(_current(spark, base_dir)).where(
        F.col("identifier").contains("#ext#"))
    return (guests.groupBy("workspace_id", "identifier")
            .agg(F.min_by("access_right", "__rank").alias("access_right")))



EXTERNAL_USER_ACCESS_SQL = CURRENT_SCANS_CTE + """
, us AS (SELECT c.workspace_id, unnest(CAST(json_extract(c.doc, '$.users[*]') AS JSON[])) AS u FROM cur c),
e AS (SELECT workspace_id, lower(trim(json_extract_string(u, '$.identifier'))) AS identifier,
             json_extract_string(u, '$.principalType') AS principal_type,
             json_extract_string(u, '$.workspaceUserAccessRight') AS access_right,
             CASE json_extract_string(u, '$.workspaceUserAccessRight') WHEN 'Admin' THEN 1 WHEN 'Member' THEN 2
                  WHEN 'Contributor' THEN 3 WHEN 'Viewer' THEN 4 ELSE 5 END AS r
      FROM us)
SELECT workspace_id, identifier, arg_min(access_right, r) AS access_right
FROM e WHERE contains(identifier, '#ext#') GROUP BY 1, 2
"""

def orphaned_workspaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active shared workspaces whose current access list has no Admin."""
    cur = _current(spark, base_dir).where(
        (F.col("doc.type") == "Workspace") & (F.col("doc.state") == "Active")
        & F.col("doc.users").isNotNull()
        & ~F.exists("doc.users", lambda u: F.coalesce(u["workspaceUserAccessRight"] == "Admin",
                                                      F.lit(False))))
    ids = F.filter(F.transform("doc.users", lambda u: F.lower(F.trim(u["identifier"]))),
                   lambda i: i.isNotNull())
    return cur.select("workspace_id", F.col("doc.name").alias("workspace_name"),
                      F.size(F.array_distinct(ids)).cast("int").alias("user_count"))


ORPHANED_WORKSPACES_SQL = CURRENT_SCANS_CTE + """
, u AS (SELECT c.workspace_id, json_extract(c.doc, '$.users') AS users FROM cur c)
SELECT c.workspace_id, c.doc->>'name' AS workspace_name,
       CAST((SELECT count(DISTINCT lower(trim(json_extract_string(users, '$[' || g.i || '].identifier'))))
             FROM generate_series(0, CAST(json_array_length(u.users) AS BIGINT) - 1) AS g(i)) AS INTEGER) AS user_count
FROM cur c JOIN u USING (workspace_id)
WHERE c.doc->>'type' = 'Workspace' AND c.doc->>'state' = 'Active'
  AND json_type(u.users) = 'ARRAY'
  AND NOT coalesce(list_contains(json_extract_string(u.users, '$[*].workspaceUserAccessRight'), 'Admin'), false)
"""


def personal_workspace_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items kept in personal workspaces, per kind, from current scans."""
    cur = _current(spark, base_dir).where(F.col("doc.type") == "PersonalGroup")
    counts = F.array(*[F.struct(F.lit(k).alias("item_kind"),
                                F.size(F.col(f"doc.{k}")).alias("items")) for k in ITEM_KINDS])
    return (cur.select("workspace_id", F.col("doc.name").alias("workspace_name"),
                       F.explode(counts).alias("c"))
            .where(F.col("c.items") > 0)
            .select("workspace_id", "workspace_name", "c.item_kind",
                    F.col("c.items").cast("int").alias("items")))



PERSONAL_WORKSPACE_ITEMS_SQL = CURRENT_SCANS_CTE + """
, kinds(kind) AS (VALUES ('reports'), ('dashboards'), ('datasets'), ('dataflows'), ('notebooks'),
                         ('lakehouses'), ('datapipelines'), ('warehouses'))
SELECT c.workspace_id, c.doc->>'name' AS workspace_name, k.kind AS item_kind,
       CAST(json_array_length(c.doc, '$.' || k.kind) AS INTEGER) AS items
FROM cur c, kinds k
WHERE c.doc->>'type' = 'PersonalGroup' AND coalesce(json_array_length(c.doc, '$.' || k.kind), 0) > 0
"""

def datasource_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data sources used by semantic models across the tenant, with the
    number of datasets and workspaces using each."""
    uses = _datasets(_current(spark, base_dir)).select(
        "workspace_id", F.col("ds.id").alias("dataset_id"),
        F.explode("ds.datasourceUsages").alias("u"))
    return (uses.groupBy(F.col("u.datasourceType").alias("datasource_type"),
                         F.lower(F.trim("u.connectionDetails.server")).alias("server"),
                         F.col("u.connectionDetails.database").alias("database"))
            .agg(F.count_distinct("dataset_id").alias("datasets"),
                 F.count_distinct("workspace_id").alias("workspaces")))



DATASOURCE_INVENTORY_SQL = CURRENT_SCANS_CTE + """
, ds AS (SELECT c.workspace_id, unnest(CAST(json_extract(c.doc, '$.datasets[*]') AS JSON[])) AS d FROM cur c),
u AS (SELECT workspace_id, d->>'id' AS dataset_id,
             unnest(CAST(json_extract(d, '$.datasourceUsages[*]') AS JSON[])) AS u FROM ds)
SELECT json_extract_string(u, '$.datasourceType') AS datasource_type,
       lower(trim(json_extract_string(u, '$.connectionDetails.server'))) AS server,
       json_extract_string(u, '$.connectionDetails.database') AS database,
       count(DISTINCT dataset_id) AS datasets, count(DISTINCT workspace_id) AS workspaces
FROM u GROUP BY 1, 2, 3
"""

def unused_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of current scans that no activity ever touched."""
    items = (item_entries(_current(spark, base_dir))
             .groupBy("workspace_id", "item_kind", "item_id")
             .agg(F.min("item_name").alias("item_name")))
    touched = (read_table(spark, base_dir, "activity_log").where(F.col("item_id").isNotNull())
               .select("item_id").distinct())
    return items.join(touched, "item_id", "left_anti").select(
        "workspace_id", "item_kind", "item_id", "item_name")



UNUSED_ITEMS_SQL = "WITH items AS (" + SCAN_ITEMS_SQL.replace("WITH cur AS", "WITH cur AS", 1) + """)
SELECT workspace_id, item_kind, item_id, min(item_name) AS item_name FROM items
WHERE item_id NOT IN (SELECT item_id FROM activity_log WHERE item_id IS NOT NULL)
GROUP BY 1, 2, 3
"""

def lineage_edges(scans: DataFrame) -> DataFrame:
    """Dependency edges of current scans: a report or dashboard on its
    dataset, a dataset on its upstream datasets and dataflows."""
    artifacts = (item_entries(scans).where(
        F.col("item_kind").isin("reports", "dashboards") & F.col("dataset_id").isNotNull())
        .select(F.col("item_id").alias("src"), F.col("dataset_id").alias("dst")))
    ds = _datasets(scans)
    upstream = ds.select(F.col("ds.id").alias("src"),
                         F.explode(F.concat(F.coalesce("ds.upstreamDatasets", F.array()),
                                            F.coalesce("ds.upstreamDataflows", F.array())))
                         .alias("t")).select("src", F.col("t.targetId").alias("dst"))
    return (artifacts.unionByName(upstream)
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())


def lineage_upstream_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item's direct and indirect upstream items, with the least hops."""
    edges = lineage_edges(_current(spark, base_dir))
    closure = reachability(edges, "src", "dst")
    return (closure.where(F.col("src") != F.col("dst"))
            .select(F.col("src").alias("item_id"), F.col("dst").alias("upstream_id"),
                    F.col("hops").cast("int")))


LINEAGE_UPSTREAM_CLOSURE_SQL = CURRENT_SCANS_CTE.replace("WITH cur", "WITH RECURSIVE cur") + """
, arts AS (SELECT unnest(CAST(json_extract(c.doc, '$.reports[*]') AS JSON[])) AS x FROM cur c
         UNION ALL SELECT unnest(CAST(json_extract(c.doc, '$.dashboards[*]') AS JSON[])) FROM cur c),
ds AS (SELECT unnest(CAST(json_extract(c.doc, '$.datasets[*]') AS JSON[])) AS d FROM cur c),
up AS (SELECT d->>'id' AS src, unnest(coalesce(json_extract_string(d, '$.upstreamDatasets[*].targetId'), [])
                                         || coalesce(json_extract_string(d, '$.upstreamDataflows[*].targetId'), [])) AS dst
       FROM ds),
edges AS (SELECT DISTINCT src, dst FROM (
           SELECT x->>'id' AS src, x->>'datasetId' AS dst FROM arts
           UNION ALL SELECT src, dst FROM up) e WHERE src IS NOT NULL AND dst IS NOT NULL),
r AS (SELECT src, dst, 1 AS hops FROM edges
      UNION ALL
      SELECT r.src, e.dst, r.hops + 1 FROM r JOIN edges e ON e.src = r.dst
      WHERE r.hops < (SELECT count(DISTINCT src) FROM edges))
SELECT src AS item_id, dst AS upstream_id, CAST(min(hops) AS INTEGER) AS hops
FROM r WHERE src <> dst GROUP BY 1, 2
"""


def item_impact_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every scanned item, all items that depend on it directly or
    indirectly (reports on a dataset, datasets built on it, and so on), with
    the least hops: what a change to the item can break."""
    edges = lineage_edges(_current(spark, base_dir))
    closure = reachability(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (closure.where(F.col("src") != F.col("dst"))
            .select(F.col("src").alias("item_id"), F.col("dst").alias("downstream_id"),
                    F.col("hops").cast("int")))


ITEM_IMPACT_CLOSURE_SQL = ("SELECT upstream_id AS item_id, item_id AS downstream_id, hops FROM ("
                           + LINEAGE_UPSTREAM_CLOSURE_SQL + ") c")


def load_scan_results(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Load the landed metadata scans into a table for each level under
    ``output`` and return the workspace table (see :func:`load_scans`)."""
    out = output or run_folder(spark, "scans")
    return load_scans(spark, read_table(spark, base_dir, "scan_results"), out)


#: The levels of the metadata scans and the tables that hold them.
LEVEL_TABLES = {"workspaces": "scanned_workspaces", "items": "scanned_items", "tables": "scanned_dataset_tables",
                "columns": "scanned_columns", "measures": "scanned_measures", "datasources": "scanned_datasources",
                "upstreams": "scanned_upstreams", "users": "scanned_access"}


def load_scans(spark: SparkSession, scan_results: DataFrame, out: str) -> DataFrame:
    """Quarantine payloads that are not JSON objects, keep the latest valid scan
    per workspace and UTC day, and write a table for each of ``LEVEL_TABLES``,
    partitioned by ``scan_date``, whose rows carry the keys of their parents. The dates that
    ``scan_results`` holds are replaced on every level, also where nothing of a level
    is left, so it must hold all their scans. Every
    document is parsed once. Returns the workspace table."""
    parsed = parse_scans(scan_results).withColumn("scan_date", utc_date("scanned_at"))
    dates = [r[0] for r in scan_results.select(utc_date("scanned_at")).distinct().collect()]
    quarantine = parsed.where(~F.col("valid")).select("scan_id", "workspace_id", "scanned_at",
                                                      "scan_date", "payload")
    replace_dates(quarantine, f"{out}/scan_quarantine", "scan_date", dates)
    daily = latest_per_key(parsed.where("valid"), ["workspace_id", "scan_date"],
                           [F.col("scanned_at").desc(), F.col("scan_id").desc()])
    shared_root(spark)
    daily = daily.select("workspace_id", "scan_date", "scan_id", "doc").checkpoint()
    item_count = sum((_length_or_zero(f"doc.{k}") for k in ITEM_KINDS), F.lit(0))
    workspaces = daily.select(
        "workspace_id", "scan_date", "scan_id", *_workspace_columns(daily),
        F.col("doc.capacityId").alias("capacity_id"), item_count.cast("int").alias("item_count"),
        F.when(F.col("doc.users").isNull(), None).otherwise(F.size("doc.users"))
        .cast("int").alias("user_count"))
    replace_dates(workspaces, f"{out}/scanned_workspaces", "scan_date", dates)
    items = item_entries(daily.select("workspace_id", "scan_date", "doc")
                         .withColumn("workspace_id", F.struct("workspace_id", "scan_date")))
    items = items.select(F.col("workspace_id.workspace_id").alias("workspace_id"),
                         F.col("workspace_id.scan_date").alias("scan_date"),
                         "item_kind", "pos", "item_id", "item_name", "dataset_id")
    replace_dates(items, f"{out}/scanned_items", "scan_date", dates)
    tables = daily.select("workspace_id", "scan_date", F.explode("doc.datasets").alias("ds")).select(
        "workspace_id", "scan_date", F.col("ds.id").alias("dataset_id"),
        F.posexplode("ds.tables").alias("table_pos", "t")).select(
        "workspace_id", "scan_date", "dataset_id", "table_pos",
        F.col("t.name").alias("table_name"), F.size("t.columns").alias("column_count"),
        F.size("t.measures").alias("measure_count"))
    replace_dates(tables, f"{out}/scanned_dataset_tables", "scan_date", dates)
    for field, attribute, kind in (("columns", "dataType", "data_type"), ("measures", "expression", "expression")):
        level = daily.select("workspace_id", "scan_date", F.explode("doc.datasets").alias("ds")).select(
            "workspace_id", "scan_date", F.col("ds.id").alias("dataset_id"),
            F.posexplode("ds.tables").alias("table_pos", "t")).select(
            "workspace_id", "scan_date", "dataset_id", "table_pos", F.col("t.name").alias("table_name"),
            F.posexplode(f"t.{field}").alias("pos", "f")).select(
            "workspace_id", "scan_date", "dataset_id", "table_pos", "table_name", "pos", "f.name",
            F.col(f"f.{attribute}").alias(kind))
        replace_dates(level, f"{out}/scanned_{field}", "scan_date", dates)
    upstream = daily.select("workspace_id", "scan_date", F.explode("doc.datasets").alias("ds")).select(
        "workspace_id", "scan_date", F.col("ds.id").alias("dataset_id"),
        F.explode(F.concat(*(F.coalesce(f"ds.{k}", F.array().cast("array<struct<targetId: string>>"))
                             for k in ("upstreamDatasets", "upstreamDataflows")))).alias("u")).select(
        "workspace_id", "scan_date", "dataset_id", F.col("u.targetId").alias("target_id"))
    replace_dates(upstream, f"{out}/scanned_upstreams", "scan_date", dates)
    sources = daily.select("workspace_id", "scan_date", F.explode("doc.datasets").alias("ds")).select(
        "workspace_id", "scan_date", F.col("ds.id").alias("dataset_id"),
        F.posexplode("ds.datasourceUsages").alias("pos", "u")).select(
        "workspace_id", "scan_date", "dataset_id", "pos",
        F.col("u.datasourceType").alias("datasource_type"),
        F.col("u.connectionDetails.server").alias("server"),
        F.col("u.connectionDetails.database").alias("database"))
    replace_dates(sources, f"{out}/scanned_datasources", "scan_date", dates)
    access = daily.select("workspace_id", "scan_date", F.explode("doc.users").alias("u")).select(
        "workspace_id", "scan_date", F.col("u.identifier").alias("identifier"),
        F.col("u.principalType").alias("principal_type"),
        F.col("u.workspaceUserAccessRight").alias("access_right"))
    replace_dates(access, f"{out}/scanned_access", "scan_date", dates)
    return read_back(spark, f"{out}/scanned_workspaces", workspaces.schema)


_DAILY_SCANS_CTE = """
WITH v AS (
  SELECT scan_id, workspace_id, scanned_at, CAST(timezone('UTC', scanned_at) AS DATE) AS scan_date,
         CAST(payload AS JSON) AS doc
  FROM scan_results WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, scan_date
                                              ORDER BY scanned_at DESC, scan_id DESC) rn FROM v) t
  WHERE rn = 1
)
"""
LOAD_SCAN_RESULTS_SQL = _DAILY_SCANS_CTE + """
SELECT workspace_id, scan_date, scan_id, doc->>'name' AS workspace_name, doc->>'type' AS workspace_type,
       doc->>'state' AS state, doc->>'capacityId' AS capacity_id,
       CAST(coalesce(json_array_length(doc, '$.reports'), 0) + coalesce(json_array_length(doc, '$.dashboards'), 0)
          + coalesce(json_array_length(doc, '$.datasets'), 0) + coalesce(json_array_length(doc, '$.dataflows'), 0)
          + coalesce(json_array_length(doc, '$.notebooks'), 0) + coalesce(json_array_length(doc, '$.lakehouses'), 0)
          + coalesce(json_array_length(doc, '$.datapipelines'), 0) + coalesce(json_array_length(doc, '$.warehouses'), 0)
         AS INTEGER) AS item_count,
       CAST(json_array_length(doc, '$.users') AS INTEGER) AS user_count
FROM d
"""


def load_metadata_levels(spark: SparkSession, base_dir: str, output: str | None = None,
                         database: str | None = None) -> DataFrame:
    """Load every level of the landed metadata scans into a table of its own,
    readable by name in ``database``, and count the rows per level and day."""
    out = output or run_folder(spark, "scans")
    database = database or "metadata_" + out.rstrip("/").rsplit("/", 1)[-1]
    days = load_scans(spark, read_table(spark, base_dir, "scan_results"), out).select("scan_date").distinct()
    dated = lambda name: spark.read.schema("scan_date date").parquet(f"{out}/{name}")
    counts = []
    for level, name in LEVEL_TABLES.items():
        if not dated(name).isEmpty():
            register_table(spark, database, name, f"{out}/{name}")
        counts.append(dated(name).groupBy("scan_date").agg(F.count(F.lit(1)).alias("n")).select(F.lit(level).alias("level"), "scan_date", "n"))
    return (days.select(F.explode(F.array(*map(F.lit, LEVEL_TABLES))).alias("level"), "scan_date")
            .join(reduce(DataFrame.unionByName, counts), ["level", "scan_date"], "left")
            .select("level", "scan_date", F.coalesce("n", F.lit(0).cast("long")).alias("row_count")))


def _elements(rows: str, value: str, field: str) -> str:
    return (f"SELECT scan_date, unnest(CAST({value}->'$.{field}' AS JSON[])) AS x FROM {rows} "
            f"WHERE json_type({value}->'$.{field}') = 'ARRAY'")


LOAD_METADATA_LEVELS_SQL = _DAILY_SCANS_CTE + ", ds AS (" + _elements("d", "doc", "datasets") + "), ts AS (" + _elements("ds", "x", "tables") + ")," + """
found AS (SELECT 'workspaces' AS level, scan_date FROM d
          UNION ALL SELECT 'columns', scan_date FROM (""" + _elements("ts", "x", "columns") + """)
          UNION ALL SELECT 'measures', scan_date FROM (""" + _elements("ts", "x", "measures") + """)
          UNION ALL SELECT 'tables', scan_date FROM ts
          UNION ALL SELECT 'datasources', scan_date FROM (""" + _elements("ds", "x", "datasourceUsages") + """)
          UNION ALL SELECT 'users', scan_date FROM (""" + _elements("d", "doc", "users") + """)
""" + "".join(f"UNION ALL SELECT 'upstreams', scan_date FROM ({_elements('ds', 'x', k)})\n" for k in ("upstreamDatasets", "upstreamDataflows")) \
    + "".join(f"UNION ALL SELECT 'items', scan_date FROM ({_elements('d', 'doc', k)})\n" for k in ITEM_KINDS) + """)
SELECT l.level, t.scan_date, count(f.level) AS row_count
FROM (SELECT unnest(['workspaces', 'items', 'tables', 'columns', 'measures', 'datasources', 'upstreams', 'users']) AS level) l
CROSS JOIN (SELECT DISTINCT scan_date FROM d) t LEFT JOIN found f ON f.level = l.level AND f.scan_date = t.scan_date
GROUP BY 1, 2
"""


def refreshed_but_unused_models(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Models still refreshing although neither they nor any report or
    dashboard on them was used in the last ``days`` days of activity."""
    models = (current_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
              .where(F.col("refresh_count") > 0)
              .select("item_id", "workspace_id", "capacity_id", "refresh_count"))
    log = read_table(spark, base_dir, "activity_log")
    end = log.select(F.max(utc_date("creation_time"))).scalar()
    recent = (log.where((utc_date("creation_time") >= F.date_sub(end, days - 1))
                        & F.col("item_id").isNotNull())
              .select("item_id").distinct())
    on_model = (item_entries(_current(spark, base_dir))
                .where(F.col("item_kind").isin("reports", "dashboards")
                       & F.col("dataset_id").isNotNull())
                .join(recent, "item_id", "left_semi")
                .select(F.col("dataset_id").alias("item_id")))
    used = recent.unionByName(on_model).distinct()
    return models.join(used, "item_id", "left_anti")


REFRESHED_BUT_UNUSED_MODELS_SQL = CURRENT_SCANS_CTE + """
, arts AS (SELECT unnest(CAST(json_extract(c.doc, '$.reports[*]') AS JSON[])) AS x FROM cur c
         UNION ALL SELECT unnest(CAST(json_extract(c.doc, '$.dashboards[*]') AS JSON[])) FROM cur c),
e AS (SELECT max(CAST(timezone('UTC', creation_time) AS DATE)) AS end_date FROM activity_log),
recent AS (SELECT DISTINCT item_id FROM activity_log, e
           WHERE item_id IS NOT NULL AND CAST(timezone('UTC', creation_time) AS DATE) >= e.end_date - 29),
used AS (SELECT item_id FROM recent
         UNION SELECT x->>'datasetId' FROM arts WHERE x->>'id' IN (SELECT item_id FROM recent)),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
                     FROM refreshables) t WHERE rn = 1 AND refresh_count > 0)
SELECT item_id, workspace_id, capacity_id, refresh_count FROM m
WHERE item_id NOT IN (SELECT item_id FROM used WHERE item_id IS NOT NULL)
"""


def guest_activity_summary(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Activities of guest accounts (``#ext#`` in the principal name) per
    workspace over the last ``days`` days of the data, with the strongest
    right the guest holds on that workspace in its current scan (NULL when
    the guest holds none there), for access reviews."""
    acts = activities(spark, base_dir)
    end = acts.select(F.max("activity_date")).scalar()
    recent = acts.where((F.col("activity_date") >= F.date_sub(end, days - 1))
                        & F.col("user_key").contains("#ext#")
                        & F.col("workspace_id").isNotNull())
    per_ws = (recent.groupBy(F.col("user_key").alias("identifier"), "workspace_id")
              .agg(F.count(F.lit(1)).alias("activities"),
                   F.max("creation_time").alias("last_activity")))
    rights = (_access_entries(_current(spark, base_dir))
              .groupBy("workspace_id", "identifier")
              .agg(F.min_by("access_right", "__rank").alias("access_right")))
    return (per_ws.join(rights, ["workspace_id", "identifier"], "left")
            .select("identifier", "workspace_id", "activities", "last_activity", "access_right"))


GUEST_ACTIVITY_SUMMARY_SQL = CURRENT_SCANS_CTE + """
, us AS (SELECT c.workspace_id, unnest(CAST(json_extract(c.doc, '$.users[*]') AS JSON[])) AS u FROM cur c),
e AS (SELECT workspace_id, lower(trim(json_extract_string(u, '$.identifier'))) AS identifier,
             json_extract_string(u, '$.workspaceUserAccessRight') AS access_right,
             CASE json_extract_string(u, '$.workspaceUserAccessRight') WHEN 'Admin' THEN 1 WHEN 'Member' THEN 2
                  WHEN 'Contributor' THEN 3 WHEN 'Viewer' THEN 4 ELSE 5 END AS r
      FROM us),
rights AS (SELECT workspace_id, identifier, arg_min(access_right, r) AS access_right FROM e GROUP BY 1, 2),
acts AS (
  SELECT *, lower(trim(user_id)) AS user_key, CAST(timezone('UTC', creation_time) AS DATE) AS activity_date
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY extracted_at DESC) AS rn
        FROM activity_log) t WHERE rn = 1),
per_ws AS (
  SELECT user_key AS identifier, workspace_id, count(*) AS activities, max(creation_time) AS last_activity
  FROM acts
  WHERE activity_date >= (SELECT max(activity_date) FROM acts) - 29 AND contains(user_key, '#ext#')
    AND workspace_id IS NOT NULL
  GROUP BY 1, 2)
SELECT p.identifier, p.workspace_id, p.activities, p.last_activity, r.access_right
FROM per_ws p LEFT JOIN rights r ON r.workspace_id = p.workspace_id AND r.identifier = p.identifier
"""


def workspace_access_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-list changes between consecutive valid scans of each workspace:
    principals granted, removed or given another right, for access audits.

    Each principal (trimmed, lower-cased) counts with its strongest right in
    a scan. Scans are ordered per workspace by time and id; a workspace's
    first scan has nothing to compare with. A scan without a users array
    does not describe access and is skipped. The comparison is a full outer
    join of each scan's entries with its predecessor's on (workspace,
    principal), so a large access list spreads over many tasks. Entries
    without an identifier name no principal and are ignored."""
    scans = (parse_scans(read_table(spark, base_dir, "scan_results"))
             .where(F.col("valid") & F.col("doc.users").isNotNull())
             .select("workspace_id", "scan_id", "scanned_at", "doc"))
    order = Window.partitionBy("workspace_id").orderBy("scanned_at", "scan_id")
    pairs = scans.select("workspace_id", "scan_id", "scanned_at",
                         F.lag("scan_id").over(order).alias("prev_scan_id"))
    entries = (scans.select("workspace_id", "scan_id", F.explode("doc.users").alias("u"))
               .select("workspace_id", "scan_id",
                       F.lower(F.trim("u.identifier")).alias("identifier"),
                       F.col("u.workspaceUserAccessRight").alias("access_right"))
               .withColumn("__rank", F.coalesce(
                   F.array_position(F.array(*[F.lit(r) for r in ACCESS_RIGHTS]),
                                    F.col("access_right")).cast("int"), F.lit(0)))
               .withColumn("__rank", F.when(F.col("__rank") > 0, F.col("__rank"))
                           .otherwise(len(ACCESS_RIGHTS) + 1))
               .where(F.col("identifier").isNotNull())
               .groupBy("workspace_id", "scan_id", "identifier")
               .agg(F.min_by("access_right", "__rank").alias("access_right")))
    steps = pairs.where(F.col("prev_scan_id").isNotNull())
    new = steps.join(entries, ["workspace_id", "scan_id"]).select(
        "workspace_id", "scan_id", "scanned_at", "identifier",
        F.col("access_right").alias("new_right"))
    old = steps.join(entries.withColumnRenamed("scan_id", "prev_scan_id"),
                     ["workspace_id", "prev_scan_id"]).select(
        "workspace_id", "scan_id", "scanned_at", "identifier",
        F.col("access_right").alias("old_right"))
    both = new.join(old, ["workspace_id", "scan_id", "scanned_at", "identifier"], "full")
    change = (F.when(F.col("old_right").isNull() & F.col("new_right").isNotNull(), "granted")
              .when(F.col("new_right").isNull() & F.col("old_right").isNotNull(), "removed")
              .when(~F.col("old_right").eqNullSafe(F.col("new_right")), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("workspace_id", "scan_id", "scanned_at", "identifier", "change",
                    "old_right", "new_right"))


WORKSPACE_ACCESS_CHANGES_SQL = """
WITH v AS (
  SELECT scan_id, workspace_id, scanned_at, CAST(payload AS JSON) AS doc FROM scan_results
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.users') = 'ARRAY'
), s AS (
  SELECT workspace_id, scan_id, scanned_at,
         lag(scan_id) OVER (PARTITION BY workspace_id ORDER BY scanned_at, scan_id) AS prev_scan_id
  FROM v
), us AS (SELECT workspace_id, scan_id, unnest(CAST(json_extract(doc, '$.users[*]') AS JSON[])) AS u FROM v),
e AS (SELECT workspace_id, scan_id, lower(trim(json_extract_string(u, '$.identifier'))) AS identifier,
             json_extract_string(u, '$.workspaceUserAccessRight') AS access_right,
             CASE json_extract_string(u, '$.workspaceUserAccessRight') WHEN 'Admin' THEN 1 WHEN 'Member' THEN 2
                  WHEN 'Contributor' THEN 3 WHEN 'Viewer' THEN 4 ELSE 5 END AS r
      FROM us),
best AS (SELECT workspace_id, scan_id, identifier, arg_min(access_right, r) AS access_right FROM e
         WHERE identifier IS NOT NULL GROUP BY 1, 2, 3),
nw AS (SELECT s.workspace_id, s.scan_id, s.scanned_at, b.identifier, b.access_right AS new_right
       FROM s JOIN best b ON b.workspace_id = s.workspace_id AND b.scan_id = s.scan_id
       WHERE s.prev_scan_id IS NOT NULL),
od AS (SELECT s.workspace_id, s.scan_id, s.scanned_at, b.identifier, b.access_right AS old_right
       FROM s JOIN best b ON b.workspace_id = s.workspace_id AND b.scan_id = s.prev_scan_id),
j AS (SELECT coalesce(n.workspace_id, o.workspace_id) AS workspace_id, coalesce(n.scan_id, o.scan_id) AS scan_id,
             coalesce(n.scanned_at, o.scanned_at) AS scanned_at, coalesce(n.identifier, o.identifier) AS identifier,
             o.old_right, n.new_right
      FROM nw n FULL JOIN od o ON o.workspace_id = n.workspace_id AND o.scan_id = n.scan_id
       AND o.identifier = n.identifier)
SELECT workspace_id, scan_id, scanned_at, identifier,
       CASE WHEN old_right IS NULL AND new_right IS NOT NULL THEN 'granted'
            WHEN new_right IS NULL AND old_right IS NOT NULL THEN 'removed'
            ELSE 'changed' END AS change, old_right, new_right
FROM j WHERE old_right IS DISTINCT FROM new_right
"""


def _dependent_items(scans: DataFrame) -> DataFrame:
    """``model_id, item_id`` of every report and dashboard on a semantic model."""
    return (item_entries(scans).where(F.col("item_kind").isin("reports", "dashboards") & F.col("item_id").isNotNull())
            .select(F.col("dataset_id").alias("model_id"), "item_id").distinct())


def _recent_users(spark: SparkSession, base_dir: str, days: int) -> DataFrame:
    """``item_id, account`` of the last ``days`` dates of activity."""
    log = read_table(spark, base_dir, "activity_log").withColumn("day", utc_date("creation_time"))
    last = log.select(F.max("day")).scalar()
    return (log.where((F.col("day") > F.date_sub(last, days)) & F.col("item_id").isNotNull())
            .select("item_id", F.lower(F.trim("user_id")).alias("account")).distinct())


def datasource_change_impact(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """For every data source, the models, reports and recent users that a change
    or outage would reach, through models that build on others."""
    shared_root(spark)
    scans = _current(spark, base_dir)
    source = ["datasource_type", "server", "database"]
    uses = (_datasets(scans).select(F.col("ds.id").alias("model_id"), F.explode("ds.datasourceUsages").alias("u"))
            .select(F.col("u.datasourceType").alias("datasource_type"), F.lower(F.trim("u.connectionDetails.server")).alias("server"),
                    F.col("u.connectionDetails.database").alias("database"), "model_id").distinct().checkpoint())
    edges = (_datasets(scans).select(F.col("ds.id").alias("src"), F.explode("ds.upstreamDatasets").alias("t"))
             .select("src", F.col("t.targetId").alias("dst")).where("src is not null and dst is not null"))
    built = reachability(edges).select("src", F.col("dst").alias("model_id"))
    models = uses.union(uses.join(built, "model_id").select(*source, "src")).distinct()
    reports = models.join(_dependent_items(scans), "model_id").select(*source, "item_id").distinct()
    kind = lambda rows, item, name: rows.select(*source, F.col(item).alias("item_id"), F.lit(name).alias("kind"))
    reached = kind(uses, "model_id", "direct").union(kind(models, "model_id", "model")).union(kind(reports, "item_id", "report"))
    count = lambda name: F.count_distinct(F.when(F.col("kind") == name, F.col("item_id")))
    return (reached.join(_recent_users(spark, base_dir, days), "item_id", "left").groupBy(*source)
            .agg(count("direct").alias("direct_models"), count("model").alias("affected_models"),
                 count("report").alias("affected_reports"), F.count_distinct("account").alias("recent_users")))


_SCANNED_CTE = CURRENT_SCANS_CTE.replace("WITH cur", "WITH RECURSIVE cur") + """
, ds AS (SELECT unnest(CAST(json_extract(doc, '$.datasets[*]') AS JSON[])) AS d FROM cur),
reps AS (SELECT DISTINCT x->>'id' AS item_id, x->>'datasetId' AS model_id FROM (
           SELECT unnest(CAST(json_extract(doc, '$.reports[*]') AS JSON[])) AS x FROM cur
           UNION ALL SELECT unnest(CAST(json_extract(doc, '$.dashboards[*]') AS JSON[])) FROM cur) t),
seen AS (SELECT DISTINCT item_id, lower(trim(user_id)) AS account FROM activity_log
         WHERE CAST(timezone('UTC', creation_time) AS DATE) > (SELECT max(CAST(timezone('UTC', creation_time) AS DATE)) FROM activity_log) - 30)
"""
DATASOURCE_CHANGE_IMPACT_SQL = _SCANNED_CTE + """
, uses AS (SELECT DISTINCT json_extract_string(u, '$.datasourceType') AS datasource_type,
                  lower(trim(json_extract_string(u, '$.connectionDetails.server'))) AS server,
                  json_extract_string(u, '$.connectionDetails.database') AS database, model_id
           FROM (SELECT d->>'id' AS model_id, unnest(CAST(json_extract(d, '$.datasourceUsages[*]') AS JSON[])) AS u FROM ds) t),
edges AS (SELECT d->>'id' AS src, unnest(json_extract_string(d, '$.upstreamDatasets[*].targetId')) AS dst FROM ds),
models AS (SELECT * FROM uses
           UNION SELECT m.datasource_type, m.server, m.database, e.src FROM models m JOIN edges e ON e.dst = m.model_id),
reached AS (SELECT *, 'direct' AS kind FROM uses UNION ALL SELECT *, 'model' FROM models
            UNION ALL SELECT datasource_type, server, database, item_id, 'report' FROM models JOIN reps USING (model_id))
SELECT datasource_type, server, database, count(DISTINCT model_id) FILTER (kind = 'direct') AS direct_models,
       count(DISTINCT model_id) FILTER (kind = 'model') AS affected_models,
       count(DISTINCT model_id) FILTER (kind = 'report') AS affected_reports, count(DISTINCT account) AS recent_users
FROM reached LEFT JOIN seen ON item_id = model_id GROUP BY 1, 2, 3
"""


def account_closure_impact(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """What closing each account would break: workspaces it alone administers,
    the scheduled refreshes it configured, and the people who rely on them."""
    scans = _current(spark, base_dir)
    entries = (scans.select("workspace_id", F.explode("doc.users").alias("u"))
               .select("workspace_id", F.lower(F.trim("u.identifier")).alias("account"), (F.col("u.principalType") == "User").alias("person"),
                       (F.col("u.workspaceUserAccessRight") == "Admin").alias("admin")).where("account is not null"))
    listed = entries.groupBy("workspace_id", "account").agg(F.max("person").alias("person"), F.max("admin").alias("admin"))
    alone = (listed.where("admin").groupBy("workspace_id").agg(F.count(F.lit(1)).alias("n"), F.min("account").alias("account"))
             .where("n = 1").groupBy("account").agg(F.count(F.lit(1)).alias("sole_admin")))
    member = listed.groupBy("account").agg(F.max("person").alias("person"), F.count(F.lit(1)).alias("workspaces"))
    models = (current_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
              .where("schedule.enabled and configured_by is not null")
              .select(F.lower(F.trim("configured_by")).alias("account"), F.col("item_id").alias("model_id")))
    relied = (models.select("account", F.col("model_id").alias("item_id"))
              .union(models.join(_dependent_items(scans), "model_id").select("account", "item_id")).distinct()
              .join(_recent_users(spark, base_dir, days).withColumnRenamed("account", "other"), "item_id")
              .where("other <> account").groupBy("account").agg(F.count_distinct("other").alias("dependent_users")))
    last = (read_table(spark, base_dir, "activity_log").groupBy(F.lower(F.trim("user_id")).alias("account"))
            .agg(F.max("creation_time").alias("last_activity")))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return (member.join(models.groupBy("account").agg(F.count_distinct("model_id").alias("scheduled_models")), "account", "full")
            .where("person or scheduled_models > 0")
            .join(alone, "account", "left").join(relied, "account", "left").join(last, "account", "left")
            .select("account", *map(number, ("workspaces", "sole_admin", "scheduled_models", "dependent_users")), "last_activity"))


ACCOUNT_CLOSURE_IMPACT_SQL = _SCANNED_CTE + """
, us AS (SELECT workspace_id, unnest(CAST(json_extract(doc, '$.users[*]') AS JSON[])) AS u FROM cur),
e AS (SELECT workspace_id, lower(trim(u->>'identifier')) AS account, u->>'principalType' AS kind, u->>'workspaceUserAccessRight' AS access FROM us),
alone AS (SELECT workspace_id, min(account) AS account FROM e WHERE access = 'Admin' GROUP BY 1 HAVING count(DISTINCT account) = 1),
models AS (SELECT lower(trim(configured_by)) AS account, item_id AS model_id FROM (
             SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, extracted_at DESC) rn FROM refreshables) t
           WHERE rn = 1 AND schedule.enabled AND configured_by IS NOT NULL),
items AS (SELECT account, model_id AS item_id FROM models UNION SELECT account, item_id FROM models JOIN reps USING (model_id)),
relied AS (SELECT i.account, count(DISTINCT s.account) AS n FROM items i JOIN seen s ON s.item_id = i.item_id AND s.account <> i.account GROUP BY 1),
accounts AS (SELECT account FROM e WHERE kind = 'User' AND account IS NOT NULL UNION SELECT account FROM models)
SELECT a.account, (SELECT count(DISTINCT workspace_id) FROM e WHERE e.account = a.account) AS workspaces,
       (SELECT count(*) FROM alone WHERE alone.account = a.account) AS sole_admin,
       (SELECT count(DISTINCT model_id) FROM models WHERE models.account = a.account) AS scheduled_models,
       coalesce((SELECT max(n) FROM relied WHERE relied.account = a.account), 0) AS dependent_users,
       (SELECT max(creation_time) FROM activity_log l WHERE lower(trim(l.user_id)) = a.account) AS last_activity
FROM accounts a
"""
