"""What release deployments left behind: the refreshes to request, the items and
endpoints that are not as the release wanted them, and the workspace's state as a new
manifest."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.operators.reconcile import created_id
from tenantlake.plans.deployment import (_MANIFESTS_CTE, FLATTEN_ITEM_LISTINGS_SQL, MONITORING_MODELS, Release,
                                         catalog_entries, lakehouse_endpoints, latest_manifests)
from tenantlake.session import run_folder
from tenantlake.sources.manifests import ITEM_LISTING, SEED_CONNECTIONS, listing_pages, valid_manifests
from tenantlake.sources.tables import read_table


def render_refresh_requests(spark: SparkSession, base_dir: str, models: Sequence[str] = tuple(MONITORING_MODELS)) -> DataFrame:
    """Per target workspace, the JSON request that refreshes each of ``models`` after
    the latest deployment. Models that the workspace doesn't have give no row."""
    wanted = lambda x: x["displayName"].isin(list(models)) & (x["type"] == "SemanticModel")
    # Of each manifest only the models' names and ids are carried on, not the payloads.
    files = latest_manifests(valid_manifests(read_table(spark, base_dir, "deployment_files")).select(
        "file_id", "target_workspace_id", "landed_at",
        F.transform(F.filter("m.items", wanted), lambda x: F.struct(x["displayName"].alias("model_name"), x["org_id"].alias("org_id"))).alias("own")))
    own = (files.select("file_id", "target_workspace_id", F.posexplode("own").alias("seq", "x"))
           .groupBy("file_id", "x.model_name").agg(F.min_by(created_id("target_workspace_id", "x.org_id"), "seq").alias("created")))
    listed = (catalog_entries(read_table(spark, base_dir, "api_responses"))
              .where(F.col("display_name").isin(list(models)) & (F.col("item_type") == "SemanticModel"))
              .groupBy(F.col("run_id").alias("file_id"), F.col("display_name").alias("model_name"))
              .agg(F.min_by("item_id", F.struct("page_no", "pos")).alias("listed")))
    request = F.to_json(F.struct(F.lit("NoNotification").alias("notifyOption"), F.lit("3").alias("retryCount")))
    return (own.join(listed, ["file_id", "model_name"], "full")
            .join(files.select("file_id", F.col("target_workspace_id").alias("workspace_id")), "file_id")
            .select("workspace_id", "file_id", "model_name", F.coalesce("listed", "created").alias("model_id"), request.alias("request"))
            .where("model_id is not null"))


_LATEST_CTE = _MANIFESTS_CTE + """
, latest AS (SELECT * FROM (SELECT file_id, target_workspace_id, row_number() OVER (
                 PARTITION BY target_workspace_id ORDER BY landed_at DESC, file_id DESC) AS rn FROM files) t WHERE rn = 1)
"""
RENDER_REFRESH_REQUESTS_SQL = _LATEST_CTE + """
, listed AS (SELECT run_id, arg_min(item_id, (page_no, pos)) AS id FROM (""" + FLATTEN_ITEM_LISTINGS_SQL + """) l
             WHERE display_name = 'TLM_Overview_SM' AND item_type = 'SemanticModel' GROUP BY 1),
own AS (SELECT file_id, arg_min(md5(concat_ws('/', target_workspace_id, it->>'org_id')), seq) AS h FROM items
        WHERE it->>'displayName' = 'TLM_Overview_SM' AND it->>'type' = 'SemanticModel' GROUP BY 1)
SELECT f.target_workspace_id AS workspace_id, f.file_id, 'TLM_Overview_SM' AS model_name,
       coalesce(l.id, h[1:8] || '-' || h[9:12] || '-' || h[13:16] || '-' || h[17:20] || '-' || h[21:32]) AS model_id,
       '{"notifyOption":"NoNotification","retryCount":"3"}' AS request
FROM latest f LEFT JOIN listed l ON l.run_id = f.file_id LEFT JOIN own o ON o.file_id = f.file_id
WHERE coalesce(l.id, h) IS NOT NULL
"""


def release_rollout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every deployment turned out: items that its workspace lacks when the next
    release arrives, whether the lakehouse endpoint was ready, and models that were
    still bound to the release's old endpoint until then."""
    responses = read_table(spark, base_dir, "api_responses")
    order = Window.partitionBy("target_workspace_id").orderBy("landed_at", "file_id")
    names = F.transform("m.items", lambda x: F.struct(x["displayName"].alias("display_name"), x["type"].alias("item_type")))
    files = (valid_manifests(read_table(spark, base_dir, "deployment_files"))
             .select("file_id", F.col("target_workspace_id").alias("workspace_id"), "landed_at",
                     F.lead("file_id").over(order).alias("next_file_id"), F.lead("landed_at").over(order).alias("next_landed_at"),
                     F.coalesce(F.array_distinct(names), F.array()).alias("names"),
                     F.col("m.sqlEndPointProperties.connectionString").alias("server"), F.col("m.sqlEndPointProperties.id").alias("database_name")))
    pages = listing_pages(responses, "items", ITEM_LISTING).select(F.col("run_id").alias("next_file_id")).distinct().withColumn("listed", F.lit(True))
    there = catalog_entries(responses).select(F.col("run_id").alias("next_file_id"), F.col("display_name").alias("c_name"),
                                              F.col("item_type").alias("c_type")).distinct()
    wanted = files.where("next_file_id is not null").select("file_id", "next_file_id", F.explode("names").alias("x"))
    found = (wanted.join(there, (wanted["next_file_id"] == there["next_file_id"]) & F.col("x.display_name").eqNullSafe(F.col("c_name"))
                         & F.col("x.item_type").eqNullSafe(F.col("c_type")), "left_semi")
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("found")))
    ready = lakehouse_endpoints(responses).where("new_server is not null").select(F.col("run_id").alias("file_id"), F.lit(True).alias("ready"))
    bindings = read_table(spark, base_dir, "model_datasources").where("datasource_type = 'Sql'").select(
        "workspace_id", "server", "database_name", "model_id", "listed_at")
    bound = (files.select("file_id", "workspace_id", "server", "database_name", "landed_at", "next_landed_at")
             .join(bindings, ["workspace_id", "server", "database_name"])
             .where("listed_at >= landed_at and (next_landed_at is null or listed_at < next_landed_at)")
             .groupBy("file_id").agg(F.count_distinct("model_id").alias("bound")))
    items = F.size("names").cast("long")
    return (files.join(pages, "next_file_id", "left").join(found, "file_id", "left").join(ready, "file_id", "left").join(bound, "file_id", "left")
            .select("file_id", "workspace_id", "next_file_id", items.alias("items"),
                    F.when(F.col("listed"), items - F.coalesce("found", F.lit(0))).alias("missing_items"),
                    F.coalesce("ready", F.lit(False)).alias("endpoint_ready"), F.coalesce("bound", F.lit(0)).alias("old_bindings")))


RELEASE_ROLLOUT_AUDIT_SQL = _MANIFESTS_CTE + """
, chain AS (SELECT *, lead(file_id) OVER w AS next_file_id, lead(landed_at) OVER w AS next_landed_at FROM files
            WINDOW w AS (PARTITION BY target_workspace_id ORDER BY landed_at, file_id)),
names AS (SELECT DISTINCT file_id, it->>'displayName' AS n, it->>'type' AS t FROM items),
listing AS (""" + FLATTEN_ITEM_LISTINGS_SQL + """),
pages AS (SELECT DISTINCT run_id FROM api_responses
          WHERE request_kind = 'items' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
answers AS (SELECT run_id, json_extract(body, '$.properties.sqlEndpointProperties') AS p FROM (
              SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, response_id DESC) AS rn
              FROM api_responses WHERE request_kind = 'lakehouse' AND status_code = 200) t
            WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT c.file_id, c.target_workspace_id AS workspace_id, c.next_file_id,
       (SELECT count(*) FROM names n WHERE n.file_id = c.file_id) AS items,
       CASE WHEN c.next_file_id IN (SELECT run_id FROM pages) THEN (
         SELECT count(*) FROM names n WHERE n.file_id = c.file_id AND NOT EXISTS (
           SELECT 1 FROM listing l WHERE l.run_id = c.next_file_id AND l.display_name IS NOT DISTINCT FROM n.n
                                     AND l.item_type IS NOT DISTINCT FROM n.t)) END AS missing_items,
       EXISTS (SELECT 1 FROM answers a WHERE a.run_id = c.file_id AND p->>'provisioningStatus' = 'Success'
                 AND p->>'connectionString' IS NOT NULL AND p->>'id' IS NOT NULL) AS endpoint_ready,
       (SELECT count(DISTINCT model_id) FROM model_datasources d
        WHERE d.workspace_id = c.target_workspace_id AND d.datasource_type = 'Sql' AND d.listed_at >= c.landed_at
          AND (c.next_landed_at IS NULL OR d.listed_at < c.next_landed_at)
          AND d.server = json_extract_string(c.m, '$.sqlEndPointProperties.connectionString')
          AND d.database_name = json_extract_string(c.m, '$.sqlEndPointProperties.id')) AS old_bindings
FROM chain c
"""


def pack_release_manifests(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The latest release of every workspace as a manifest that deploys what the
    workspace has now to another one: with its own ids, connections, endpoint and
    rewritten definitions in place of the old ones. Fields that deployments don't know
    stay as they are.

    Each manifest is written under ``output`` as a file with one JSON document and
    then read back."""
    release = Release(spark, base_dir, latest_only=True)
    payloads = (release.payload_rows.groupBy("file_id", "seq")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("part_no", "payload"))), lambda x: x["payload"]).alias("payloads")))
    items = (release.plan.select("file_id", "seq", "target_id").join(payloads, ["file_id", "seq"], "left")
             .groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("seq", "target_id", "payloads"))).alias("items")))
    keys = dict(zip([name for _, name in SEED_CONNECTIONS], [key for key, _ in SEED_CONNECTIONS]))
    connections = release.connections.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("name", "id"))).alias("connections"))
    bodies = read_table(spark, base_dir, "deployment_files").select("file_id", "body")
    parts = (release.manifests.select("file_id", "target_workspace_id").join(bodies, "file_id").join(items, "file_id", "left")
             .join(lakehouse_endpoints(release.responses).withColumnRenamed("run_id", "file_id"), "file_id", "left")
             .crossJoin(F.broadcast(connections)))   # one row

    def repack(body: str, workspace: str, ids: dict, server: str, database: str, items: list) -> str:
        manifest = json.loads(body)
        section = lambda key: manifest[key] if isinstance(manifest.get(key), dict) else {}
        manifest["old_workspace"] = workspace
        manifest["connections"] = section("connections") | {keys[name]: new for name, new in ids.items()}
        manifest["sqlEndPointProperties"] = section("sqlEndPointProperties") | {"connectionString": server, "id": database}
        for row in items or []:
            item = manifest["items"][row["seq"]]
            if isinstance(item, dict):
                item["org_id"] = row["target_id"]
                for number, payload in enumerate(row["payloads"] or []):
                    if isinstance(item["definition"]["parts"][number], dict):
                        item["definition"]["parts"][number]["payload"] = payload
        return json.dumps(manifest)

    packed = parts.select(F.col("target_workspace_id").alias("workspace_id"), "file_id",
                          F.udf(repack, "string", useArrow=True)("body", "target_workspace_id", "connections", "new_server", "new_database", "items").alias("value"))
    path = output or f"{run_folder(spark, 'packed-manifests')}/manifests"
    packed.write.mode("overwrite").partitionBy("workspace_id", "file_id").text(path)
    return (spark.read.schema("value string, workspace_id string, file_id long").text(path)
            .select("workspace_id", "file_id", F.col("value").alias("manifest")))
