"""Release manifests and landed API listings.

A manifest is one JSON document per landed file. It is parsed with an
explicit schema; list positions become explicit ``seq`` columns because
deployment order matters, and ``file_id`` keys every relation so that many
manifests are processed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlake.operators.dedup import latest_per_key
from tenantlake.sources.scans import parse_json_object

S = T.StringType()

PART = T.StructType([T.StructField("path", S), T.StructField("payload", S),
                     T.StructField("payloadType", S)])
ITEM = T.StructType([
    T.StructField("org_id", S), T.StructField("displayName", S), T.StructField("type", S),
    T.StructField("definition", T.StructType([T.StructField("parts", T.ArrayType(PART))])),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("old_workspace", S),
    T.StructField("connections", T.MapType(S, S)),
    T.StructField("sqlEndPointProperties", T.StructType([
        T.StructField("connectionString", S), T.StructField("id", S)])),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("table_definitions", T.ArrayType(T.StructType([
        T.StructField("table", S), T.StructField("create_sql", S)]))),
])

ITEM_LISTING = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("displayName", S), T.StructField("type", S)]))),
    T.StructField("continuationToken", S),
])
CONNECTION_LISTING = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("displayName", S)]))),
    T.StructField("continuationToken", S),
])
LAKEHOUSE = T.StructType([
    T.StructField("id", S), T.StructField("displayName", S),
    T.StructField("properties", T.StructType([
        T.StructField("sqlEndpointProperties", T.StructType([
            T.StructField("connectionString", S), T.StructField("id", S),
            T.StructField("provisioningStatus", S)]))])),
])

# The two service connections a release refers to: the manifest key of the
# old id, and the display name of the connection in the target tenant.
SEED_CONNECTIONS = [("conn_reporting_api_admin_old", "reporting-api admin"),
                    ("conn_platform_api_admin_old", "platform-api admin")]


def parse_manifests(files: DataFrame) -> DataFrame:
    """Landed files with the parsed manifest ``m`` and ``valid`` (the body
    is a JSON object)."""
    parsed = files.withColumn("m", parse_json_object(F.col("body"), MANIFEST_SCHEMA))
    return parsed.withColumn("valid", F.col("m").isNotNull()).drop("body")


def valid_manifests(files: DataFrame) -> DataFrame:
    return parse_manifests(files).where("valid").drop("valid")


def manifest_items(manifests: DataFrame) -> DataFrame:
    """One row per item of every valid manifest, ``seq`` its 0-based
    position: ``file_id, target_workspace_id, seq, org_id, display_name,
    item_type, definition``."""
    return (manifests.select("file_id", "target_workspace_id",
                             F.posexplode("m.items").alias("seq", "it"))
            .select("file_id", "target_workspace_id", F.col("seq").cast("int"),
                    F.col("it.org_id").alias("org_id"),
                    F.col("it.displayName").alias("display_name"),
                    F.col("it.type").alias("item_type"),
                    F.col("it.definition").alias("definition")))


def listing_pages(responses: DataFrame, kind: str, schema: T.StructType,
                  latest_refetch: bool = True) -> DataFrame:
    """Good (200) landed pages of one request kind whose body parses, with
    the parsed body ``b``. With ``latest_refetch`` a page fetched again
    (same run and page number) counts once, from its latest fetch."""
    pages = (responses.where((F.col("request_kind") == kind) & (F.col("status_code") == 200))
             .withColumn("b", parse_json_object(F.col("body"), schema))
             .where(F.col("b").isNotNull()).drop("body"))
    if latest_refetch:
        pages = latest_per_key(pages, ["run_id", "page_no"], [F.col("fetched_at").desc(),
                                                               F.col("response_id").desc()])
    return pages


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``value`` array, ``pos`` its
    0-based position; empty pages give no rows and every landed page counts,
    whatever its continuation token says."""
    return (pages.select("*", F.posexplode("b.value").alias("pos", "e")).drop("b")
            .withColumn("pos", F.col("pos").cast("int")))

